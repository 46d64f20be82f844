"""Fleet-wide device health and activity."""
