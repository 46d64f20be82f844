"""Load, update and audit the registry of riders and their speed thresholds."""
