"""Derive rides, efforts and climbs from device telemetry."""
