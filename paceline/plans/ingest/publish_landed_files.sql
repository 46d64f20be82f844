SELECT * FROM publish_telemetry
