"""Table schemas, CSV headers and sensor limits shared by all jobs."""

SPEED = "speed_km_per_h"
POWER = "power_watts"
ELEVATION = "elevation_m"
MEASURES = (SPEED, POWER, ELEVATION)

# Short measure names used in reports.
MEASURE_NAMES = {SPEED: "speed", POWER: "power", ELEVATION: "elevation"}

# Inclusive range of values that a working bicycle sensor can report.
PLAUSIBLE_RANGES = {SPEED: (0, 150), POWER: (0, 2500), ELEVATION: (-500, 9000)}

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# CSV headers of telemetry and registry files, mapped to column names.
DEVICE_HEADER = "Device ID"
CYCLIST_HEADER = "Cyclist"
THRESHOLD_HEADER = "Threshold Speed"
TELEMETRY_HEADERS = {
    DEVICE_HEADER: "device_id",
    "Speed (km/h)": SPEED,
    "Power (watts)": POWER,
    "Elevation (m)": ELEVATION,
}
REGISTRY_HEADERS = {
    DEVICE_HEADER: "device_id",
    CYCLIST_HEADER: "cyclist",
    THRESHOLD_HEADER: "threshold_speed",
}

# Columns that hold the raw telemetry strings before casting.
TEXT_COLUMNS = {
    "device_id": "device_text",
    SPEED: "speed_text",
    POWER: "power_text",
    ELEVATION: "elevation_text",
}

CLASSIFIED_COLUMNS = (
    "ts",
    "device_id",
    *MEASURES,
    "cyclist",
    "threshold_speed",
    "zone",
)

MEASURE_FIELDS = ", ".join(f"{measure} int" for measure in MEASURES)
UPLOADS_SCHEMA = (
    "upload_id bigint, object_key string, uploaded_at timestamp_ntz, csv_text string"
)
THRESHOLDS_SCHEMA = "device_id bigint, cyclist string, threshold_speed int"
THRESHOLD_CHANGES_SCHEMA = f"change_id bigint, changed_at timestamp_ntz, change_type string, {THRESHOLDS_SCHEMA}"
STREAM_RECORDS_SCHEMA = "sequence_number bigint, shard_id string, partition_key string, arrived_at timestamp_ntz, payload string"
# Records published from a file also carry the time at which their device would have sent them.
DUE_AT = "due_at"
PUBLISHED_RECORDS_SCHEMA = f"{STREAM_RECORDS_SCHEMA}, {DUE_AT} timestamp_ntz"
SHARD_OFFSETS_SCHEMA = "shard_id string, last_sequence_number bigint"
STORE_ITEMS_SCHEMA = f"device_id bigint, ts timestamp_ntz, {MEASURE_FIELDS}, cyclist string, threshold_speed int"
CLASSIFIED_SCHEMA = f"ts timestamp_ntz, device_id bigint, {MEASURE_FIELDS}, cyclist string, threshold_speed int, zone string"
READINGS_SCHEMA = f"reading_id bigint, ts timestamp_ntz, device_id bigint, {MEASURE_FIELDS}, arrived_at timestamp_ntz"
RACES_SCHEMA = "race_id bigint, race_name string, starts_at timestamp_ntz, closes_at timestamp_ntz, distance_km int"
RACE_ENTRIES_SCHEMA = "entry_id bigint, race_id bigint, device_id bigint"

TABLE_SCHEMAS = {
    "telemetry_uploads": UPLOADS_SCHEMA,
    "registry_uploads": UPLOADS_SCHEMA,
    "static_threshold_data": THRESHOLDS_SCHEMA,
    "threshold_changes": THRESHOLD_CHANGES_SCHEMA,
    "stream_records": STREAM_RECORDS_SCHEMA,
    "shard_offsets": SHARD_OFFSETS_SCHEMA,
    "store_items": STORE_ITEMS_SCHEMA,
    "readings": READINGS_SCHEMA,
    "races": RACES_SCHEMA,
    "race_entries": RACE_ENTRIES_SCHEMA,
}


def get_column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string."""
    return [field.split()[0] for field in schema.split(",")]
