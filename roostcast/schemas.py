"""Names and schemas for all messages and tables. Schemas are always explicit, never inferred."""

RAW_TOPIC = "weather-raw"
AGGREGATE_TOPIC = "weather-aggregated"
TOPICS = (RAW_TOPIC, AGGREGATE_TOPIC)

# The weather service reports observation times as local time in this zone, without a UTC offset.
STATION_ZONE = "Pacific/Auckland"
MAX_CITY_LENGTH = 50
UNKNOWN_CITY = "unknown"

# The JSON fields of a reading on the raw topic.
COORDINATES = ("latitude", "longitude")
MEASURES = (
    "temperature_c",
    "humidity_pct",
    "wind_speed_kmh",
    "precipitation_mm",
    "pressure_hpa",
    "cloud_cover_pct",
)
NUMERIC_FIELDS = (*COORDINATES, *MEASURES)
READING_FIELDS = ("city", *NUMERIC_FIELDS, "observed_at")

# The name of each measure in the weather service's requests and responses.
SERVICE_FIELDS = {
    "temperature_c": "temperature_2m",
    "humidity_pct": "relative_humidity_2m",
    "wind_speed_kmh": "wind_speed_10m",
    "precipitation_mm": "precipitation",
    "pressure_hpa": "pressure_msl",
    "cloud_cover_pct": "cloud_cover",
}

# Window update fields and the source measure for each average. Field names are upper case on the topic.
WINDOW_BOUNDS = ("window_start", "window_end")
AVERAGES = {
    "avg_temperature": "temperature_c",
    "avg_humidity": "humidity_pct",
    "avg_wind_speed": "wind_speed_kmh",
}
WINDOW_VALUES = (*AVERAGES, "reading_count")
UPDATE_FIELDS = (*WINDOW_BOUNDS, *WINDOW_VALUES)
MAIN_MEASURES = tuple(AVERAGES.values())

# POSITION_KEY uniquely identifies a message within its topic; ARRIVAL_ORDER sorts messages by arrival.
POSITION_KEY = ("partition_no", "msg_offset")
ARRIVAL_ORDER = ("msg_offset", "partition_no")

POSITION_DDL = "partition_no INT, msg_offset BIGINT"
MEASURES_DDL = ", ".join(f"{name} DOUBLE" for name in MEASURES)
MAIN_MEASURES_DDL = ", ".join(f"{name} DOUBLE" for name in MAIN_MEASURES)
WINDOW_VALUES_DDL = (
    ", ".join(f"{name} DOUBLE" for name in AVERAGES) + ", reading_count BIGINT"
)

STATION_SCHEMA = "city STRING, lat DOUBLE, lon DOUBLE"
RESPONSE_SCHEMA = (
    "poll_id BIGINT, attempt INT, city STRING, requested_at TIMESTAMP, "
    "http_status INT, elapsed_ms INT, response_body STRING"
)
MESSAGE_SCHEMA = f"topic STRING, {POSITION_DDL}, msg_key BINARY, msg_value BINARY, record_ts TIMESTAMP"
LAKE_LINE_SCHEMA = (
    "file_name STRING, topic STRING, "
    "dir_year STRING, dir_month STRING, dir_day STRING, dir_hour STRING, json_text STRING"
)
READING_SCHEMA = f"city STRING, latitude DOUBLE, longitude DOUBLE, {MEASURES_DDL}, observed_at STRING"
WINDOW = (
    f"city STRING, window_start TIMESTAMP, window_end TIMESTAMP, {WINDOW_VALUES_DDL}"
)
STORED_READING_SCHEMA = (
    f"id BIGINT, city STRING, latitude DOUBLE, longitude DOUBLE, {MEASURES_DDL}, "
    "observed_at TIMESTAMP, ingested_at TIMESTAMP"
)
STORED_AGGREGATE_SCHEMA = f"id BIGINT, {WINDOW}, ingested_at TIMESTAMP"
EGG_COUNT_SCHEMA = "entry_id BIGINT, hen_id BIGINT, city STRING, lay_date DATE, eggs INT, recorded_at TIMESTAMP"

TABLE_SCHEMAS = {
    "stations": STATION_SCHEMA,
    "api_responses": RESPONSE_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "lake_lines": LAKE_LINE_SCHEMA,
    "stored_readings": STORED_READING_SCHEMA,
    "stored_aggregates": STORED_AGGREGATE_SCHEMA,
    "egg_counts": EGG_COUNT_SCHEMA,
}
