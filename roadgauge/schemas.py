"""Column names and schemas for the input and warehouse tables."""

# Vehicle classes. Each class's id is its 1-based position in this tuple.
VEHICLE_CLASSES = (
    "pedal_cycles",
    "two_wheeled_motor_vehicles",
    "cars_and_taxis",
    "buses_and_coaches",
    "lgvs",
    "all_hgvs",
    "all_motor_vehicles",
)
# The last class, called the flow, is expected to equal the sum of the five motor classes.
FLOW_CLASS = VEHICLE_CLASSES[-1]
MOTOR_CLASSES = VEHICLE_CLASSES[1:-1]
DISJOINT_CLASSES = VEHICLE_CLASSES[:-1]

# The misspelling is intentional: it matches the column name in the source count extracts.
RAW_AUTHORITY_CODE = "local_authoirty_ons_code"
AUTHORITY_CODE = "local_authority_ons_code"

# Unknown member of the weather dimension, used for counts with no known weather.
UNKNOWN_WEATHER_ID = -1
UNKNOWN_WEATHER = "Not defined"

# Default year range of the date dimension (inclusive).
CALENDAR_YEARS = (2000, 2018)

CLASS_COLUMNS = ", ".join(f"{name} INT" for name in VEHICLE_CLASSES)

INPUT_SCHEMAS = {
    "traffic_counts": (
        f"count_point_id BIGINT, {RAW_AUTHORITY_CODE} STRING, count_date STRING, hour INT, "
        f"{CLASS_COLUMNS}, area STRING, received_at TIMESTAMP_NTZ"
    ),
    "weather_log": "line_no BIGINT, value STRING, received_at TIMESTAMP_NTZ",
    "count_file_lines": "file_id BIGINT, line_no BIGINT, area STRING, value STRING",
    "area_authorities": (
        f"{AUTHORITY_CODE} STRING, local_authority_name STRING, region_ons_code STRING, area STRING"
    ),
    "area_regions": "region_ons_code STRING, region_name STRING, area STRING",
}

# Star schema tables in load order: facts depends on weathers for its weather ids.
WAREHOUSE_SCHEMAS = {
    "weathers": "id INT, weather STRING",
    "facts": (
        f"{AUTHORITY_CODE} STRING, weather_id INT, date_id INT, hour INT, "
        "vehicle_type_id INT, count INT"
    ),
    "dates": "id INT, year INT, month INT, day INT",
    "vehicle_types": "type_id INT, type_name STRING",
    "authorities": (
        f"{AUTHORITY_CODE} STRING, local_authority_name STRING, "
        "region_ons_code STRING, region_name STRING"
    ),
}
