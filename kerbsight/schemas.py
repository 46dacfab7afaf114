"""Column names and declared schemas for all inputs and outputs."""

from dataclasses import dataclass

ROW_NO = "row_no"
SEGMENT = "road_segment_id"
OBSERVED_AT = "observed_at"
LABEL = "is_occupied"
RATIO = "historical_occupancy_ratio"
PROBABILITY = "occupancy_probability"

# Measure columns of the observation, road and weather feeds, in CSV export order.
COUNTS = ("max_capacity", "occupied", "available")
ROAD_MEASURES = (
    "commercial",
    "residential",
    "transportation",
    "schools",
    "eventsites",
    "restaurant",
    "shopping",
    "office",
    "supermarket",
    "num_off_street_parking",
    "off_street_capa",
)
WEATHER_MEASURES = ("temp_c", "windspeed_kmph", "precip_mm")

# OBSERVATION_KEY joins observations to weather. A cell is a segment in one of 168 weekly hours.
# A slot is a combination of all the model's time features, so there are at most 2,016 slots.
OBSERVATION_KEY = (SEGMENT, OBSERVED_AT)
WEEK_HOUR_KEY = ("hour", "day_of_week")
CELL_KEY = (SEGMENT, *WEEK_HOUR_KEY)
SLOT_KEY = (*WEEK_HOUR_KEY, "month")

# The model's 18 input features, in feature vector order.
CONTEXT_FEATURES = (*WEATHER_MEASURES, *ROAD_MEASURES)
FEATURES = (RATIO, *SLOT_KEY, *CONTEXT_FEATURES)

COLUMN_TYPES = {
    ROW_NO: "bigint",
    SEGMENT: "bigint",
    OBSERVED_AT: "timestamp_ntz",
    **dict.fromkeys(COUNTS, "int"),
    **dict.fromkeys(CONTEXT_FEATURES, "double"),
}


def schema_of(*columns: str) -> str:
    """Return the DDL schema string for the given source columns."""
    return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)


@dataclass(frozen=True)
class Feed:
    """Definition of one of the three source feeds. Key uniqueness is expected but not enforced."""

    name: str
    key: tuple[str, ...]
    measures: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns except the export's row index."""
        return (*self.key, *self.measures)


OBSERVATIONS = Feed("groundtruth", OBSERVATION_KEY, COUNTS)
ROADS = Feed("road_features", (SEGMENT,), ROAD_MEASURES)
WEATHER = Feed("weather_features", OBSERVATION_KEY, WEATHER_MEASURES)
FEEDS = (OBSERVATIONS, ROADS, WEATHER)

# Maps column names to CSV header names where they differ. Spark names the blank first header
# field _c0.
HEADER_NAMES = {
    ROW_NO: "_c0",
    OBSERVED_AT: "timestamp",
    "temp_c": "tempC",
    "windspeed_kmph": "windspeedKmph",
    "precip_mm": "precipMM",
}

TRAINING_COLUMNS = (*OBSERVATION_KEY, *COUNTS, *ROAD_MEASURES, *WEATHER_MEASURES)
FORECAST_COLUMNS = (*OBSERVATION_KEY, LABEL, RATIO, PROBABILITY)

PROFILE_SCHEMA = (
    f"{SEGMENT} bigint, hour int, day_of_week int, "
    f"row_count bigint, full_rows bigint, {RATIO} double"
)

REQUEST_FIELDS = (SEGMENT, "requested_time", "driver_profile")
_REQUEST_FIELD_TYPES = ", ".join(f"{name} string" for name in REQUEST_FIELDS)
REQUEST_SCHEMA = f"request_id bigint, received_at timestamp_ntz, {_REQUEST_FIELD_TYPES}"
MESSAGE_SCHEMA = "message_id bigint, received_at timestamp_ntz, payload string"

# A response echoes the request fields and adds the occupancy probability and alternatives.
RESPONSE_FIELDS = (*REQUEST_FIELDS, PROBABILITY, "top_alternatives")
RESPONSE_FIELD_TYPES = (
    f"{_REQUEST_FIELD_TYPES}, {PROBABILITY} double, "
    f"top_alternatives array<struct<{SEGMENT}: string, {PROBABILITY}: double>>"
)

RUN_SCHEMA = (
    "run_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz, "
    "outcome string, error_text string"
)
