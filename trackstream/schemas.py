"""Declared schemas and column lists of the records the package reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# The landed fix record: eight nullable fields, matched by name.  Older
# collectors wrote only the first six.
RAW_FIX_SCHEMA = StructType(
    [
        StructField("latitude", DoubleType(), True),
        StructField("longitude", DoubleType(), True),
        StructField("timestamp", LongType(), True),
        StructField("fetch_time", StringType(), True),
        StructField("altitude_km", DoubleType(), True),
        StructField("velocity_km_s", DoubleType(), True),
        StructField("distance_to_paris_km", DoubleType(), True),
        StructField("orbit_phase", StringType(), True),
    ]
)
RAW_FIX_COLUMNS = [f.name for f in RAW_FIX_SCHEMA.fields]

PROCESSED_FIX_COLUMNS = RAW_FIX_COLUMNS + ["event_time", "hemisphere_ns", "hemisphere_ew"]

MONITOR_COLUMNS = [
    "event_time",
    "latitude",
    "longitude",
    "velocity_km_s",
    "distance_to_paris_km",
    "orbit_phase",
    "hemisphere_ns",
    "hemisphere_ew",
]

# Columns of an enriched fix keyed by its track.
ENRICHED_COLUMNS = [
    "track_id",
    "seq",
    "timestamp",
    "latitude",
    "longitude",
    "velocity_km_s",
    "distance_to_paris_km",
    "orbit_phase",
]

# Window statistics, with the window flattened to its two bounds.
STATISTICS_COLUMNS = [
    "window_start",
    "window_end",
    "data_points",
    "avg_latitude",
    "avg_longitude",
    "avg_velocity",
    "max_velocity",
    "min_velocity",
    "velocity_stddev",
]

# Response body of the position API.  Leaves are read as text so that quoted
# and bare numbers decode alike; they are validated and cast afterwards.
POSITION_BODY_SCHEMA = StructType(
    [
        StructField("message", StringType(), True),
        StructField("timestamp", StringType(), True),
        StructField(
            "iss_position",
            StructType(
                [
                    StructField("latitude", StringType(), True),
                    StructField("longitude", StringType(), True),
                ]
            ),
            True,
        ),
    ]
)

# Response body of the crew API; each element of ``people`` keeps its JSON text.
CREW_BODY_SCHEMA = StructType(
    [
        StructField("message", StringType(), True),
        StructField("number", StringType(), True),
        StructField("people", ArrayType(StringType(), True), True),
    ]
)

# The same list with the elements' JSON types.
CREW_TYPES_SCHEMA = StructType([StructField("people", ArrayType(VariantType(), True), True)])

CREW_MEMBER_SCHEMA = StructType(
    [
        StructField("name", StringType(), True),
        StructField("craft", StringType(), True),
    ]
)

TRACK_POSITION_COLUMNS = ["track_id", "seq", "timestamp", "latitude", "longitude"]
