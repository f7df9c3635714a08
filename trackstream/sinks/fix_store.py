"""The lasting store of processed fixes, one row per track and second."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from trackstream.functions.timefmt import epoch_seconds_to_instant
from trackstream.operators.processed import process_fixes
from trackstream.schemas import RAW_FIX_SCHEMA
from trackstream.sinks.store import KeyedStore
from trackstream.sources.fix_records import parse_fix_lines

LINE_FIELDS = [StructField("file_name", StringType()), StructField("line_no", IntegerType())]
LANDED = StructField("landed_at", TimestampType())
PROCESSED_FIELDS = [
    *RAW_FIX_SCHEMA.fields,
    StructField("event_time", TimestampType()),
    StructField("hemisphere_ns", StringType()),
    StructField("hemisphere_ew", StringType()),
]
#: Parts of one day's fixes, and of the quarantine.
TRACK_GROUPS = 4
RUN_FOLDER = r"^raw/run-(\d+)/"


class FixStore:
    """Landed fixes by track and second, and a quarantine of the lines that name neither.

    Of several records for one second of a track, the one that landed last
    stays; of those, the one with the greatest file name and line number.
    """

    def __init__(self, spark: SparkSession, path: str):
        day = F.date_format(epoch_seconds_to_instant(F.col("timestamp")), "yyyy-MM-dd")
        group = F.pmod(F.xxhash64("track_id"), F.lit(TRACK_GROUPS)).cast("string")
        fix_schema = StructType([StructField("track_id", LongType()), *PROCESSED_FIELDS, LANDED, *LINE_FIELDS])
        order = ["landed_at", "file_name", "line_no"]
        self._fixes = KeyedStore(
            spark, f"{path}/fixes", fix_schema, ["track_id", "timestamp"], order, F.concat_ws("-", day, group)
        )
        self._rejects = KeyedStore(
            spark,
            f"{path}/quarantine",
            StructType([*LINE_FIELDS, StructField("line", StringType()), LANDED]),
            ["file_name", "line_no"],
            ["landed_at", "line"],
            F.pmod(F.xxhash64("file_name"), F.lit(TRACK_GROUPS)).cast("string"),
        )

    def load(self, lines: DataFrame) -> None:
        """Load deliveries of ``file_name, line_no, landed_at, line``; blank lines go nowhere."""
        parsed = parse_fix_lines(lines, keep=["file_name", "line_no", "landed_at", "line"])
        run = F.regexp_extract("file_name", RUN_FOLDER, 1)
        fixes = process_fixes(parsed).withColumn("track_id", run.try_cast("bigint"))
        named = F.col("timestamp").isNotNull() & F.col("track_id").isNotNull()
        self._rejects.load(fixes.where(~named))
        self._fixes.load(fixes.where(named))

    def read(self) -> DataFrame:
        """``track_id`` and the processed columns, one row per track and second."""
        return self._fixes.read().select("track_id", *[field.name for field in PROCESSED_FIELDS])

    def quarantine(self) -> DataFrame:
        """Lines without a timestamp or a track."""
        return self._rejects.read().select("file_name", "line_no", "line")

    def load_stream(self, lines: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Load a stream of deliveries.  A micro-batch that runs again changes nothing."""
        writer = lines.writeStream.foreachBatch(lambda batch, _: self.load(batch)).option("checkpointLocation", checkpoint)
        return (writer.trigger(**trigger) if trigger else writer).start()
