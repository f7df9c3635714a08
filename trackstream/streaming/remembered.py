"""Streams in which a row depends on the rows before it on its track.

Every micro-batch is an ordinary table.  What it needs of the past is a small
table too: the last fix of each track, kept beside the checkpoint as one version for each
micro-batch.  The last fixes go in front of the new ones, and the batch operators do
the rest, so a track that fills a whole micro-batch is spread over many tasks.

The results of micro-batch ``n`` are written as ``version=n``, computed from the memory of
``n - 1``.  A micro-batch that runs again after a failure therefore replaces its own rows
by the same ones, and a restart on the same checkpoint goes on where the last run ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackstream.operators.passes import circle_entries
from trackstream.operators.track import enrich_track, previous_fix

VERSION = "version"
FIX_COLUMNS = ["track_id", "seq", "timestamp", "latitude", "longitude"]
FIX_SCHEMA = "track_id bigint, seq bigint, timestamp bigint, latitude double, longitude double"
BOARD_COLUMNS = ["seq", "timestamp", "latitude", "longitude", "velocity_km_s", "orbit_phase"]

#: From a micro-batch with the remembered fixes in front, and its number: its results.
Step = Callable[[DataFrame, int], DataFrame]


def _with_past(batch: DataFrame, past: DataFrame) -> DataFrame:
    """New fixes behind the last fix of their tracks, which is marked ``_past``; redelivered fixes are dropped."""
    last = past.select(F.col("track_id").alias("_track"), F.col("seq").alias("_last"))
    fresh = batch.join(last, batch["track_id"] == last["_track"], "left").where("_last is null or seq > _last")
    return fresh.select(*FIX_COLUMNS, F.lit(False).alias("_past")).union(past.select(*FIX_COLUMNS, F.lit(True)))


def _last_fixes(fixes: DataFrame) -> DataFrame:
    last = fixes.groupBy("track_id").agg(F.max_by(F.struct(*FIX_COLUMNS[1:]), "seq").alias("fix"))
    return last.select("track_id", "fix.*")


def start_with_memory(
    fixes: DataFrame, step: Step, output_path: str, checkpoint: str, trigger: dict | None = None, query_name: str | None = None
) -> StreamingQuery:
    """Apply ``step`` to each micro-batch of ``fixes``; its rows are appended as Parquet under ``output_path``."""
    output, memory = output_path.rstrip("/"), f"{checkpoint.rstrip('/')}-memory"

    def process(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        past = (
            spark.read.schema(FIX_SCHEMA).parquet(f"{memory}/{VERSION}={number - 1}")
            if number
            else spark.createDataFrame([], FIX_SCHEMA)
        )
        known = _with_past(batch, past)
        step(known, number).write.mode("overwrite").parquet(f"{output}/{VERSION}={number}")
        _last_fixes(known).write.mode("overwrite").parquet(f"{memory}/{VERSION}={number}")

    writer = fixes.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_enrichment(positions: DataFrame, output_path: str, checkpoint: str, **options) -> StreamingQuery:
    """Write each fix once with ground speed, landmark distance and orbit phase."""

    def enrich(known: DataFrame, number: int) -> DataFrame:
        return enrich_track(known, keep=["_past"]).where("not _past").drop("_past")

    return start_with_memory(positions, enrich, output_path, checkpoint, **options)


def start_pass_alerts(
    positions: DataFrame, landmarks: DataFrame, radius_km: float, output_path: str, checkpoint: str, **options
) -> StreamingQuery:
    """Write an alert in the micro-batch in which a track enters the circle around a landmark.

    Fixes without both coordinates are skipped.  The last fix of a track tells
    which circles it was in, however long ago that was.
    """

    def alert(known: DataFrame, number: int) -> DataFrame:
        return circle_entries(previous_fix(known).where("not _past"), landmarks, radius_km)

    placed = positions.where("latitude is not null and longitude is not null")
    return start_with_memory(placed, alert, output_path, checkpoint, **options)


def start_board(positions: DataFrame, board_path: str, checkpoint: str, **options) -> StreamingQuery:
    """Keep a board of where each track was last seen: after every micro-batch, its version holds one row per track.

    The fix of largest ``timestamp`` counts, then of largest ``seq``, among those with both coordinates.
    ``monitoring.latest_version`` reads the board.
    """
    board = board_path.rstrip("/")

    def update(known: DataFrame, number: int) -> DataFrame:
        seen = enrich_track(known, keep=["_past"]).where("not _past and latitude is not null and longitude is not null")
        rows = seen.select("track_id", F.struct(*BOARD_COLUMNS).alias("fix"))
        if number:
            before = known.sparkSession.read.parquet(f"{board}/{VERSION}={number - 1}")
            rows = rows.union(before.select("track_id", F.struct(*BOARD_COLUMNS)))
        latest = rows.groupBy("track_id").agg(F.max_by("fix", F.struct("fix.timestamp", "fix.seq")).alias("fix"))
        return latest.select("track_id", "fix.*")

    return start_with_memory(positions, update, board, checkpoint, **options)


def named_board(board: DataFrame, runs: DataFrame) -> DataFrame:
    """The board with each track's ``object_name`` and ``object_kind``; null for a track that isn't listed."""
    names = runs.select("track_id", "object_name", "object_kind")
    return board.join(names, "track_id", "left").select("track_id", "object_name", "object_kind", *BOARD_COLUMNS)
