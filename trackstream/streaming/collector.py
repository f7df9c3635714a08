"""Streams of raw position reports: the collector and per-track statistics.

The collector turns API response bodies into fixes: failed polls are dropped,
each fix is paired with the one before it on its track, and the result is
landed as JSON files that the fix analysis reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trackstream.operators.processed import process_fixes
from trackstream.sources.payloads import decode_positions, keep_success, stamp_ingest
from trackstream.streaming.pipeline import WATERMARK_DELAY, WINDOW_SIZE, statistics_stream
from trackstream.streaming.sinks import write_json_stream
from trackstream.streaming.state import enrich_track_stream

COLLECTED_SCHEMA = (
    "track_id bigint, seq bigint, latitude double, longitude double, timestamp bigint, fetch_time string, "
    "altitude_km double, velocity_km_s double, distance_to_paris_km double, orbit_phase string"
)
COLLECTED_COLUMNS = [field.split()[0] for field in COLLECTED_SCHEMA.split(", ")]


def accepted_positions(payloads: DataFrame) -> DataFrame:
    """Decoded positions of the successful polls in a stream (or table) of response bodies."""
    return keep_success(decode_positions(payloads))


def collected_fixes(payloads: DataFrame) -> DataFrame:
    """Fixes with speed, distance and orbit phase from a stream of ``track_id, seq, received_at, body``."""
    enriched = enrich_track_stream(accepted_positions(payloads), keep=["received_at"])
    return stamp_ingest(enriched).select(*COLLECTED_COLUMNS)


def start_collector(
    payloads: DataFrame,
    output_path: str,
    checkpoint_root: str,
    query_name: str = "collected_fixes",
    trigger: dict | None = None,
    columns: list[str] | None = None,
) -> StreamingQuery:
    """Land the collected fixes as JSON under ``output_path``, with checkpoint ``<checkpoint_root>/<query_name>``.

    ``columns`` limits the landed fields, by default to all of ``COLLECTED_COLUMNS``.

    Each task holds the share of a group of tracks in one micro-batch, so limit the source's
    files or bytes per trigger where one track may send very many rows.
    """
    landed = collected_fixes(payloads).select(*(columns or COLLECTED_COLUMNS))
    return write_json_stream(landed, output_path, checkpoint_root, query_name, trigger=trigger)


def track_statistics_stream(positions: DataFrame, delay: str = WATERMARK_DELAY, size: str = WINDOW_SIZE) -> DataFrame:
    """Window statistics per track of a position stream, watermarked after enrichment, for append output."""
    return statistics_stream(process_fixes(enrich_track_stream(positions)), delay, size, keys=["track_id"])
