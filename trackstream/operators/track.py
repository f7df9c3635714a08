"""Track enrichment: previous fix, ground speed, orbit phase and landmark distance.

Input is any DataFrame of decoded positions with ``track_id, seq, timestamp,
latitude, longitude``.  ``seq`` is arrival order within a track; a fix's
predecessor is the fix with the next smaller ``seq``, however large the gap.
All maths is column expressions; see :mod:`trackstream.operators.sequence`
for how long tracks are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstream.functions.geo import EARTH_RADIUS_KM, PARIS, haversine_km, landmark_distance_km
from trackstream.functions.labels import orbit_phase_label
from trackstream.operators.sequence import BLOCK, DEFAULT_BLOCK_ROWS, distinct_in_blocks, with_sequence_context
from trackstream.schemas import ENRICHED_COLUMNS

PREV_CARRY = ["timestamp", "latitude", "longitude"]


def previous_fix(
    positions: DataFrame,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    extra: list[str] | None = None,
    position_name: str | None = None,
    prior_max: str | None = None,
) -> DataFrame:
    """Pair each fix with its predecessor in the same track.

    Repeated deliveries of one ``(track_id, seq)`` count once.  Adds
    ``prev_seq, prev_timestamp, prev_latitude, prev_longitude`` (nulls kept)
    and ``dt = timestamp - prev_timestamp`` in seconds, which may be 0 or
    negative; all are null for a track's first fix.  ``extra`` carries more
    columns of the predecessor as ``prev_<name>``.
    """
    carry = PREV_CARRY + list(extra or [])
    blocked = distinct_in_blocks(positions, block_rows)
    ctx = with_sequence_context(blocked, carry, position_name=position_name, prior_max=prior_max)
    cols = {"prev_seq": F.col("_prev.seq"), "has_prev": F.col("_prev").isNotNull()}
    for c in carry:
        cols[f"prev_{c}"] = F.col(f"_prev.{c}")
    cols["dt"] = F.col("timestamp") - F.col("_prev.timestamp")
    return ctx.withColumns(cols).drop("_prev", BLOCK)


def ground_speed(
    dt,
    prev_lat,
    prev_lon,
    lat,
    lon,
    has_prev,
    radius_km: float = EARTH_RADIUS_KM,
):
    """Surface distance from the previous fix over the time step, km/s to 4 decimals (half to even).

    0.0 for a first fix and whenever ``dt <= 0``; null when ``dt > 0`` and a
    coordinate is missing.  Altitude is ignored: this is ground speed.
    """
    dist = haversine_km(prev_lat, prev_lon, lat, lon, radius_km)
    return (
        F.when(~has_prev, F.lit(0.0))
        .when(dt <= 0, F.lit(0.0))
        .otherwise(F.bround(dist / dt, 4))
    )


def enrich_track(
    positions: DataFrame,
    landmark: tuple[float, float] = PARIS,
    radius_km: float = EARTH_RADIUS_KM,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    keep: list[str] | None = None,
) -> DataFrame:
    """Turn decoded positions into raw fixes.

    One row per distinct ``(track_id, seq)``: ``track_id, seq, timestamp,
    latitude, longitude, velocity_km_s, distance_to_paris_km, orbit_phase``
    plus the ``keep`` columns.  ``distance_to_paris_km`` is the distance to
    ``landmark``, rounded half to even to 2 decimals; first fixes get it too.
    """
    paired = previous_fix(positions, block_rows)
    has_prev = F.col("has_prev")
    enriched = paired.withColumns(
        {
            "velocity_km_s": ground_speed(
                F.col("dt"), F.col("prev_latitude"), F.col("prev_longitude"),
                F.col("latitude"), F.col("longitude"), has_prev, radius_km,
            ),
            "distance_to_paris_km": landmark_distance_km("latitude", "longitude", landmark, 2, radius_km),
            "orbit_phase": orbit_phase_label(has_prev, F.col("latitude"), F.col("prev_latitude")),
        }
    )
    return enriched.select(*ENRICHED_COLUMNS, *(keep or []))


def number_fixes(accepted: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Number the distinct fixes of each track from 1 in ``seq`` order: ``track_id, seq, fix_number``."""
    blocked = distinct_in_blocks(accepted.select("track_id", "seq"), block_rows)
    ctx = with_sequence_context(blocked, [], position_name="fix_number")
    return ctx.select("track_id", "seq", "fix_number")
