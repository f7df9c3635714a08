"""Track enrichment on a stream: each track's last fix is kept as state.

``lag`` is not available on streams, so the previous fix is carried across
micro-batches by ``applyInPandasWithState``.  The state function only pairs
each fix with its predecessor; speed, phase and distance are the same column
expressions as in batch, applied after it.

Calling the function costs far more than pairing the few fixes that most tracks
have in a micro-batch.  So it is called for groups of tracks, by a hash of ``track_id``, and
pairs the fixes of a whole group at once.  The state of a group holds the last fix
of each of its tracks (``seq``, timestamp and coordinates), and is checkpointed with
the query, so a restart continues every track.

Within a micro-batch a group's rows arrive as unordered chunks; they are
concatenated, copies of one ``seq`` and rows without any dropped, and sorted by ``seq``.  A row
whose ``seq`` is not above the last one already seen for its track is a
redelivery and gives no row.  Across batches the order is arrival order, so
the stream equals the batch enrichment when batches arrive in ``seq`` order
per track.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StructField, StructType

from trackstream.functions.geo import EARTH_RADIUS_KM, PARIS, landmark_distance_km
from trackstream.functions.labels import orbit_phase_label
from trackstream.operators.track import ground_speed
from trackstream.session import ship_package

#: Groups of tracks. The number is part of a checkpoint: a stream can't go on with another one.
TRACK_GROUPS = 128
GROUP = "_group"

FIX_COLUMNS = ["track_id", "seq", "timestamp", "latitude", "longitude"]
#: All but the keys may be missing, which is NaN.
FIX_TYPES = ["int64", "int64", "float64", "float64", "float64"]

#: Last fix of each track of a group, as one array for each column, in the order of ``track_id``.
STATE_SCHEMA = StructType(
    [StructField(c, ArrayType(LongType() if kind == "int64" else DoubleType())) for c, kind in zip(FIX_COLUMNS, FIX_TYPES)]
)

PAIR_FIELDS = [
    StructField("prev_seq", LongType()),
    StructField("prev_timestamp", LongType()),
    StructField("prev_latitude", DoubleType()),
    StructField("prev_longitude", DoubleType()),
    StructField("has_prev", BooleanType()),
]


def _starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _pair_with_state(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    fixes = pd.concat(list(chunks), ignore_index=True)
    fixes = fixes[fixes["seq"].notna()]
    last = [np.array(values, kind) for values, kind in zip(state.get if state.exists else [[]] * 5, FIX_TYPES)]
    known = len(last[0])
    if known:
        tracks = fixes["track_id"].fillna(0).to_numpy("int64")
        at = np.searchsorted(last[0], tracks).clip(max=known - 1)
        fixes = fixes[(last[0][at] != tracks) | (fixes["seq"].to_numpy("int64") > last[1][at])]
    if fixes.empty:
        return
    # The last fixes stand in front of the new ones. Only the group of fixes without a track has no track_id.
    new = [fixes["track_id"].fillna(0), *(fixes[c] for c in FIX_COLUMNS[1:])]
    lineup = [np.append(old, column.to_numpy(kind)) for old, column, kind in zip(last, new, FIX_TYPES)]
    track, seq = lineup[:2]
    order = np.lexsort((seq, track))
    order = order[_starts(track[order]) | _starts(seq[order])]
    first = _starts(track[order])
    state.update(tuple(values[order[np.append(first[1:], True)]].tolist() for values in lineup))
    fresh = order >= known
    prev, no_prev = np.append(0, order[:-1])[fresh], first[fresh]
    pairs = fixes.iloc[order[fresh] - known].drop(columns=GROUP)
    pairs["prev_seq"] = pd.arrays.IntegerArray(seq[prev], no_prev)
    for name, values in zip(FIX_COLUMNS[2:], lineup[2:]):
        pairs[f"prev_{name}"] = np.where(no_prev, np.nan, values[prev])
    pairs["prev_timestamp"] = pairs["prev_timestamp"].astype("Int64")
    pairs["has_prev"] = ~no_prev
    yield pairs


def pair_with_previous_stream(positions: DataFrame) -> DataFrame:
    """Add ``prev_seq, prev_timestamp, prev_latitude, prev_longitude, has_prev`` on a stream."""
    ship_package(positions.sparkSession)
    out_schema = StructType(list(positions.schema.fields) + PAIR_FIELDS)
    group = F.when(F.col("track_id").isNotNull(), F.pmod(F.xxhash64("track_id"), F.lit(TRACK_GROUPS)))
    return positions.withColumn(GROUP, group).groupBy(GROUP).applyInPandasWithState(
        _pair_with_state,
        outputStructType=out_schema,
        stateStructType=STATE_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def enrich_track_stream(
    positions: DataFrame,
    landmark: tuple[float, float] = PARIS,
    radius_km: float = EARTH_RADIUS_KM,
    keep: list[str] | None = None,
) -> DataFrame:
    """Streaming counterpart of :func:`trackstream.operators.track.enrich_track`.

    Input columns: ``track_id, seq, timestamp, latitude, longitude`` and the
    ``keep`` columns, which are passed through.
    """
    keep = list(keep or [])
    narrow = positions.select("track_id", "seq", "timestamp", "latitude", "longitude", *keep)
    paired = pair_with_previous_stream(narrow)
    has_prev = F.col("has_prev")
    dt = F.col("timestamp") - F.col("prev_timestamp")
    return paired.select(
        "track_id",
        "seq",
        "timestamp",
        "latitude",
        "longitude",
        ground_speed(dt, F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"),
                     F.col("longitude"), has_prev, radius_km).alias("velocity_km_s"),
        landmark_distance_km("latitude", "longitude", landmark, 2, radius_km).alias("distance_to_paris_km"),
        orbit_phase_label(has_prev, F.col("latitude"), F.col("prev_latitude")).alias("orbit_phase"),
        *keep,
    )
