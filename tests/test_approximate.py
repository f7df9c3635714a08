import math

import pandas as pd

from tests import compare
from trackstream.operators import approximate
from trackstream.operators.track import enrich_track
from trackstream.sources.tables import read_table


def _within(values, value, q):
    """True when ``value`` is a value of ``values`` whose rank is near ceil(q n)."""
    s = sorted(values)
    n = len(s)
    tol = max(1, math.floor(0.01 * n))
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == value]
    return any(abs(r - target) <= tol for r in ranks)


def test_speed_quantiles_and_track_medians_are_within_rank_tolerance(spark):
    pos = read_table(spark, compare.data_dir("odd"), "track_positions")
    enriched = enrich_track(pos)
    pdf = enriched.select("track_id", "timestamp", "velocity_km_s").toPandas().dropna()
    pdf["minute"] = pdf["timestamp"] // 60 * 60
    groups = {k: g["velocity_km_s"].tolist() for k, g in pdf.groupby("minute")}
    for r in approximate.speed_quantiles(enriched).collect():
        values = groups[int(pd.Timestamp(r.window_start).value // 10**9)]
        assert r.n == len(values)
        assert _within(values, r.p50, 0.5) and _within(values, r.p95, 0.95)
    per_track = {k: g["velocity_km_s"].tolist() for k, g in pdf.groupby("track_id")}
    for r in approximate.track_speed_median(enriched).collect():
        assert r.n == len(per_track[r.track_id])
        assert _within(per_track[r.track_id], r.median, 0.5)


def test_distinct_tracks_within_five_percent(spark):
    pos = read_table(spark, compare.data_dir("sf0.01"), "track_positions")
    pdf = pos.select("track_id", "timestamp").toPandas()
    pdf["hour"] = pdf["timestamp"] // 3600 * 3600
    exact = pdf.groupby("hour").agg(rows=("track_id", "size"), tracks=("track_id", "nunique"))
    for r in approximate.distinct_tracks(pos).collect():
        e = exact.loc[int(pd.Timestamp(r.window_start).value // 10**9)]
        assert r.rows == e["rows"]
        tol = 1 if e["tracks"] < 20 else 0.05 * e["tracks"]
        assert abs(r.tracks - e["tracks"]) <= tol
