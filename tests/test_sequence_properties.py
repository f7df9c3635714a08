"""The block-wise ordered context equals a plain ordered scan, for any block size."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import positions_df
from trackstream.operators.sequence import distinct_in_blocks, with_sequence_context

fix = st.tuples(
    st.integers(min_value=1, max_value=3),          # track
    st.integers(min_value=0, max_value=60),         # seq, with gaps and repeats
    st.integers(min_value=-5, max_value=40),        # timestamp, not ordered with seq
    st.one_of(st.none(), st.floats(min_value=-90, max_value=90, allow_nan=False)),
)


def _expected(rows):
    by_key = {}
    for track, seq, ts, lat in rows:
        by_key.setdefault((track, seq), (track, seq, ts, lat))
    out = {}
    for track in {k[0] for k in by_key}:
        ordered = sorted(v for k, v in by_key.items() if k[0] == track)
        prior = None
        for i, (_, seq, ts, lat) in enumerate(ordered):
            prev = ordered[i - 1] if i else None
            out[(track, seq)] = (
                None if prev is None else (prev[1], prev[2], prev[3]),
                i + 1,
                prior,
            )
            prior = ts if prior is None else max(prior, ts)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(fix, min_size=1, max_size=40), block=st.sampled_from([1, 2, 3, 7, 1 << 16]))
def test_context_equals_plain_scan(spark, rows, block):
    # Copies of one (track, seq) are equal in every column, as the tables promise.
    first = {}
    rows = [first.setdefault((t, s), (t, s, ts, lat)) for t, s, ts, lat in rows]
    df = positions_df(spark, [(t, s, ts, lat, 0.0) for t, s, ts, lat in rows])
    blocked = distinct_in_blocks(df, block)
    ctx = with_sequence_context(blocked, ["timestamp", "latitude"], position_name="pos", prior_max="timestamp")
    got = {
        (r.track_id, r.seq): (None if r._prev is None else tuple(r._prev), r.pos, r._prior_max)
        for r in ctx.collect()
    }
    assert got == _expected(rows)
