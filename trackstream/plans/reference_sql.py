"""Reference SQL of the batch queries, for DuckDB over the same tables.

Each constant states in plain SQL what one query returns, with the tables
registered as views under their own names.  The test suite runs these
statements in DuckDB and compares the results with the Spark plans; they
are independent restatements, not the way the plans are executed.
"""

from __future__ import annotations

# Degrees to radians, the same double the Spark expressions multiply by.
DEG = "0.017453292519943295::DOUBLE"
# Default landmark (Paris), latitude and longitude in degrees.
LANDMARK_LAT, LANDMARK_LON = "48.8566::DOUBLE", "2.3522::DOUBLE"


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Great-circle km on a 6371 km sphere, h clamped to at most 1."""
    h = (
        f"(pow(sin(({lat2} * {DEG} - {lat1} * {DEG}) / 2), 2) + cos({lat1} * {DEG}) * cos({lat2} * {DEG})"
        f" * pow(sin(({lon2} * {DEG} - {lon1} * {DEG}) / 2), 2))"
    )
    hc = f"(CASE WHEN {h} > 1 THEN 1.0::DOUBLE ELSE {h} END)"
    return f"(12742.0::DOUBLE * atan2(sqrt({hc}), sqrt(1.0::DOUBLE - {hc})))"


def round4(x: str) -> str:
    """Half away from zero to 4 decimals on the shortest decimal text."""
    return f"round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE"


def units(x: str) -> str:
    return f"round({x} * 10000.0::DOUBLE)::BIGINT"


def exact_mean(s: str, n: str) -> str:
    return (
        f"(CASE WHEN {n} > 0 THEN (sign({s}) * (abs({s}) // {n} + CASE WHEN 2 * (abs({s}) % {n}) >= {n}"
        f" THEN 1 ELSE 0 END))::DOUBLE / 10000.0::DOUBLE END)"
    )


def stddev4(s: str, q: str, n: str) -> str:
    return (
        f"(CASE WHEN {n} >= 2 THEN " + round4(f"(sqrt((({n})::HUGEINT * {q} - {s} * {s})::DOUBLE"
        f" / ((({n})::HUGEINT * ({n} - 1))::DOUBLE)) / 10000.0::DOUBLE)") + " END)"
    )


def window_start(ts: str, size: int) -> str:
    return f"({ts} - ((({ts}) % {size}) + {size}) % {size})"


# ------------------------------------------------------------------ fragments

PARSED_LINES_CTE = """
lines_json AS (
  SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS j
  FROM fix_lines WHERE NOT regexp_matches(line, '^\\s*$')
),
parsed AS (
  SELECT *,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.latitude') IN ('DOUBLE','UBIGINT','BIGINT')
         THEN json_extract(j, '$.latitude')::DOUBLE END AS latitude,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.longitude') IN ('DOUBLE','UBIGINT','BIGINT')
         THEN json_extract(j, '$.longitude')::DOUBLE END AS longitude,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.timestamp') IN ('UBIGINT','BIGINT')
         THEN json_extract(j, '$.timestamp')::BIGINT END AS timestamp,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.fetch_time') = 'VARCHAR'
         THEN json_extract_string(j, '$.fetch_time') END AS fetch_time,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.altitude_km') IN ('DOUBLE','UBIGINT','BIGINT')
         THEN json_extract(j, '$.altitude_km')::DOUBLE END AS altitude_km,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.velocity_km_s') IN ('DOUBLE','UBIGINT','BIGINT')
         THEN json_extract(j, '$.velocity_km_s')::DOUBLE END AS velocity_km_s,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.distance_to_paris_km') IN ('DOUBLE','UBIGINT','BIGINT')
         THEN json_extract(j, '$.distance_to_paris_km')::DOUBLE END AS distance_to_paris_km,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.orbit_phase') = 'VARCHAR'
         THEN json_extract_string(j, '$.orbit_phase') END AS orbit_phase
  FROM lines_json
)"""

RAW_COLUMNS = (
    "latitude, longitude, timestamp, fetch_time, altitude_km, velocity_km_s, distance_to_paris_km, orbit_phase"
)

PROCESSED_CTE = PARSED_LINES_CTE + f""",
processed AS (
  SELECT *,
    {round4('latitude')} AS r_latitude, {round4('longitude')} AS r_longitude,
    {round4('velocity_km_s')} AS r_velocity,
    to_timestamp(timestamp) AS event_time,
    CASE WHEN latitude >= 0 THEN 'North' ELSE 'South' END AS hemisphere_ns,
    CASE WHEN longitude >= 0 THEN 'East' ELSE 'West' END AS hemisphere_ew
  FROM parsed
)"""

PROCESSED_COLUMNS = (
    "r_latitude AS latitude, r_longitude AS longitude, timestamp, fetch_time, altitude_km,"
    " r_velocity AS velocity_km_s, distance_to_paris_km, orbit_phase, event_time, hemisphere_ns, hemisphere_ew"
)

DISTINCT_POSITIONS_CTE = """
pos AS (SELECT DISTINCT track_id, seq, timestamp, latitude, longitude FROM track_positions)"""

PAIRED_CTE = """
paired AS (
  SELECT *, lag(seq) OVER w AS prev_seq, lag(timestamp) OVER w AS prev_timestamp,
         lag(latitude) OVER w AS prev_latitude, lag(longitude) OVER w AS prev_longitude,
         timestamp - lag(timestamp) OVER w AS dt, row_number() OVER w > 1 AS has_prev
  FROM pos WINDOW w AS (PARTITION BY track_id ORDER BY seq)
)"""

ENRICHED_CTE = f"""
enriched AS (
  SELECT track_id, seq, timestamp, latitude, longitude,
    CASE WHEN NOT has_prev THEN 0.0::DOUBLE WHEN dt <= 0 THEN 0.0::DOUBLE
         ELSE round_even({haversine('prev_latitude', 'prev_longitude', 'latitude', 'longitude')} / dt, 4)
    END AS velocity_km_s,
    round_even({haversine(LANDMARK_LAT, LANDMARK_LON, 'latitude', 'longitude')}, 2) AS distance_to_paris_km,
    CASE WHEN NOT has_prev THEN 'UNKNOWN' WHEN latitude > prev_latitude THEN 'ASCENDING'
         ELSE 'DESCENDING' END AS orbit_phase
  FROM paired
)"""

ENRICHED_POSITIONS = "WITH" + DISTINCT_POSITIONS_CTE + "," + PAIRED_CTE + "," + ENRICHED_CTE


def stats_select(source: str, keys: str = "") -> str:
    """Window statistics of ``source`` (columns latitude, longitude, velocity_km_s, timestamp)."""
    key_sel = f"{keys}, " if keys else ""
    key_grp = f", {keys}" if keys else ""
    return f"""
SELECT {key_sel}to_timestamp(ws) AS window_start, to_timestamp(ws + 60) AS window_end,
  count(*) AS data_points,
  {exact_mean('sum(' + units('latitude') + ')', 'count(latitude)')} AS avg_latitude,
  {exact_mean('sum(' + units('longitude') + ')', 'count(longitude)')} AS avg_longitude,
  {exact_mean('sum(' + units('velocity_km_s') + ')', 'count(velocity_km_s)')} AS avg_velocity,
  max(velocity_km_s) AS max_velocity, min(velocity_km_s) AS min_velocity,
  {stddev4('sum(' + units('velocity_km_s') + ')',
           'sum(' + units('velocity_km_s') + '::HUGEINT * ' + units('velocity_km_s') + ')',
           'count(velocity_km_s)')} AS velocity_stddev
FROM (SELECT *, {window_start('timestamp', 60)} AS ws FROM {source} WHERE timestamp IS NOT NULL)
GROUP BY ws{key_grp}"""


# ------------------------------------------------------------- landed lines

SCHEMA_ENFORCED_READ_SQL = "WITH" + PARSED_LINES_CTE + f"\nSELECT {RAW_COLUMNS} FROM parsed"

EVENT_TIME_SQL = "WITH" + PARSED_LINES_CTE + f"\nSELECT {RAW_COLUMNS}, to_timestamp(timestamp) AS event_time FROM parsed"

HEMISPHERE_NS_SQL = "WITH" + PARSED_LINES_CTE + """
SELECT latitude, timestamp, CASE WHEN latitude >= 0 THEN 'North' ELSE 'South' END AS hemisphere_ns FROM parsed"""

HEMISPHERE_EW_SQL = "WITH" + PARSED_LINES_CTE + """
SELECT longitude, timestamp, CASE WHEN longitude >= 0 THEN 'East' ELSE 'West' END AS hemisphere_ew FROM parsed"""

ROUND_MEASURES_SQL = "WITH" + PARSED_LINES_CTE + f"""
SELECT {round4('latitude')} AS latitude, {round4('longitude')} AS longitude, timestamp, fetch_time, altitude_km,
  {round4('velocity_km_s')} AS velocity_km_s, distance_to_paris_km, orbit_phase FROM parsed"""

PROCESSED_FIXES_SQL = "WITH" + PROCESSED_CTE + f"\nSELECT {PROCESSED_COLUMNS} FROM processed"

MONITOR_VIEW_SQL = "WITH" + PROCESSED_CTE + """
SELECT event_time, r_latitude AS latitude, r_longitude AS longitude, r_velocity AS velocity_km_s,
  distance_to_paris_km, orbit_phase, hemisphere_ns, hemisphere_ew FROM processed"""

WINDOW_STATISTICS_SQL = (
    "WITH" + PROCESSED_CTE + ",\nproc AS (SELECT r_latitude AS latitude, r_longitude AS longitude,"
    " r_velocity AS velocity_km_s, timestamp FROM processed)" + stats_select("proc")
)

WINDOW_COUNT_SQL = f"SELECT window_start, window_end, data_points FROM ({WINDOW_STATISTICS_SQL})"
WINDOW_MEANS_SQL = (
    f"SELECT window_start, window_end, avg_latitude, avg_longitude, avg_velocity FROM ({WINDOW_STATISTICS_SQL})"
)
WINDOW_EXTREMES_SQL = f"SELECT window_start, window_end, max_velocity, min_velocity FROM ({WINDOW_STATISTICS_SQL})"
WINDOW_STDDEV_SQL = f"SELECT window_start, window_end, velocity_stddev FROM ({WINDOW_STATISTICS_SQL})"

HEMISPHERE_WINDOW_COUNTS_SQL = "WITH" + PROCESSED_CTE + f"""
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 60) AS window_end, hemisphere_ns, hemisphere_ew,
  count(*) AS data_points
FROM (SELECT *, {window_start('timestamp', 60)} AS ws FROM processed WHERE timestamp IS NOT NULL)
GROUP BY ws, hemisphere_ns, hemisphere_ew"""

LANDED_FILE_DELAY_SQL = "WITH" + PARSED_LINES_CTE + """,
files AS (SELECT file_name, max(landed_at) AS landed_at FROM fix_lines GROUP BY file_name),
recs AS (SELECT file_name, count(timestamp) AS records, max(timestamp) AS max_ts FROM parsed GROUP BY file_name)
SELECT f.file_name, f.landed_at, coalesce(r.records, 0)::BIGINT AS records, to_timestamp(r.max_ts) AS max_event_time,
  (epoch_us(f.landed_at) - r.max_ts * 1000000)::DOUBLE / 1e6::DOUBLE AS delay_s
FROM files f LEFT JOIN recs r USING (file_name)"""

# ------------------------------------------------------------- positions

ENRICHED_TRACK_SQL = ENRICHED_POSITIONS + "\nSELECT * FROM enriched"

PREVIOUS_FIX_SQL = "WITH" + DISTINCT_POSITIONS_CTE + "," + PAIRED_CTE + """
SELECT track_id, seq, prev_seq, prev_timestamp, prev_latitude, prev_longitude, dt FROM paired"""

GROUND_SPEED_SQL = ENRICHED_POSITIONS + "\nSELECT track_id, seq, velocity_km_s FROM enriched"
ORBIT_PHASE_SQL = ENRICHED_POSITIONS + "\nSELECT track_id, seq, orbit_phase FROM enriched"

LANDMARK_DISTANCE_SQL = "WITH" + DISTINCT_POSITIONS_CTE + f"""
SELECT track_id, seq, round_even({haversine(LANDMARK_LAT, LANDMARK_LON, 'latitude', 'longitude')}, 2)
  AS distance_to_paris_km FROM pos"""

MINUTE_STATISTICS_FROM_POSITIONS_SQL = ENRICHED_POSITIONS + f""",
proc AS (SELECT track_id, timestamp, {round4('latitude')} AS latitude, {round4('longitude')} AS longitude,
  {round4('velocity_km_s')} AS velocity_km_s FROM enriched)""" + stats_select("proc")

TRACK_WINDOW_STATISTICS_SQL = ENRICHED_POSITIONS + f""",
proc AS (SELECT track_id, timestamp, {round4('latitude')} AS latitude, {round4('longitude')} AS longitude,
  {round4('velocity_km_s')} AS velocity_km_s FROM enriched)""" + stats_select("proc", "track_id")

KIND_WINDOW_STATISTICS_SQL = ENRICHED_POSITIONS + f"""
SELECT r.object_kind, to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end,
  count(*) AS data_points, count(DISTINCT e.track_id) AS tracks,
  {exact_mean('sum(' + units('velocity_km_s') + ')', 'count(velocity_km_s)')} AS avg_velocity,
  max(velocity_km_s) AS max_velocity
FROM (SELECT *, {window_start('timestamp', 3600)} AS ws FROM enriched) e
JOIN collector_runs r ON r.track_id = e.track_id
GROUP BY r.object_kind, ws"""

DAILY_ACTIVITY_SQL = ENRICHED_POSITIONS + """
SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS day, count(DISTINCT track_id) AS tracks,
  count(*) AS fixes, count(*) FILTER (WHERE orbit_phase = 'ASCENDING') AS ascending,
  count(*) FILTER (WHERE orbit_phase = 'DESCENDING') AS descending,
  count(*) FILTER (WHERE orbit_phase = 'UNKNOWN') AS unknown
FROM enriched GROUP BY 1"""

SPEED_BY_KIND_SQL = ENRICHED_POSITIONS + f"""
SELECT r.object_kind, count(DISTINCT e.track_id) AS tracks, count(*) AS fixes,
  {exact_mean('sum(' + units('velocity_km_s') + ')', 'count(velocity_km_s)')} AS avg_velocity,
  max(velocity_km_s) AS max_velocity
FROM enriched e JOIN collector_runs r ON r.track_id = e.track_id GROUP BY r.object_kind"""

PROCESSED_FIX_EXPORT_SQL = ENRICHED_POSITIONS + f"""
SELECT track_id, seq, {round4('latitude')} AS latitude, {round4('longitude')} AS longitude, timestamp,
  NULL::VARCHAR AS fetch_time, NULL::DOUBLE AS altitude_km, {round4('velocity_km_s')} AS velocity_km_s,
  distance_to_paris_km, orbit_phase, to_timestamp(timestamp) AS event_time,
  CASE WHEN latitude >= 0 THEN 'North' ELSE 'South' END AS hemisphere_ns,
  CASE WHEN longitude >= 0 THEN 'East' ELSE 'West' END AS hemisphere_ew,
  DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS event_date
FROM enriched"""

JSON_LANDING_SQL = ENRICHED_POSITIONS + """
SELECT latitude, longitude, timestamp, NULL::VARCHAR AS fetch_time, NULL::DOUBLE AS altitude_km, velocity_km_s,
  distance_to_paris_km, orbit_phase FROM enriched"""

TRACK_SUMMARY_SQL = "WITH" + DISTINCT_POSITIONS_CTE + """,
t AS (SELECT track_id, count(*) AS fixes, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
      FROM pos GROUP BY track_id)
SELECT t.track_id, fixes, first_timestamp, last_timestamp,
  (last_timestamp - first_timestamp + r.interval_s)::BIGINT AS elapsed_s,
  CASE WHEN last_timestamp - first_timestamp + r.interval_s > 0
       THEN round_even(fixes / (last_timestamp - first_timestamp + r.interval_s), 2) END AS rate
FROM t LEFT JOIN collector_runs r USING (track_id)"""

TRACK_DISTANCE_TRAVELLED_SQL = "WITH" + DISTINCT_POSITIONS_CTE + "," + PAIRED_CTE + f"""
SELECT track_id,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND prev_latitude IS NOT NULL
                   AND prev_longitude IS NOT NULL) AS steps,
  coalesce(sum(CAST({haversine('prev_latitude', 'prev_longitude', 'latitude', 'longitude')} AS DECIMAL(38,18))),
           0)::DOUBLE AS distance_km
FROM paired GROUP BY track_id"""

EQUATOR_CROSSINGS_SQL = "WITH" + DISTINCT_POSITIONS_CTE + "," + PAIRED_CTE + """
SELECT track_id, northward, southward, northward + southward AS crossings FROM (
  SELECT track_id, count(*) FILTER (WHERE prev_latitude < 0 AND latitude >= 0) AS northward,
         count(*) FILTER (WHERE prev_latitude >= 0 AND latitude < 0) AS southward
  FROM paired GROUP BY track_id)"""

ANTIMERIDIAN_CROSSINGS_SQL = "WITH" + DISTINCT_POSITIONS_CTE + "," + PAIRED_CTE + """
SELECT track_id, eastward, westward, eastward + westward AS crossings FROM (
  SELECT track_id,
    count(*) FILTER (WHERE abs(longitude - prev_longitude) > 180 AND prev_longitude > 0 AND longitude < 0) AS eastward,
    count(*) FILTER (WHERE abs(longitude - prev_longitude) > 180 AND prev_longitude < 0 AND longitude > 0) AS westward
  FROM paired GROUP BY track_id)"""

TIME_STEP_ANOMALIES_SQL = "WITH" + DISTINCT_POSITIONS_CTE + "," + PAIRED_CTE + """,
m AS (SELECT *, max(timestamp) OVER (PARTITION BY track_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                      AND 1 PRECEDING) AS prior_max FROM paired)
SELECT track_id, count(*) FILTER (WHERE has_prev) AS steps, count(*) FILTER (WHERE dt = 0) AS zero_steps,
  count(*) FILTER (WHERE dt < 0) AS negative_steps, count(*) FILTER (WHERE timestamp < prior_max) AS out_of_order
FROM m GROUP BY track_id"""

TRACK_GAP_REPORT_SQL = "WITH" + DISTINCT_POSITIONS_CTE + "," + PAIRED_CTE + """
SELECT p.track_id, p.seq, p.prev_seq, p.dt, r.interval_s
FROM paired p JOIN collector_runs r USING (track_id) WHERE p.dt > 3 * r.interval_s"""

RECEIPT_LATENCY_SQL = """
WITH pos AS (SELECT DISTINCT track_id, seq, timestamp, received_at FROM track_positions)
SELECT track_id, count(*) AS fixes,
  avg(epoch_us(received_at) - timestamp * 1000000) / 1e6::DOUBLE AS avg_latency_s,
  max(epoch_us(received_at) - timestamp * 1000000) / 1e6::DOUBLE AS max_latency_s
FROM pos GROUP BY track_id"""

REPEATED_DELIVERY_REPORT_SQL = """
SELECT track_id, count(*) AS rows, count(DISTINCT seq) AS fixes, count(*) - count(DISTINCT seq) AS repeated
FROM track_positions GROUP BY track_id"""

ORBIT_PHASE_SEGMENTS_SQL = ENRICHED_POSITIONS + """,
flagged AS (SELECT *, CASE WHEN lag(orbit_phase) OVER w IS DISTINCT FROM orbit_phase THEN 1 ELSE 0 END AS starts
            FROM enriched WINDOW w AS (PARTITION BY track_id ORDER BY seq)),
seg AS (SELECT *, sum(starts) OVER (PARTITION BY track_id ORDER BY seq) AS segment FROM flagged)
SELECT track_id, min(seq) AS first_seq, max(seq) AS last_seq, any_value(orbit_phase) AS orbit_phase,
  count(*) AS fixes, arg_min(timestamp, seq) AS start_timestamp, arg_max(timestamp, seq) AS end_timestamp
FROM seg GROUP BY track_id, segment"""

ORBIT_PERIOD_ESTIMATE_SQL = "WITH" + DISTINCT_POSITIONS_CTE + "," + PAIRED_CTE + """,
c AS (SELECT track_id, seq, timestamp FROM paired WHERE prev_latitude < 0 AND latitude >= 0),
d AS (SELECT track_id, timestamp - lag(timestamp) OVER (PARTITION BY track_id ORDER BY seq) AS diff FROM c)
SELECT track_id, count(*) AS crossings, quantile_disc(diff, 0.5)::BIGINT AS period_s
FROM d GROUP BY track_id HAVING count(*) >= 2"""

RUN_COVERAGE_SQL = """
SELECT r.track_id, r.object_kind,
  coalesce((SELECT count(DISTINCT seq) FROM track_positions p WHERE p.track_id = r.track_id), 0) AS positions,
  coalesce((SELECT count(DISTINCT seq) FROM position_payloads q WHERE q.track_id = r.track_id), 0) AS polls,
  coalesce((SELECT count(*) FROM fix_lines l WHERE regexp_extract(l.file_name, '^raw/run-(\\d+)/', 1)
            = CAST(r.track_id AS VARCHAR)), 0) AS landed_lines
FROM collector_runs r"""

# ------------------------------------------------------------- landmarks

HAVERSINE_DISTANCE_SQL = f"""
SELECT a.landmark_id AS from_id, b.landmark_id AS to_id,
  {haversine('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_km
FROM landmarks a, landmarks b"""

NEAREST_LANDMARK_SQL = "WITH" + DISTINCT_POSITIONS_CTE + f""",
d AS (SELECT p.track_id, p.seq, l.landmark_id,
        {haversine('p.latitude', 'p.longitude', 'l.latitude', 'l.longitude')} AS dist
      FROM pos p, landmarks l WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL),
best AS (SELECT track_id, seq, arg_min(landmark_id, (dist, landmark_id)) AS landmark_id,
           min(dist) AS dist FROM d GROUP BY track_id, seq)
SELECT p.track_id, p.seq, b.landmark_id, round_even(b.dist, 2) AS distance_km
FROM pos p LEFT JOIN best b USING (track_id, seq)"""

LANDMARK_CLOSEST_APPROACH_SQL = "WITH" + DISTINCT_POSITIONS_CTE + f""",
d AS (SELECT p.track_id, p.seq, p.timestamp, l.landmark_id,
        {haversine('p.latitude', 'p.longitude', 'l.latitude', 'l.longitude')} AS dist
      FROM pos p, landmarks l WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL)
SELECT track_id, landmark_id, round_even(min(dist), 2) AS min_distance_km,
  arg_min(timestamp, (dist, seq)) AS at_timestamp, arg_min(seq, (dist, seq)) AS at_seq
FROM d GROUP BY track_id, landmark_id"""

CLOSE_APPROACHES_SQL = "WITH" + DISTINCT_POSITIONS_CTE + f""",
located AS (SELECT * FROM pos WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT a.track_id AS track_a, b.track_id AS track_b, a.timestamp,
  round_even(min({haversine('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')}), 2) AS min_distance_km
FROM located a JOIN located b ON a.timestamp = b.timestamp AND a.track_id < b.track_id
WHERE {haversine('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 50.0::DOUBLE
GROUP BY a.track_id, b.track_id, a.timestamp"""

# ------------------------------------------------------------- payloads

NUMBER_RE = "'^-?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"
INTEGER_RE = "'^-?[0-9]+$'"

DECODED_PAYLOADS_CTE = f"""
pj AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j
       FROM position_payloads),
typed AS (
  SELECT *, json_extract_string(j, '$.message') AS message,
    CASE WHEN json_type(j, '$.timestamp') IN ('UBIGINT','BIGINT') THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT)
         WHEN json_type(j, '$.timestamp') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.timestamp'), {INTEGER_RE})
         THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS ts,
    CASE WHEN json_type(j, '$.iss_position.latitude') IN ('UBIGINT','BIGINT','DOUBLE')
           OR (json_type(j, '$.iss_position.latitude') = 'VARCHAR'
               AND regexp_matches(json_extract_string(j, '$.iss_position.latitude'), {NUMBER_RE}))
         THEN TRY_CAST(json_extract_string(j, '$.iss_position.latitude') AS DOUBLE) END AS lat,
    CASE WHEN json_type(j, '$.iss_position.longitude') IN ('UBIGINT','BIGINT','DOUBLE')
           OR (json_type(j, '$.iss_position.longitude') = 'VARCHAR'
               AND regexp_matches(json_extract_string(j, '$.iss_position.longitude'), {NUMBER_RE}))
         THEN TRY_CAST(json_extract_string(j, '$.iss_position.longitude') AS DOUBLE) END AS lon
  FROM pj
)"""

DECODE_POSITIONS_SQL = "WITH" + DECODED_PAYLOADS_CTE + """
SELECT track_id, seq, received_at, message, ts AS timestamp, lat AS latitude, lon AS longitude
FROM typed WHERE j IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL"""

SUCCESS_FILTER_SQL = f"SELECT * FROM ({DECODE_POSITIONS_SQL}) WHERE message = 'success'"

INGEST_STAMP_SQL = f"""
SELECT track_id, seq, latitude, longitude, timestamp,
  strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%dT%H:%M:%S.%f') AS fetch_time, 408.0::DOUBLE AS altitude_km
FROM ({SUCCESS_FILTER_SQL})"""

FIX_NUMBER_SQL = f"""
SELECT track_id, seq, row_number() OVER (PARTITION BY track_id ORDER BY seq) AS fix_number
FROM (SELECT DISTINCT track_id, seq FROM ({SUCCESS_FILTER_SQL}))"""

FIX_COLLECTION_SQL = f"""
WITH acc AS (SELECT DISTINCT track_id, seq, timestamp, latitude, longitude, received_at FROM ({SUCCESS_FILTER_SQL})),
pos AS (SELECT * FROM acc),""" + PAIRED_CTE + "," + ENRICHED_CTE.replace(
    "SELECT track_id, seq, timestamp, latitude, longitude,",
    "SELECT track_id, seq, timestamp, latitude, longitude, received_at,",
) + """
SELECT track_id, seq, latitude, longitude, timestamp,
  strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%dT%H:%M:%S.%f') AS fetch_time, 408.0::DOUBLE AS altitude_km,
  velocity_km_s, distance_to_paris_km, orbit_phase
FROM enriched"""

PAYLOAD_VALIDATION_SQL = "WITH" + DECODED_PAYLOADS_CTE.replace(
    "FROM position_payloads", "FROM (SELECT DISTINCT ON (track_id, seq) * FROM position_payloads)"
) + """,
st AS (SELECT track_id,
  CASE WHEN j IS NULL THEN 'not_json'
       WHEN message IS NULL OR message <> 'success' THEN 'not_success'
       WHEN ts IS NULL OR lat IS NULL OR lon IS NULL THEN 'bad_fields'
       ELSE 'accepted' END AS status FROM typed)
SELECT track_id, count(*) AS polls, count(*) FILTER (WHERE status = 'accepted') AS accepted,
  count(*) FILTER (WHERE status = 'not_success') AS not_success,
  count(*) FILTER (WHERE status = 'bad_fields') AS bad_fields,
  count(*) FILTER (WHERE status = 'not_json') AS not_json
FROM st GROUP BY track_id"""

CREW_CTE = """
cj AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j
       FROM crew_payloads),
crew AS (
  SELECT poll_id, received_at, j,
    CASE WHEN json_type(j, '$.number') IN ('UBIGINT','BIGINT') THEN TRY_CAST(json_extract_string(j, '$.number') AS BIGINT)
         WHEN json_type(j, '$.number') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.number'), '^-?[0-9]+$')
         THEN TRY_CAST(json_extract_string(j, '$.number') AS BIGINT) END AS number
  FROM cj
  WHERE json_extract_string(j, '$.message') = 'success' AND json_type(j, '$.people') = 'ARRAY'
)"""

DECODE_CREW_SQL = "WITH" + CREW_CTE + """
SELECT poll_id, strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%dT%H:%M:%S.%f') AS fetch_time, number,
  CAST(json_extract(j, '$.people[*]') AS VARCHAR[]) AS people
FROM crew WHERE number IS NOT NULL"""

CREW_COUNT_CHECK_SQL = "WITH" + CREW_CTE + """
SELECT poll_id, number, json_array_length(j, '$.people')::INTEGER AS listed,
  number = json_array_length(j, '$.people') AS consistent
FROM (SELECT DISTINCT ON (poll_id) * FROM crew WHERE number IS NOT NULL)"""

CREW_MEMBERS_SQL = "WITH" + CREW_CTE + """,
polls AS (SELECT DISTINCT ON (poll_id) * FROM crew WHERE number IS NOT NULL),
elems AS (SELECT poll_id, unnest(json_extract(j, '$.people[*]')) AS e,
                 unnest(range(1, json_array_length(j, '$.people')::BIGINT + 1)) AS position FROM polls)
SELECT poll_id, position::INTEGER AS position,
  CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') END AS name,
  CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.craft') = 'VARCHAR' THEN json_extract_string(e, '$.craft') END AS craft
FROM elems"""

CREW_STAYS_SQL = "WITH" + CREW_CTE + """,
polls AS (SELECT *, row_number() OVER (ORDER BY received_at, poll_id) AS number_of_poll, count(*) OVER () AS total
          FROM (SELECT DISTINCT ON (poll_id) * FROM crew WHERE number IS NOT NULL)),
elems AS (SELECT number_of_poll, total, poll_id, received_at, unnest(json_extract(j, '$.people[*]')) AS e FROM polls),
named AS (SELECT DISTINCT json_extract_string(e, '$.name') AS name, number_of_poll, total, poll_id, received_at FROM elems
          WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.name') = 'VARCHAR'),
runs AS (SELECT *, number_of_poll - row_number() OVER (PARTITION BY name ORDER BY number_of_poll) AS run FROM named)
SELECT name, arg_min(poll_id, number_of_poll) AS first_poll_id, arg_max(poll_id, number_of_poll) AS last_poll_id,
  min(received_at) AS first_seen, max(received_at) AS last_seen, count(*) AS polls, max(number_of_poll) = max(total) AS aboard
FROM runs GROUP BY name, run"""

POSITION_HEATMAP_SQL = """
WITH fixes AS (SELECT DISTINCT ON (track_id, seq) * FROM track_positions
               WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
cells AS (SELECT zoom::INTEGER AS zoom, 180 / pow(2, zoom) AS size, track_id,
            CASE WHEN longitude = 180 THEN 0 ELSE floor((longitude + 180) / (180 / pow(2, zoom))) END AS x,
            least(floor((latitude + 90) / (180 / pow(2, zoom))), pow(2, zoom) - 1) AS y
          FROM fixes, range(0, 9) AS levels(zoom))
SELECT zoom, x * size - 180 AS west, y * size - 90 AS south, count(*) AS fixes, count(DISTINCT track_id) AS tracks
FROM cells GROUP BY zoom, size, x, y"""

FIX_LINE_VALIDATION_SQL = """
WITH lj AS (SELECT *, regexp_matches(line, '^\\s*$') AS blank,
                   CASE WHEN json_valid(line) AND json_type(line::JSON) = 'OBJECT' THEN line::JSON END AS j
            FROM fix_lines),
cls AS (SELECT file_name, blank, NOT blank AND j IS NULL AS malformed, NOT blank AND j IS NOT NULL AS record,
  NOT blank AND j IS NOT NULL AND json_type(j, '$.distance_to_paris_km') IS NULL
      AND json_type(j, '$.orbit_phase') IS NULL AS six_field,
  NOT blank AND j IS NOT NULL AND (
       json_type(j, '$.latitude') NOT IN ('DOUBLE','UBIGINT','BIGINT')
    OR json_type(j, '$.longitude') NOT IN ('DOUBLE','UBIGINT','BIGINT')
    OR json_type(j, '$.altitude_km') NOT IN ('DOUBLE','UBIGINT','BIGINT')
    OR json_type(j, '$.velocity_km_s') NOT IN ('DOUBLE','UBIGINT','BIGINT')
    OR json_type(j, '$.distance_to_paris_km') NOT IN ('DOUBLE','UBIGINT','BIGINT')
    OR json_type(j, '$.timestamp') NOT IN ('UBIGINT','BIGINT')
    OR json_type(j, '$.fetch_time') <> 'VARCHAR'
    OR json_type(j, '$.orbit_phase') <> 'VARCHAR') AS bad_values
  FROM lj)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE blank) AS blank,
  count(*) FILTER (WHERE malformed) AS malformed, count(*) FILTER (WHERE record) AS records,
  count(*) FILTER (WHERE six_field) AS six_field, count(*) FILTER (WHERE coalesce(bad_values, false)) AS bad_values
FROM cls GROUP BY file_name"""

FLEET_COVERAGE_GAPS_SQL = """
WITH span AS (SELECT min(timestamp) // 60 AS low, max(timestamp) // 60 AS high FROM track_positions),
minutes AS (SELECT k.object_kind, m.minute FROM (SELECT DISTINCT object_kind FROM collector_runs) k,
              (SELECT unnest(range(low, high + 1)) AS minute FROM span) m),
held AS (SELECT DISTINCT object_kind, timestamp // 60 AS minute FROM track_positions JOIN collector_runs USING (track_id)),
free AS (SELECT *, minute - row_number() OVER (PARTITION BY object_kind ORDER BY minute) AS stretch
         FROM minutes ANTI JOIN held USING (object_kind, minute))
SELECT object_kind, to_timestamp(min(minute) * 60) AS gap_start, to_timestamp((max(minute) + 1) * 60) AS gap_end,
  count(*) AS minutes
FROM free GROUP BY object_kind, stretch"""


PROCESSED_FIX_STORE_SQL = "WITH" + PROCESSED_CTE + f""",
named AS (
  SELECT *, TRY_CAST(regexp_extract(file_name, '^raw/run-([0-9]+)/', 1) AS BIGINT) AS track_id FROM processed
),
newest AS (
  SELECT *, row_number() OVER (
    PARTITION BY track_id, timestamp ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS place
  FROM named WHERE track_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT track_id, {PROCESSED_COLUMNS} FROM newest WHERE place = 1"""


def _between(axis: str) -> str:
    """One coordinate of the point on the great circle between two unit vectors ``p`` and ``q``."""
    return f"(sin((1 - share) * angle) * p{axis} + sin(share * angle) * q{axis}) / sin(angle)"


TRACK_MINUTE_POSITIONS_SQL = f"""
WITH fixes AS (
  SELECT track_id, timestamp, arg_min(latitude, seq) AS latitude, arg_min(longitude, seq) AS longitude
  FROM track_positions WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
),
steps AS (
  SELECT *, lag(timestamp) OVER w AS t0, lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0
  FROM fixes WINDOW w AS (PARTITION BY track_id ORDER BY timestamp)
),
inner_minutes AS (
  SELECT *, unnest(range((t0 // 60 + 1) * 60, timestamp, 60)) AS instant FROM steps WHERE timestamp - t0 <= 300
),
vectors AS (
  SELECT *, (instant - t0)::DOUBLE / (timestamp - t0) AS share,
    cos(lat0 * {DEG}) * cos(lon0 * {DEG}) AS px, cos(lat0 * {DEG}) * sin(lon0 * {DEG}) AS py, sin(lat0 * {DEG}) AS pz,
    cos(latitude * {DEG}) * cos(longitude * {DEG}) AS qx, cos(latitude * {DEG}) * sin(longitude * {DEG}) AS qy,
    sin(latitude * {DEG}) AS qz
  FROM inner_minutes
),
angles AS (
  SELECT *, 2 * asin(least(sqrt((qx - px) ** 2 + (qy - py) ** 2 + (qz - pz) ** 2) / 2, 1.0::DOUBLE)) AS angle FROM vectors
),
points AS (
  SELECT *, CASE WHEN angle = 0 THEN px ELSE {_between('x')} END AS x, CASE WHEN angle = 0 THEN py ELSE {_between('y')} END AS y,
    CASE WHEN angle = 0 THEN pz ELSE {_between('z')} END AS z
  FROM angles
)
SELECT track_id, to_timestamp(instant) AS minute, atan2(z, sqrt(x * x + y * y)) / {DEG} AS latitude,
  atan2(y, x) / {DEG} AS longitude, timestamp - t0 AS gap_s FROM points
UNION ALL
SELECT track_id, to_timestamp(timestamp), latitude, longitude, 0 FROM fixes WHERE timestamp % 60 = 0"""

OLDER_RECORD_BACKFILL_SQL = "WITH" + PARSED_LINES_CTE + f""",
records AS (
  SELECT DISTINCT file_name, line_no, line, {RAW_COLUMNS}, regexp_extract(file_name, '^(.*)/', 1) AS run,
    TRY_CAST(regexp_extract(file_name, '([0-9]+)\\.json$', 1) AS BIGINT) AS number
  FROM parsed WHERE json_type(j) = 'OBJECT'
),
earlier AS (
  SELECT *, last_value(latitude IGNORE NULLS) OVER (
    PARTITION BY run ORDER BY number, file_name, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM records
),
phases AS (
  SELECT *, CASE WHEN latitude IS NULL THEN NULL WHEN before IS NULL THEN 'UNKNOWN'
    WHEN latitude > before THEN 'ASCENDING' ELSE 'DESCENDING' END AS phase
  FROM earlier
)
SELECT file_name, line_no, latitude, longitude, timestamp, fetch_time, altitude_km, velocity_km_s,
  coalesce(distance_to_paris_km,
    round_even({haversine(LANDMARK_LAT, LANDMARK_LON, 'latitude', 'longitude')}, 2)) AS distance_to_paris_km,
  coalesce(orbit_phase, first_value(phase) OVER (PARTITION BY file_name, line ORDER BY line_no)) AS orbit_phase
FROM phases"""
