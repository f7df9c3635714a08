"""Every batch plan against its reference SQL in DuckDB, on two data sets."""

import pytest

from tests import compare
from trackstream.plans import batch
from trackstream.plans import reference_sql as R

# Plan and reference SQL of each query; distances summed or compared
# unrounded may differ in the last bits between the JVM's and C's sin/cos,
# so those compare with a relative tolerance of 1e-12.
CASES = {
    "schema_enforced_read": (batch.schema_enforced_read, R.SCHEMA_ENFORCED_READ_SQL, None),
    "event_time": (batch.event_time, R.EVENT_TIME_SQL, None),
    "hemisphere_ns": (batch.hemisphere_ns, R.HEMISPHERE_NS_SQL, None),
    "hemisphere_ew": (batch.hemisphere_ew, R.HEMISPHERE_EW_SQL, None),
    "round_measures": (batch.round_measures_query, R.ROUND_MEASURES_SQL, None),
    "processed_fixes": (batch.processed_fixes, R.PROCESSED_FIXES_SQL, None),
    "monitor_view": (batch.monitor_view_query, R.MONITOR_VIEW_SQL, None),
    "window_statistics": (batch.window_statistics_query, R.WINDOW_STATISTICS_SQL, None),
    "window_count": (batch.window_count, R.WINDOW_COUNT_SQL, None),
    "window_means": (batch.window_means, R.WINDOW_MEANS_SQL, None),
    "window_extremes": (batch.window_extremes, R.WINDOW_EXTREMES_SQL, None),
    "window_stddev": (batch.window_stddev, R.WINDOW_STDDEV_SQL, None),
    "hemisphere_window_counts": (batch.hemisphere_window_counts, R.HEMISPHERE_WINDOW_COUNTS_SQL, None),
    "landed_file_delay": (batch.landed_file_delay, R.LANDED_FILE_DELAY_SQL, None),
    "enriched_track": (batch.enriched_track, R.ENRICHED_TRACK_SQL, None),
    "previous_fix": (batch.previous_fix_query, R.PREVIOUS_FIX_SQL, None),
    "ground_speed": (batch.ground_speed, R.GROUND_SPEED_SQL, None),
    "orbit_phase": (batch.orbit_phase, R.ORBIT_PHASE_SQL, None),
    "landmark_distance": (batch.landmark_distance, R.LANDMARK_DISTANCE_SQL, None),
    "minute_statistics_from_positions": (
        batch.minute_statistics_from_positions, R.MINUTE_STATISTICS_FROM_POSITIONS_SQL, None),
    "track_window_statistics": (batch.track_window_statistics, R.TRACK_WINDOW_STATISTICS_SQL, None),
    "kind_window_statistics": (batch.kind_window_statistics, R.KIND_WINDOW_STATISTICS_SQL, None),
    "daily_activity": (batch.daily_activity, R.DAILY_ACTIVITY_SQL, None),
    "speed_by_kind": (batch.speed_by_kind, R.SPEED_BY_KIND_SQL, None),
    "processed_fix_export": (batch.processed_fix_export, R.PROCESSED_FIX_EXPORT_SQL, None),
    "json_landing": (batch.json_landing, R.JSON_LANDING_SQL, None),
    "track_summary": (batch.track_summary, R.TRACK_SUMMARY_SQL, None),
    "track_distance_travelled": (batch.track_distance_travelled, R.TRACK_DISTANCE_TRAVELLED_SQL, 9),
    "equator_crossings": (batch.equator_crossings, R.EQUATOR_CROSSINGS_SQL, None),
    "antimeridian_crossings": (batch.antimeridian_crossings, R.ANTIMERIDIAN_CROSSINGS_SQL, None),
    "time_step_anomalies": (batch.time_step_anomalies, R.TIME_STEP_ANOMALIES_SQL, None),
    "track_gap_report": (batch.track_gap_report, R.TRACK_GAP_REPORT_SQL, None),
    "receipt_latency": (batch.receipt_latency, R.RECEIPT_LATENCY_SQL, 9),
    "repeated_delivery_report": (batch.repeated_delivery_report, R.REPEATED_DELIVERY_REPORT_SQL, None),
    "orbit_phase_segments": (batch.orbit_phase_segments, R.ORBIT_PHASE_SEGMENTS_SQL, None),
    "orbit_period_estimate": (batch.orbit_period_estimate, R.ORBIT_PERIOD_ESTIMATE_SQL, None),
    "fleet_coverage_gaps": (batch.fleet_coverage_gaps, R.FLEET_COVERAGE_GAPS_SQL, None),
    "run_coverage": (batch.run_coverage, R.RUN_COVERAGE_SQL, None),
    "haversine_distance": (batch.haversine_distance, R.HAVERSINE_DISTANCE_SQL, 9),
    "nearest_landmark": (batch.nearest_landmark, R.NEAREST_LANDMARK_SQL, None),
    "landmark_closest_approach": (batch.landmark_closest_approach, R.LANDMARK_CLOSEST_APPROACH_SQL, None),
    "close_approaches": (batch.close_approaches, R.CLOSE_APPROACHES_SQL, None),
    "decode_positions": (batch.decode_positions_query, R.DECODE_POSITIONS_SQL, None),
    "success_filter": (batch.success_filter, R.SUCCESS_FILTER_SQL, None),
    "ingest_stamp": (batch.ingest_stamp, R.INGEST_STAMP_SQL, None),
    "fix_number": (batch.fix_number, R.FIX_NUMBER_SQL, None),
    "fix_collection": (batch.fix_collection, R.FIX_COLLECTION_SQL, None),
    "payload_validation": (batch.payload_validation, R.PAYLOAD_VALIDATION_SQL, None),
    "decode_crew": (batch.decode_crew_query, R.DECODE_CREW_SQL, None),
    "crew_count_check": (batch.crew_count_check, R.CREW_COUNT_CHECK_SQL, None),
    "crew_members": (batch.crew_members, R.CREW_MEMBERS_SQL, None),
    "crew_stays": (batch.crew_stays, R.CREW_STAYS_SQL, None),
    "position_heatmap": (batch.position_heatmap, R.POSITION_HEATMAP_SQL, None),
    "processed_fix_store": (batch.processed_fix_store, R.PROCESSED_FIX_STORE_SQL, None),
    "track_minute_positions": (batch.track_minute_positions, R.TRACK_MINUTE_POSITIONS_SQL, 9),
    "older_record_backfill": (batch.older_record_backfill, R.OLDER_RECORD_BACKFILL_SQL, None),
    "fix_line_validation": (batch.fix_line_validation, R.FIX_LINE_VALIDATION_SQL, None),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_plan_matches_reference_sql(spark, scale, name):
    plan, sql, digits = CASES[name]
    folder = compare.data_dir(scale)
    rel = 1e-12 if digits else None
    report = compare.diff(compare.spark_rows(plan(spark, folder)), compare.duckdb_rows(folder, sql), rel=rel)
    assert report == "", report
