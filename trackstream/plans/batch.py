"""Batch queries over the telemetry tables of one folder.

Tables: ``track_positions`` (decoded fixes), ``position_payloads`` (raw
position bodies), ``fix_lines`` (landed JSON lines), ``crew_payloads``,
``collector_runs`` and ``landmarks``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackstream.functions import labels
from trackstream.functions.geo import PARIS, landmark_distance_km
from trackstream.functions.records import json_items, only_object
from trackstream.functions.timefmt import epoch_seconds_to_instant, utc_date
from trackstream.operators import approximate, crew, fleet, landmarks, proximity, reports, validation
from trackstream.operators.backfill import complete_older_records
from trackstream.operators.forecast import forecast_backtest as score_forecast
from trackstream.operators.forecast import forecast_next_position
from trackstream.operators.heatmap import position_heatmap as count_map_cells
from trackstream.operators.minutes import minute_positions
from trackstream.operators.motion import fixes_by_time, learn_motion, prediction_errors, recent_and_history
from trackstream.operators.processed import monitor_view, process_fixes, round_measures, with_event_time
from trackstream.operators.statistics import window_counts, window_statistics
from trackstream.operators.track import enrich_track, number_fixes, previous_fix
from trackstream.schemas import RAW_FIX_SCHEMA
from trackstream.session import ensure_checkpoint_dir, scratch_dir
from trackstream.sinks.files import export_processed_fixes, land_fixes
from trackstream.sinks.fix_store import FixStore
from trackstream.sources.fix_records import is_blank, parse_fix_lines, read_fix_files
from trackstream.sources.payloads import decode_crew, decode_positions, keep_success, stamp_ingest
from trackstream.sources.tables import read_table


# ---------------------------------------------------------------- inputs

def positions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "track_positions")


def runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "collector_runs")


def parsed_lines(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """All landed lines parsed with the declared eight-field schema."""
    return parse_fix_lines(read_table(spark, folder, "fix_lines"), keep=keep)


def processed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return process_fixes(parsed_lines(spark, folder))


def enriched_positions(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_track(positions(spark, folder))


def accepted_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return keep_success(decode_positions(read_table(spark, folder, "position_payloads")))


# ------------------------------------------------- landed fix lines: parsing

def schema_enforced_read(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank landed line as an eight-field raw fix."""
    return parsed_lines(spark, folder)


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    return with_event_time(parsed_lines(spark, folder))


def hemisphere_ns(spark: SparkSession, folder: str) -> DataFrame:
    return processed_lines_raw_labels(spark, folder).select("latitude", "timestamp", "hemisphere_ns")


def hemisphere_ew(spark: SparkSession, folder: str) -> DataFrame:
    return processed_lines_raw_labels(spark, folder).select("longitude", "timestamp", "hemisphere_ew")


def processed_lines_raw_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed lines with their hemisphere labels and unrounded coordinates."""
    return parsed_lines(spark, folder).withColumns(
        {"hemisphere_ns": labels.hemisphere_ns("latitude"), "hemisphere_ew": labels.hemisphere_ew("longitude")}
    )


def round_measures_query(spark: SparkSession, folder: str) -> DataFrame:
    return round_measures(parsed_lines(spark, folder))


def processed_fixes(spark: SparkSession, folder: str) -> DataFrame:
    return processed_lines(spark, folder)


def monitor_view_query(spark: SparkSession, folder: str) -> DataFrame:
    return monitor_view(processed_lines(spark, folder))


# ------------------------------------------------- window statistics

def window_statistics_query(spark: SparkSession, folder: str) -> DataFrame:
    return window_statistics(processed_lines(spark, folder))


def window_count(spark: SparkSession, folder: str) -> DataFrame:
    return window_counts(processed_lines(spark, folder))


def window_means(spark: SparkSession, folder: str) -> DataFrame:
    return window_statistics_query(spark, folder).select(
        "window_start", "window_end", "avg_latitude", "avg_longitude", "avg_velocity"
    )


def window_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return window_statistics_query(spark, folder).select("window_start", "window_end", "max_velocity", "min_velocity")


def window_stddev(spark: SparkSession, folder: str) -> DataFrame:
    return window_statistics_query(spark, folder).select("window_start", "window_end", "velocity_stddev")


def hemisphere_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    return window_counts(processed_lines(spark, folder), keys=["hemisphere_ns", "hemisphere_ew"])


def minute_statistics_from_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: enrich every track, process the fixes and aggregate per minute over all tracks."""
    return window_statistics(process_fixes(enriched_positions(spark, folder)))


def track_window_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return window_statistics(process_fixes(enriched_positions(spark, folder)), keys=["track_id"])


def kind_window_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.kind_window_statistics(enriched_positions(spark, folder), runs(spark, folder))


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.daily_activity(enriched_positions(spark, folder))


def speed_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.speed_by_kind(enriched_positions(spark, folder), runs(spark, folder))


def approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.speed_quantiles(enriched_positions(spark, folder))


def approx_distinct_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.distinct_tracks(positions(spark, folder))


def approx_track_speed_median(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.track_speed_median(enriched_positions(spark, folder))


# ------------------------------------------------- track enrichment

def previous_fix_query(spark: SparkSession, folder: str) -> DataFrame:
    return previous_fix(positions(spark, folder)).select(
        "track_id", "seq", "prev_seq", "prev_timestamp", "prev_latitude", "prev_longitude", "dt"
    )


def ground_speed(spark: SparkSession, folder: str) -> DataFrame:
    return enriched_positions(spark, folder).select("track_id", "seq", "velocity_km_s")


def orbit_phase(spark: SparkSession, folder: str) -> DataFrame:
    return enriched_positions(spark, folder).select("track_id", "seq", "orbit_phase")


def enriched_track(spark: SparkSession, folder: str) -> DataFrame:
    return enriched_positions(spark, folder)


def fix_number(spark: SparkSession, folder: str) -> DataFrame:
    return number_fixes(accepted_payloads(spark, folder))


def landmark_distance(spark: SparkSession, folder: str, landmark: tuple[float, float] = PARIS) -> DataFrame:
    """Distance of every distinct fix to one landmark, Paris by default."""
    fixes = positions(spark, folder).select("track_id", "seq", "latitude", "longitude").dropDuplicates(
        ["track_id", "seq"]
    )
    return fixes.select("track_id", "seq", landmark_distance_km("latitude", "longitude", landmark).alias(
        "distance_to_paris_km"))


def haversine_distance(spark: SparkSession, folder: str) -> DataFrame:
    return landmarks.landmark_pair_distances(read_table(spark, folder, "landmarks"))


def nearest_landmark(spark: SparkSession, folder: str) -> DataFrame:
    return landmarks.nearest_landmark(positions(spark, folder), read_table(spark, folder, "landmarks"))


def landmark_closest_approach(spark: SparkSession, folder: str) -> DataFrame:
    return landmarks.landmark_closest_approach(positions(spark, folder), read_table(spark, folder, "landmarks"))


def close_approaches(spark: SparkSession, folder: str, limit_km: float = 50.0) -> DataFrame:
    return proximity.close_approaches(positions(spark, folder), limit_km)


def position_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_next_position(positions(spark, folder))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per track: how far the forecast of each fix from its two predecessors missed, against standing still."""
    return score_forecast(positions(spark, folder))


def trajectory_model(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Errors of each track's learned motion on the last fifth of its fixes.

    The motion is learned from the fixes before and saved as Parquet in ``target``, a new folder by default.
    """
    recent, history = recent_and_history(fixes_by_time(positions(spark, folder)))
    path = target or scratch_dir(spark, "motion")
    learn_motion(history).write.parquet(path)
    return prediction_errors(recent, spark.read.parquet(path))


# ------------------------------------------------- per-track reports

def track_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.track_summary(positions(spark, folder), runs(spark, folder))


def track_distance_travelled(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distance_travelled(positions(spark, folder))


def equator_crossings(spark: SparkSession, folder: str) -> DataFrame:
    return reports.equator_crossings(positions(spark, folder))


def antimeridian_crossings(spark: SparkSession, folder: str) -> DataFrame:
    return reports.antimeridian_crossings(positions(spark, folder))


def orbit_phase_segments(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orbit_phase_segments(positions(spark, folder))


def repeated_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeated_deliveries(positions(spark, folder))


def time_step_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.time_step_anomalies(positions(spark, folder))


def track_gap_report(spark: SparkSession, folder: str, factor: float = 3.0) -> DataFrame:
    return reports.track_gaps(positions(spark, folder), runs(spark, folder), factor)


def receipt_latency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.receipt_latency(positions(spark, folder))


def orbit_period_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orbit_period(positions(spark, folder))


def run_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.run_coverage(
        runs(spark, folder),
        positions(spark, folder),
        read_table(spark, folder, "position_payloads"),
        read_table(spark, folder, "fix_lines"),
    )


def fleet_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of minutes in which no track of an object kind delivered a fix."""
    return fleet.coverage_gaps(read_table(spark, folder, "track_positions"), runs(spark, folder))


def landed_file_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: landing time, records with a timestamp, newest event time and the delay.

    One scan and one aggregate: blank lines are kept for the landing time
    and simply have no timestamp.
    """
    lines = read_table(spark, folder, "fix_lines")
    items = json_items(F.col("line"), StructType([RAW_FIX_SCHEMA["timestamp"]]))
    ts = F.when(~is_blank(F.col("line")), only_object(items)["timestamp"])
    per_file = lines.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(ts).alias("records"),
        F.max(ts).alias("_max_ts"),
    )
    delay = F.try_subtract(F.unix_micros("landed_at"), F.try_multiply(F.col("_max_ts"), F.lit(1_000_000))) / F.lit(1e6)
    return per_file.select(
        "file_name",
        "landed_at",
        "records",
        epoch_seconds_to_instant(F.col("_max_ts")).alias("max_event_time"),
        delay.alias("delay_s"),
    )


# ------------------------------------------------- payloads

def decode_positions_query(spark: SparkSession, folder: str) -> DataFrame:
    return decode_positions(read_table(spark, folder, "position_payloads"))


def success_filter(spark: SparkSession, folder: str) -> DataFrame:
    return accepted_payloads(spark, folder)


def ingest_stamp(spark: SparkSession, folder: str) -> DataFrame:
    return stamp_ingest(accepted_payloads(spark, folder)).select(
        "track_id", "seq", "latitude", "longitude", "timestamp", "fetch_time", "altitude_km"
    )


def decode_crew_query(spark: SparkSession, folder: str) -> DataFrame:
    return decode_crew(read_table(spark, folder, "crew_payloads"))


def crew_members(spark: SparkSession, folder: str) -> DataFrame:
    return crew.crew_members(decode_crew_query(spark, folder))


def crew_count_check(spark: SparkSession, folder: str) -> DataFrame:
    return crew.crew_count_check(decode_crew_query(spark, folder))


def crew_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Who was aboard, from when to when."""
    return crew.crew_stays(decode_crew_query(spark, folder))


def _run_folder(folder: str | None) -> str | None:
    """A new sub-folder for one run, so that what is read back is only what this run wrote."""
    return folder and f"{folder.rstrip('/')}/run-{uuid.uuid4().hex}"


def payload_validation(spark: SparkSession, folder: str, outcomes: str | None = None) -> DataFrame:
    """Poll outcomes per track.

    Every distinct poll is written once with its status to a Parquet table
    partitioned by status; the rejected partitions, which keep the body, are
    the quarantine.  The report is read back from that narrow table, so the
    bodies, the costly part, are parsed once.
    """
    statuses = validation.payload_status(read_table(spark, folder, "position_payloads"))
    target = _run_folder(outcomes) or scratch_dir(spark, "poll-outcomes")
    validation.write_outcomes(
        statuses.select("track_id", "seq", "received_at", "body", "status"), target, "status", "body", "accepted"
    )
    return validation.payload_report(spark.read.parquet(target))


def fix_line_validation(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Line outcomes per landed file; malformed lines go to a Parquet quarantine table first.

    The line check is cheap next to writing every line, so only the
    malformed lines are written and the report classifies the lines again.
    """
    classified = validation.classify_fix_lines(read_table(spark, folder, "fix_lines"))
    target = quarantine or scratch_dir(spark, "line-quarantine")
    validation.write_quarantine(
        classified.where(F.col("line_status") == "malformed").select("file_name", "line_no", "landed_at", "line"),
        target,
    )
    return validation.fix_line_report(classified)


# ------------------------------------------------- collector and exports

def collected_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """The collector's output rows: accepted payloads enriched per track and stamped."""
    accepted = accepted_payloads(spark, folder)
    enriched = enrich_track(accepted.select("track_id", "seq", "timestamp", "latitude", "longitude", "received_at"),
                            keep=["received_at"])
    return stamp_ingest(enriched).select(
        "track_id", "seq", "latitude", "longitude", "timestamp", "fetch_time", "altitude_km",
        "velocity_km_s", "distance_to_paris_km", "orbit_phase",
    )


def fix_collection(spark: SparkSession, folder: str, landing: str | None = None) -> DataFrame:
    """Collector as a batch job: the fixes are landed as JSON, then returned with their keys.

    The rows are checkpointed to the shared checkpoint folder first, so
    landing them and returning them reads one computed copy.
    """
    ensure_checkpoint_dir(spark)
    rows = collected_fixes(spark, folder).checkpoint(eager=True)
    land_fixes(rows, landing or scratch_dir(spark, "collected-fixes"))
    return rows


def json_landing(spark: SparkSession, folder: str, landing: str | None = None) -> DataFrame:
    """Land enriched positions as eight-field JSON records and read the folder back."""
    target = landing or scratch_dir(spark, "landed-fixes")
    land_fixes(enriched_positions(spark, folder), target)
    return read_fix_files(spark, target)


def processed_fix_export(spark: SparkSession, folder: str, export: str | None = None) -> DataFrame:
    """Processed fixes of enriched positions, exported as JSON by event date and read back."""
    enriched = enriched_positions(spark, folder)
    raw = enriched.select(
        "track_id",
        "seq",
        *[
            F.col(f.name) if f.name in enriched.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in RAW_FIX_SCHEMA.fields
        ],
    )
    processed = process_fixes(raw)
    out = processed.withColumn("event_date", utc_date(F.col("event_time")))
    target = _run_folder(export) or scratch_dir(spark, "processed-export")
    export_processed_fixes(out, target)
    schema = out.schema
    return spark.read.schema(schema).json(target).select(*out.columns)


# ------------------------------------------------- store, common clock and older records

#: Loads in which the deliveries are put into the store.
STORE_LOADS = 4


def processed_fix_store(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Load the landed lines into a lasting store, deliveries in order of landing, and read it."""
    lines = read_table(spark, folder, "fix_lines")
    store = FixStore(spark, path or scratch_dir(spark, "fix-store"))
    landed = F.unix_micros("landed_at")
    shares = [load / STORE_LOADS for load in range(1, STORE_LOADS)]
    cuts = sorted(set(lines.select(F.percentile_approx(landed, shares)).first()[0] or []))
    load = F.lit(0)
    for cut in cuts:
        load = load + (landed > cut).cast("int")
    for number in range(len(cuts) + 1):
        store.load(lines.where(load == number))
    return store.read()


def track_minute_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where every track was at each whole minute."""
    return minute_positions(positions(spark, folder))


def position_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Fixes and tracks per map cell at every zoom level."""
    return count_map_cells(positions(spark, folder))


def older_record_backfill(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Landed records with distance and phase filled in, written as JSON to a new folder and read back."""
    completed = complete_older_records(read_table(spark, folder, "fix_lines"))
    path = target or scratch_dir(spark, "completed-records")
    completed.write.json(path)
    return spark.read.schema(completed.schema).json(path)
