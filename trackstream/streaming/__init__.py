"""Structured Streaming: fix streams, stateful track enrichment and the fan-out job."""

from trackstream.streaming.collector import collected_fixes, start_collector, track_statistics_stream
from trackstream.streaming.pipeline import FixAnalysis, start_fix_analysis, run_fix_analysis
from trackstream.streaming.sinks import SinkInUseError, write_console, write_json_stream
from trackstream.streaming.state import enrich_track_stream

__all__ = [
    "FixAnalysis",
    "SinkInUseError",
    "collected_fixes",
    "enrich_track_stream",
    "run_fix_analysis",
    "start_collector",
    "start_fix_analysis",
    "track_statistics_stream",
    "write_console",
    "write_json_stream",
]
