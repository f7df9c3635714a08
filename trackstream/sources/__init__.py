"""Readers: Parquet tables, landed JSON fix records and raw API response bodies."""

from trackstream.sources.fix_records import (
    is_blank,
    parse_fix_lines,
    read_fix_files,
    read_fix_stream,
)
from trackstream.sources.payloads import (
    classify_position_payloads,
    decode_crew,
    decode_positions,
    keep_success,
    stamp_ingest,
)
from trackstream.sources.tables import read_table

__all__ = [
    "classify_position_payloads",
    "decode_crew",
    "decode_positions",
    "is_blank",
    "keep_success",
    "parse_fix_lines",
    "read_fix_files",
    "read_fix_stream",
    "read_table",
    "stamp_ingest",
]
