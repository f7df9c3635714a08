"""Writers of JSON fix files."""

from trackstream.sinks.files import compact_landed_files, export_processed_fixes, land_fixes

__all__ = ["compact_landed_files", "export_processed_fixes", "land_fixes"]
