"""Query plans over a folder of Parquet tables.

Each public function takes ``(spark, folder)``, reads the tables it needs
from ``folder`` and returns a DataFrame; nothing is collected.  Plans that
must write files first (landing, exports, quarantines) write under the
session's shared checkpoint folder.
"""
