"""Position telemetry of moving objects, computed with Spark.

The package turns raw position reports of satellites, aircraft and vessels
into enriched fixes (ground speed, orbit phase, distance to a landmark),
processed fixes (event time, hemisphere labels, rounded measures) and
event-time window statistics, on batch tables and on Structured Streaming
alike.  Every operator takes and returns a DataFrame; the caller owns the
session and every path.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
