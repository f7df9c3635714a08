"""Counts of fixes and tracks per map cell, for maps at every zoom level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_ZOOM = 8

#: Length of the ``seq`` ranges of a track that stay together while its fixes are counted.
STRETCH = 256

#: Zoom level of the regions into which a track's cells are split, so that a long track is no single task.
REGION_ZOOM = 2


def cell_number(degrees: Column, edge: float, size: float) -> Column:
    """The cell of ``size`` degrees, counted from ``edge``, that holds a coordinate; a cell includes its lower edge."""
    found = F.floor((degrees - edge) / size)
    # The subtraction can round a value just below a cell's edge up to that edge.
    return F.when(degrees < edge + found * size, found - 1).otherwise(found)


def quadkey(x: Column, y: Column) -> Column:
    """Number of a cell, two bits for each level: all cells within a coarser one have consecutive numbers."""
    # Binary digits read in base 4 leave every other bit free.
    across, up = (F.conv(F.bin(number), 4, 10).cast("bigint") for number in (x, y))
    return across + 2 * up


def position_heatmap(positions: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """``zoom, west, south, fixes, tracks`` for each map cell that holds a fix.

    At zoom ``z`` from 0 to ``max_zoom`` cells are ``180 / 2^z`` degrees wide
    and high, counted from 180 West and 90 South.  Longitude 180 is the same
    meridian as -180, and the pole belongs to the northernmost cells.  Fixes
    without a valid position are left out, and repeated deliveries count once.

    Fixes are counted in the finest cells first.  Each coarser cell is made of
    whole finer ones, so all other levels only add up those counts.  In the order
    of their quadkeys, a track's finest cells within a coarser one stand together, and
    the first of them counts the track there.  This holds for cells within a region;
    only in the few cells larger than that are distinct tracks counted one by one.
    """
    size = 180.0 / 2**max_zoom
    valid = positions.where("latitude between -90 and 90 and longitude between -180 and 180")
    column = cell_number(F.col("longitude"), -180.0, size) % 2 ** (max_zoom + 1)
    row = F.least(cell_number(F.col("latitude"), -90.0, size), F.lit(2**max_zoom - 1))
    stretch = F.floor(F.col("seq") / STRETCH)
    # Fixes that follow each other are often in one cell, and are counted before the next shuffle.
    placed = valid.select("track_id", "seq", stretch.alias("stretch"), column.alias("x"), row.alias("y"))
    copies = Window.partitionBy("track_id", "stretch", "seq").orderBy("seq")
    fixes = placed.repartition("track_id", "stretch").withColumn("copy", F.row_number().over(copies)).where("copy = 1")
    finest = fixes.groupBy("track_id", "x", "y").agg(F.count("*").alias("fixes"))

    keyed = finest.withColumn("key", quadkey(F.col("x"), F.col("y")))
    region = F.floor(F.col("key") / 4 ** max(0, max_zoom - REGION_ZOOM))
    ordered = keyed.withColumn("before", F.lag("key").over(Window.partitionBy("track_id", region).orderBy("key")))
    levels = ordered.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    wider = F.pow(F.lit(2), F.lit(max_zoom) - F.col("zoom")).cast("bigint")
    counted = F.floor(F.col("key") / (wider * wider)).eqNullSafe(F.floor(F.col("before") / (wider * wider)))
    large = F.col("zoom") < REGION_ZOOM
    tracks = F.count(F.when(~large & ~counted, F.col("track_id"))) + F.count_distinct(F.when(large, F.col("track_id")))
    width = F.lit(180.0) / F.pow(F.lit(2), F.col("zoom"))
    return (
        levels.groupBy("zoom", F.floor(F.col("x") / wider).alias("x"), F.floor(F.col("y") / wider).alias("y"))
        .agg(F.sum("fixes").alias("fixes"), tracks.alias("tracks"))
        .select("zoom", (F.col("x") * width - 180).alias("west"), (F.col("y") * width - 90).alias("south"), "fixes", "tracks")
    )
