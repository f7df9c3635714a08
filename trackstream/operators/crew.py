"""Crew reports from decoded crew polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackstream.schemas import CREW_MEMBER_SCHEMA


def crew_members(decoded: DataFrame) -> DataFrame:
    """One row per listed person of each distinct poll: ``poll_id, position, name, craft``.

    ``position`` is the 1-based place in the list.  ``name`` and ``craft``
    are the element's fields as reported (JSON escapes resolved), null when
    missing or when the element is not an object.
    """
    polls = decoded.dropDuplicates(["poll_id"])
    exploded = polls.select("poll_id", F.posexplode("people").alias("_pos", "_elem"))
    member = F.from_json(F.col("_elem"), CREW_MEMBER_SCHEMA)
    return exploded.select(
        "poll_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        member["name"].alias("name"),
        member["craft"].alias("craft"),
    )


def crew_count_check(decoded: DataFrame) -> DataFrame:
    """Reported head count against the listed people, per distinct poll."""
    polls = decoded.dropDuplicates(["poll_id"])
    listed = F.size("people").cast("int")
    return polls.select(
        "poll_id", "number", listed.alias("listed"), (F.col("number") == listed).alias("consistent")
    )


def numbered_polls(decoded: DataFrame) -> DataFrame:
    """Each distinct poll with ``day``, ``number`` (its place among all polls by time, from 1) and ``total``.

    Polls are numbered within their day; only one row a day is summed up over the whole table.
    """
    polls = decoded.dropDuplicates(["poll_id"]).select("poll_id", "fetch_time", "people").withColumn(
        "day", F.substring("fetch_time", 1, 10)
    )
    every = Window.partitionBy(F.lit(0))
    before = every.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = polls.groupBy("day").count().select(
        "day", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"), F.sum("count").over(every).alias("total")
    )
    place = F.row_number().over(Window.partitionBy("day").orderBy("fetch_time", "poll_id"))
    return polls.withColumn("place", place).join(days, "day").select(
        "poll_id", "fetch_time", "people", "day", (F.col("earlier") + F.col("place")).alias("number"), "total"
    )


def crew_stays(decoded: DataFrame) -> DataFrame:
    """One row per stay: an unbroken run of accepted polls that all list a person.

    Output: ``name, first_poll_id, last_poll_id, first_seen, last_seen, polls,
    aboard``; ``aboard`` is true when the stay includes the latest poll.  Names
    are compared as exact text, and one listed twice in a poll counts once.
    Runs are built within each day first and then joined across days, so a
    person who stays for years is never one task's rows.
    """
    name = F.from_json(F.col("person"), CREW_MEMBER_SCHEMA)["name"]
    listed = (
        numbered_polls(decoded)
        .select("day", "number", "total", "poll_id", "fetch_time", F.explode("people").alias("person"))
        .select("day", "number", "total", "poll_id", "fetch_time", name.alias("name"))
        .where("name is not null")
        .dropDuplicates(["name", "day", "number"])
    )
    in_day = Window.partitionBy("name", "day").orderBy("number")
    poll = F.struct("number", "poll_id", "fetch_time")
    runs = (
        listed.withColumn("run", F.col("number") - F.row_number().over(in_day))
        .groupBy("name", "day", "run")
        .agg(F.min(poll).alias("first"), F.max(poll).alias("last"), F.first("total").alias("total"))
    )
    by_time = Window.partitionBy("name").orderBy("first.number")
    starts = F.coalesce(F.lag("last.number").over(by_time) + 1 != F.col("first.number"), F.lit(True))
    stays = (
        runs.withColumn("starts", starts.cast("int"))
        .withColumn("stay", F.sum("starts").over(by_time))
        .groupBy("name", "stay")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.first("total").alias("total"))
    )
    return stays.select(
        "name",
        F.col("first.poll_id").alias("first_poll_id"),
        F.col("last.poll_id").alias("last_poll_id"),
        F.to_timestamp(F.concat("first.fetch_time", F.lit("Z"))).alias("first_seen"),
        F.to_timestamp(F.concat("last.fetch_time", F.lit("Z"))).alias("last_seen"),
        (F.col("last.number") - F.col("first.number") + 1).alias("polls"),
        (F.col("last.number") == F.col("total")).alias("aboard"),
    )
