"""Removal of passages that were seen before, found by windows of three sentence lines.

Lines are cut after each sentence, and long sentences after their clauses, so
that a passage is found wherever in a paragraph it stands.  Every run of three
consecutive sentence lines of a document is hashed.  A run that occurs more
than once in the whole table is kept where it comes first, in the order of
``doc_id`` and line, and the sentence lines that its later occurrences cover
are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackstream.functions.evaluation import with_columns_once
from trackstream.llm.text import whole_text
from trackstream.session import ensure_checkpoint_dir

WINDOW_LINES = 3
#: A sentence line ends with its line, with a sentence of 20 characters or more, or with a comma, semicolon or
#: colon that stands 40 or more into its sentence.  Only the text just before a place decides, so equal passages
#: are cut alike.  The blank at the end belongs to the line before; ``BARE_BREAK`` takes it away.
SENTENCE_BREAK = (
    r"(?<=\n)|(?<=[.!?]\s)(?=\S)(?<=[^.!?\n]{20}[.!?]\s)|(?<=[。！？])(?=\S)"
    r"|(?<=[,;:]\s)(?=\S)(?<=[^.!?\n]{40}[,;:]\s)"
)
BARE_BREAK = (
    r"\n|(?<=[.!?])\s(?=\S)(?<=[^.!?\n]{20}[.!?]\s)|(?<=[。！？])(?=\S)"
    r"|(?<=[,;:])\s(?=\S)(?<=[^.!?\n]{40}[,;:]\s)"
)


def sentence_lines(text: Column) -> Column:
    """The sentence lines of a text; put together they are the text again."""
    return F.split(text, SENTENCE_BREAK)


def line_windows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` of the row, first ``line`` (from 0) and ``hash`` of each run of three sentence lines.

    The blank or break after a sentence line doesn't count.  Runs of blank
    lines only are left out.  Keys and hashes are single numbers: windows are by
    far the most rows that are shuffled.
    """
    text = whole_text("text")
    hashes = F.transform(F.split(text, BARE_BREAK), lambda line: F.when(F.trim(line) != "", F.xxhash64(line)))
    lines = with_columns_once(docs.select("doc_id", "text"), {"key": F.xxhash64("doc_id", text), "lines": hashes})
    runs = F.greatest(F.size("lines") - (WINDOW_LINES - 1), F.lit(0))
    window = F.arrays_zip(*[F.slice("lines", at + 1, runs).alias(f"l{at}") for at in range(WINDOW_LINES)])
    return (
        lines.select("doc_id", "key", F.posexplode(window).alias("line", "window"))
        .where("coalesce(window.l0, window.l1, window.l2) is not null")
        .select("doc_id", "key", "line", F.xxhash64("window").alias("hash"))
    )


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``key`` and ``ranges``: the line ranges ``[start, stop)`` of each document that repeat earlier lines.

    An occurrence that overlaps the first one in the same document only
    covers the lines after it, so the first one stays whole.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    seen_again = line_windows(docs).groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash")
    windows = line_windows(docs).join(seen_again, "hash").checkpoint()
    place = F.struct("doc_id", "key", "line")
    first = windows.groupBy("hash").agg(F.min(place).alias("first")).select(F.col("hash").alias("seen"), "first")
    after_first = F.when(F.col("key") == F.col("first.key"), F.col("first.line") + WINDOW_LINES).otherwise(0)
    covered = (
        windows.join(first, windows.hash == first.seen)
        .where(place != F.col("first"))
        .select("key", F.greatest("line", after_first).alias("start"), (F.col("line") + WINDOW_LINES).alias("stop"))
        .distinct()
    )
    # Covered ranges that touch become one: a range opens where no earlier one reaches.
    earlier = Window.partitionBy("key").orderBy("start", "stop")
    reach = F.max("stop").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= reach, 0).otherwise(1)
    return (
        covered.withColumn("opens", opens)
        .withColumn("range", F.sum("opens").over(earlier))
        .groupBy("key", "range")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("ranges"))
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later occurrences of repeated lines cut from ``text``.

    Adds ``removed_ranges``: the ranges ``[start, stop)`` of sentence lines that
    were cut, numbered from 0, empty for an untouched document.  All columns
    and rows are kept; a text that only repeats earlier lines becomes empty.  A
    text of fewer than three sentence lines has no window and stays as it is,
    and a null text stays null.
    Null ids come before all others.  Exact repeats of a row are one document:
    they are cut alike and don't count as occurrences of each other.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", whole_text("text")))
    ranges = repeated_ranges(docs).select(F.col("key").alias("_of"), F.col("ranges").alias("_ranges"))
    joined = keyed.join(ranges, keyed["_key"] == ranges["_of"], "left")
    lines = F.when(F.col("_ranges").isNotNull(), sentence_lines(keyed["text"]))
    # The kept lines lie between the stop of one range and the start of the next, and after the last.
    # A cut from within a line to its end leaves the line break.
    opens = "coalesce(get(_ranges, i - 1).stop, 0)"
    breaks = "not endswith(get(_lines, r.start - 1), '\\n') and endswith(get(_lines, r.stop - 1), '\\n')"
    kept = F.expr(
        f"""concat(
            flatten(transform(_ranges, (r, i) -> concat(
                slice(_lines, {opens} + 1, r.start - {opens}), if({breaks}, array('\\n'), array())))),
            slice(_lines, element_at(_ranges, -1).stop + 1, size(_lines)))"""
    )
    joined_up = F.array_join(kept, "")
    # Where the end of the text is cut, the break before it goes too.
    to_end = F.expr("element_at(_ranges, -1).stop = size(_lines)")
    shortened = F.when(to_end, F.regexp_replace(joined_up, r"\n\z", "")).otherwise(joined_up)
    text = F.when(F.col("_ranges").isNull(), keyed["text"]).otherwise(shortened)
    cut = F.coalesce("_ranges", F.expr("cast(array() as array<struct<start: int, stop: int>>)"))
    return with_columns_once(joined, {"_lines": lines}).select(
        *[text.alias(name) if name == "text" else F.col(name) for name in docs.columns], cut.alias("removed_ranges")
    )
