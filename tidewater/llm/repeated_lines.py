"""Removal of passages that repeat across documents.

Two kinds of window are compared: each three consecutive lines with words,
and runs of 26 words, wherever in a line they begin.  Where a window occurs
again, in any document, every occurrence but the first (by document id, then
position) is removed; overlapping windows merge.  Lines compare with blanks
trimmed, words without the white space between them.  Lines without words
don't count and stay; a line that loses all its words goes.

Runs of words begin where the words themselves say so: of each 26
neighbouring words, at the one with the least hash.  So two copies of a
passage of 51 words or more always have a run in common, and the runs inside
it leave no gap.  Up to 25 words can stay at either end of a passage, and
shorter repeats go if a run begins in them.

NULL and empty texts stay as they are.  Of documents with the same id, the
one whose text hashes lowest counts as first; equal rows count as one
document.  An existing column ``removed_lines`` is replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import documents, let, maybe_among, windows, words
from tidewater.session import run_dir

WINDOW = 3
#: Repeats of so many words are always found.
PASSAGE = 51
RUN = 26
#: First places of so many windows, the most frequent ones, go to every task.
COMMON_WINDOWS = 1000
BLANK = r"[ \t\x0b-\r]"
WORD = r"[^ \t-\r]"
#: A line break with the first word of its line, if any, or another word; with the blanks around.
PART = rf"(?:\n{BLANK}*+|{BLANK}++){WORD}*+(?:{BLANK}++(?![^\n]))?"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def has_word(text: Column) -> Column:
    return text.rlike(WORD)


def _where(items: Column, holds: Callable[[Column], Column]) -> Column:
    """Positions of the items for which ``holds``."""
    return F.filter(F.transform(items, lambda x, i: F.when(holds(x), i)), lambda i: i.isNotNull())


def _line_windows(text: Column) -> Column:
    return let(_lines(text), lambda lines: windows(
        F.transform(_where(lines, has_word), lambda i: F.xxhash64(F.trim(F.get(lines, i)))), WINDOW))


def _run_starts(items: Column) -> Column:
    """Positions of the words that begin a run, ascending."""
    width, low = PASSAGE - RUN + 1, F.lit((1 << 32) - 1)
    # A hash above, its position below: the least one is also the first one.
    marked = F.transform(items, lambda w, i: F.xxhash64(w).bitwiseAND(~((1 << 32) - 1)).bitwiseOR(i.cast("long")))

    def least(marks: Column, span: int) -> Column:
        """The least of the ``width`` marks from each position on, if those have the least of ``span``."""
        if span == width:
            return F.transform(F.array_distinct(F.slice(marks, 1, F.size(items) - PASSAGE + 1)), lambda m: m.bitwiseAND(low).cast("int"))
        reach = min(3 * span, width)
        return let(marks, lambda m: least(F.transform(m, lambda x, i: F.least(
            x, F.get(m, i + min(span, reach - span)), F.get(m, i + (reach - span)))), reach))

    return F.when(F.size(items) >= PASSAGE, least(marked, 1)).otherwise(F.array().cast("array<int>"))


def _windows(text: Column) -> Column:
    """All windows with their hash; places are even for lines, odd for words."""
    lines = F.transform(_line_windows(text), lambda h, i: F.struct((2 * i).alias("pos"), h.alias("hash")))
    runs = let(words(text), lambda items: F.transform(_run_starts(items), lambda i: F.struct(
        (2 * i + 1).alias("pos"), F.xxhash64(*[F.get(items, i + k) for k in range(RUN)]).alias("hash"))))
    return F.concat(lines, runs)


def repeats(docs: DataFrame) -> DataFrame:
    """Per document (id and text hash) the places of the windows to remove.

    Most windows occur once and don't move again after they are counted.
    The few most frequent ones, which can make up a third of all, are
    compared with their first place where they are."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "repeated-passages")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    every = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.inline(_windows(F.col("text")))), "windows")
    again = every.groupBy("hash").count().where("count > 1").select("hash")
    # Stored, as each reader would count all windows anew.
    rows = stored(every.where(maybe_among(F.col("hash"), again)), "repeated")
    place = F.struct("doc_id", "text_hash", "pos")
    firsts = stored(rows.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("places")).where("places > 1"), "firsts")
    common = firsts.sort(F.desc("places"), "hash").limit(COMMON_WINDOWS).select("hash", F.col("first").alias("common"))
    beside = rows.join(F.broadcast(common), "hash", "left")
    others = beside.where("common is null").join(firsts, "hash").where(place > F.col("first"))
    return stored(beside.where(place > F.col("common")).select("doc_id", "text_hash", "pos")
                  .union(others.select("doc_id", "text_hash", "pos"))
                  .groupBy("doc_id", "text_hash").agg(F.collect_set("pos").alias("__removed")), "removed")


def _without(text: Column, removed: Column) -> Column:
    """``text`` without what the windows at ``removed`` cover.

    It is cut into parts of one word each; the first part of a line begins
    with the line break, which stays if a later word of the line does."""

    def rest(parts: Column, kinds: Column, at: Column) -> Column:
        def covered(place: Column) -> Column:
            i = F.shiftright(place, 1)
            of_lines = F.sequence(F.get(at.filled, i), F.coalesce(F.get(at.filled, i + WINDOW), F.size(parts)) - 1)
            return F.when(place % 2 == 0, of_lines).otherwise(F.sequence(F.get(at.words, i), F.get(at.words, i + RUN - 1)))

        def marked(gone: Column) -> Column:
            """Kept parts as odd numbers, line breaks of removed parts as even ones, in order."""
            kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), gone)
            return F.sort_array(F.concat(F.transform(kept, lambda i: 2 * i + 1),
                                         F.transform(F.array_intersect(at.lines, gone), lambda i: 2 * i)))

        def joined(marks: Column) -> Column:
            def piece(mark: Column, k: Column) -> Column:
                after = F.get(marks, k + 1)
                same_line = (after % 2 == 1) & (F.get(kinds, F.shiftright(after, 1)) == 0)
                return F.when(mark % 2 == 1, F.get(parts, F.shiftright(mark, 1))).when(same_line, "\n").otherwise("")

            return F.substr(F.array_join(F.transform(marks, piece), ""), F.lit(2))

        gone = F.array_intersect(F.flatten(F.transform(removed, covered)), at.words)
        return let(let(gone, marked), joined)

    def located(parts: Column) -> Column:
        # 0: a word; 1: a line break alone; 2: one with a word
        kinds = F.transform(parts, lambda p: F.when(p.startswith("\n"), F.when(has_word(p), 2).otherwise(1)).otherwise(0))
        return let(kinds, lambda kinds: let(
            F.struct(_where(kinds, lambda k: k > 0).alias("lines"), _where(kinds, lambda k: k == 2).alias("filled"),
                     _where(kinds, lambda k: k != 1).alias("words")), lambda at: rest(parts, kinds, at)))

    return let(F.regexp_extract_all(F.concat(F.lit("\n"), text), F.lit(PART), F.lit(0)), located)


def _count_lines(text: Column) -> Column:
    return F.size(_where(_lines(text), has_word))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with later occurrences of repeated windows taken out of the
    text, and ``removed_lines``, how many lines went as a whole."""
    docs = docs.drop("removed_lines")
    found = repeats(docs).select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), "__removed")
    touched = maybe_among(F.xxhash64("doc_id", F.xxhash64("text")), found.select(F.xxhash64("__id", "__hash")))
    joined = docs.where(touched).join(found, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash")), "left")
    # Text and lines come from one expression, so that the text is put together once.
    left = F.when(F.col("__removed").isNotNull(), let(_without(F.col("text"), F.col("__removed")), lambda rest: F.struct(
        rest.alias("text"), (_count_lines(F.col("text")) - _count_lines(rest)).alias("lines"))))
    changed = (joined.withColumn("__left", F.explode(F.array(left))).withColumn("text", F.coalesce("__left.text", "text"))
               .withColumn("removed_lines", F.coalesce("__left.lines", F.lit(0))).drop("__id", "__hash", "__removed", "__left"))
    return docs.where(~touched).withColumn("removed_lines", F.lit(0)).union(changed)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that earlier documents have."""
    return remove_repeated_passages(documents(spark, data_dir))
