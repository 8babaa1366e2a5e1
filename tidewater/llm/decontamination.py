"""Benchmark decontamination by word windows.

Every run of ten consecutive words of a benchmark item is a window; an item
with fewer words is one window.  Words are lower-cased (A to Z) runs of
letters, digits and non-ASCII characters.  The windows form a hash table
that every task holds, and each document looks its own windows up in it.
A hit counts after its words have been compared.

The table is used up to ``TABLE_WINDOWS`` windows, a size that fits any
task; above that, windows of documents and items meet in a shuffle join.
Both ways find the same hits.  NULL and empty texts have no words and no
hits; repeated rows are treated alike; an item without words is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import documents, fold_case, let, words

NOT_WORD = r"[\x00-/:-`{-\x7F]+"
WINDOW = 10
TABLE_WINDOWS = 500_000
SLOTS_PER_WINDOW = 8
HITS = "array<struct<start:int,width:int,items:array<string>>>"


def normal_words(text: Column) -> Column:
    return words(fold_case(text), NOT_WORD)


def _run(tokens: Column, start: Column, width: int) -> list[Column]:
    return [F.get(tokens, start + k) for k in range(width)]


def _starts(tokens: Column, width: int) -> Column:
    """0 to the last start of a window of this width; none in shorter texts."""
    return F.when(F.size(tokens) >= width, F.sequence(F.lit(0), F.size(tokens) - width)).otherwise(
        F.array().cast("array<int>"))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """One row per distinct window: width, hash, words and the items with it."""
    tokens = benchmark.select(F.col("item_id").cast("string").alias("item"), normal_words(F.col("text")).alias("w"))
    tokens = tokens.where(F.size("w") > 0).withColumn("width", F.least(F.size("w"), F.lit(WINDOW)))
    starts = tokens.select("*", F.explode(F.sequence(F.lit(0), F.size("w") - F.col("width"))).alias("i"))
    return (starts.select("width", F.slice("w", F.col("i") + 1, F.col("width")).alias("words"), "item")
            .groupBy("width", "words").agg(F.collect_set("item").alias("items"))
            .select("width", F.xxhash64("words").alias("hash"), "words", "items"))


def _table(windows: DataFrame, slots: int) -> Column:
    """The windows as one array of hash slots, computed once by Spark and
    handed to every task."""
    slot = F.pmod("hash", F.lit(slots)).cast("int").alias("slot")
    filled = windows.groupBy(slot).agg(F.collect_list(F.struct("words", "items")).alias("entries"))
    every = windows.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot"))
    return (every.join(filled, "slot", "left")
            .agg(F.array_sort(F.collect_list(F.struct("slot", "entries"))).alias("t"))
            .select(F.transform("t", lambda x: x["entries"])).scalar())


def _with_hits_by_table(docs: DataFrame, windows: DataFrame, count: int, widths: list[int]) -> DataFrame:
    slots = max(1, count * SLOTS_PER_WINDOW)

    def found(w: Column, table: Column, width: int) -> Column:
        def entries(i: Column) -> Column:
            return F.get(table, F.pmod(F.xxhash64(*_run(w, i, width)), F.lit(slots)).cast("int"))

        near = F.filter(_starts(w, width), lambda i: entries(i).isNotNull())
        same = F.transform(near, lambda i: F.struct(
            i.alias("start"), F.lit(width).alias("width"),
            F.get(F.filter(entries(i), lambda e: e["words"] == F.array(*_run(w, i, width))), F.lit(0))["items"].alias("items")))
        return F.filter(same, lambda h: h["items"].isNotNull()).cast(HITS)

    # The optimizer puts the table into the one place that names it, so no row carries it.
    hits = let(F.col("__table"), lambda table: let(
        normal_words(F.col("text")), lambda w: F.array_sort(F.concat(*[found(w, table, width) for width in widths]))))
    return docs.withColumn("__table", _table(windows, slots)).withColumn("__hits", hits).drop("__table")


def _with_hits_by_join(docs: DataFrame, windows: DataFrame, widths: list[int]) -> DataFrame:
    """As the table does, for benchmarks of any size: windows meet by two
    hashes of 64 bits, and the hits find their text again by its digest."""

    def runs(width: int) -> Column:
        return F.transform(_starts(F.col("w"), width), lambda i: F.struct(
            i.alias("start"), F.lit(width).alias("width"), F.xxhash64(*_run(F.col("w"), i, width)).alias("hash"),
            F.xxhash64(F.lit("check"), *_run(F.col("w"), i, width)).alias("check")))

    rows = docs.withColumn("__text", F.md5("text"))
    texts = rows.select("__text", "text").distinct().select("__text", normal_words(F.col("text")).alias("w"))
    known = windows.select("width", "hash", F.xxhash64(F.lit("check"), "words").alias("check"), "items")
    hits = (texts.select("__text", F.inline(F.concat(*map(runs, widths)))).join(known, ["width", "hash", "check"])
            .groupBy("__text").agg(F.array_sort(F.collect_list(F.struct("start", "width", "items"))).alias("__hits")))
    return rows.join(hits, "__text", "left").withColumn("__hits", F.coalesce("__hits", F.array().cast(HITS))).drop("__text")


def with_hits(docs: DataFrame, benchmark: DataFrame, table_windows: int = TABLE_WINDOWS) -> DataFrame:
    """``docs`` with ``__hits``: the windows of benchmark items in each text,
    by first word, with their width and items."""
    windows = benchmark_windows(benchmark)
    sizes = {r["width"]: r["count"] for r in windows.groupBy("width").count().collect()}
    if not sizes:
        return docs.withColumn("__hits", F.array().cast(HITS))
    if sum(sizes.values()) > table_windows:
        return _with_hits_by_join(docs, windows, sorted(sizes))
    return _with_hits_by_table(docs, windows, sum(sizes.values()), sorted(sizes))


def spans(hits: Column) -> Column:
    """Overlapping and adjacent hits merged into (start, end) word spans."""

    def add(done: Column, h: Column) -> Column:
        end = h["start"] + h["width"]
        last = F.get(done, F.size(done) - 1)
        merged = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            last["start"].alias("start"), F.greatest(last["end"], end).alias("end"))))
        return F.when((F.size(done) > 0) & (h["start"] <= last["end"]), merged).otherwise(
            F.concat(done, F.array(F.struct(h["start"].alias("start"), end.alias("end")))))

    return F.aggregate(hits, F.array().cast("array<struct<start:int,end:int>>"), add)


def remove_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window."""
    return with_hits(docs, benchmark).where(F.size("__hits") == 0).drop("__hits")


def remove_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, each without the words that benchmark windows cover
    and the separators before those words."""
    gap = r"\x00-/:-@\[-`{-\x7F"  # as NOT_WORD, but capitals are words here
    pieces = F.regexp_extract_all("text", F.lit(f"[{gap}]*[^{gap}]+"), F.lit(0))
    tail = F.regexp_extract("text", f"[{gap}]*$", 0)
    clean = let(pieces, lambda p: let(spans(F.col("__hits")), lambda s: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(p) - 1),
                       F.flatten(F.transform(s, lambda x: F.sequence(x["start"], x["end"] - 1)))),
        lambda k: F.get(p, k)), "")))
    return with_hits(docs, benchmark).withColumn(
        "text", F.when(F.size("__hits") > 0, F.concat(clean, tail)).otherwise(F.col("text"))).drop("__hits")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words, words inside benchmark windows, and the items
    they come from."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    hit = let(spans(F.col("__hits")), lambda s: F.aggregate(s, F.lit(0), lambda n, x: n + x["end"] - x["start"]))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("__hits", lambda h: h["items"]))))
    return with_hits(documents(spark, data_dir), benchmark).select(
        "doc_id", F.size(normal_words(F.col("text"))).cast("bigint").alias("n_words"),
        hit.cast("bigint").alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("__hits") > 0).alias("contaminated"), spans(F.col("__hits")).alias("spans"))
