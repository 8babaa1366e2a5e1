"""Near-duplicate documents by one-permutation MinHash.

A document's set is its distinct five-word shingles; with fewer words, all
of them as one.  Documents are linked if their sets' Jaccard similarity is
at least 0.75, and components of links are groups of near copies.

1. One hash orders a document's shingles and deals them into 128 bins; a
   bin keeps its least.  An empty bin copies the first filled one in an
   order of its own (optimal densification).  Bins in fours make 32 buckets:
   a pair at 0.75 shares none of them once in 200,000 times.
2. Documents with equal sets are one from here on.
3. Each member of a bucket gets one candidate edge, to the bucket's smallest
   member.  Edges grow with documents, not with pairs.
4. The members that share such a hub are compared with it and one another on
   their full sets, in blocks if there are many.  A task returns a spanning
   forest of its links, never pairs.
5. In a group of several blocks, members outside its largest component then
   meet the other blocks, so no pair that shares a bucket is missed and a
   large group of near copies is read about once.

Texts without words, NULL ones too, have an empty set and no links; so have
documents without an id.  Rows with the same id count as one document.  An
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.files import batches
from tidewater.llm.text import documents, maybe_among
from tidewater.session import run_dir

SHINGLE = 5
PERCENT = 75
BINS, BAND = 128, 4
#: A comparison task holds at most two blocks of about this size.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1024, 1_000_000
MATRIX_CELLS = 16_000_000

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: For each bin, all bins in a random order that is the same for every document.
PROBES = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)
BAND_SEEDS = np.arange(1, BINS // BAND + 1, dtype=np.uint64) * MULTIPLIER

SKETCH = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                    ("buckets", pa.list_(pa.int64()))])
SKETCH_DDL = "doc_id long, n_shingles long, set_key binary, buckets array<long>"
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MULTIPLIER
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; ASCII letters in
    lower case, words between ASCII white space."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    if not width:
        return hashes
    count = len(words) - width + 1
    out = hashes[:count]
    for k in range(1, width):
        out = _mixed(out) + hashes[k:k + count]
    return np.unique(_mixed(out))


def buckets(ordered: np.ndarray) -> np.ndarray:
    """The bucket keys of a sorted, non-empty set.  A hash's top bits are its
    bin, so each bin's least is the first of its run."""
    bins = (ordered >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    least, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    least[bins[first]], filled[bins[first]] = ordered[first], True
    if len(first) < BINS:
        empty = np.flatnonzero(~filled)
        least[empty] = least[PROBES[empty, filled[PROBES[empty]].argmax(axis=1)]]
    bands, keys = least.reshape(-1, BAND), BAND_SEEDS
    for k in range(BAND):
        keys = _mixed(keys) + bands[:, k]
    return _mixed(keys).view(np.int64)


def _sketch(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for part in parts:
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"], strict=True):
                found = shingles(text.as_py())
                if len(found):
                    yield doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), buckets(found)
                else:
                    yield doc_id, 0, None, []

    yield from batches(rows(), SKETCH)


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the first of its component among ``sets``."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, column = owner[uses[column] > 1], column[uses[column] > 1]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    if len(column):
        _, column = np.unique(column, return_inverse=True)
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        width = max(1, MATRIX_CELLS // len(sets))
        for at in range(0, int(column[-1]) + 1, width):
            lo, hi = np.searchsorted(column, (at, at + width))
            cells = np.zeros((len(sets), min(width, int(column[-1]) + 1 - at)), np.float32)
            cells[owner[lo:hi], column[lo:hi] - at] = 1
            shared += cells @ cells.T  # counts below 2**24 are exact
    union = sizes[:, None] + sizes[None, :] - shared.astype(np.int64)
    links = (100 * shared.astype(np.int64) >= PERCENT * union) & (union > 0)
    np.fill_diagonal(links, True)
    labels = np.arange(len(sets))
    while True:
        lower = np.where(links, labels[None, :], len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def _compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by hub and blocks; each group is compared at once."""
    def texts() -> Iterator[tuple]:
        for part in parts:
            yield from zip(zip(*(part[c].to_pylist() for c in ("hub", "i", "j")), strict=True),
                           part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True)

    def rows() -> Iterator[tuple]:
        for _, group in groupby(texts(), key=lambda row: row[0]):
            ids, sets = zip(*((doc_id, shingles(text)) for _, doc_id, text in group), strict=True)
            for doc_id, label in zip(ids, linked(list(sets)), strict=True):
                if doc_id != ids[label]:
                    yield doc_id, ids[label]

    yield from batches(rows(), LINKS)


def _numbered(members: DataFrame, group: list[str]) -> DataFrame:
    """``members`` (doc_id, n_shingles) with the block of each and how many
    ``blocks`` its group has."""
    size = members.groupBy(*group).agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_DOCUMENTS, F.col("s") / BLOCK_SHINGLES)).cast("int")
    return (members.join(size.select(*group, blocks.alias("blocks")), group)
            .withColumn("own", F.pmod(F.xxhash64("doc_id", "hub"), F.col("blocks")).cast("int")))


def with_hubs(candidates: DataFrame) -> DataFrame:
    """Each block of a hub's group, together with the hub."""
    blocks = _numbered(candidates, ["hub"])
    hubs = blocks.where("blocks > 1").groupBy("hub", "own").count().select(F.col("hub").alias("doc_id"), "hub", "own")
    return blocks.select("doc_id", "hub", "own").union(hubs).select("doc_id", "hub", F.col("own").alias("i"), F.lit(0).alias("j"))


def still_apart(candidates: DataFrame, merged: DataFrame) -> DataFrame:
    """What is left to compare in groups of several blocks: members outside
    the group's largest component, with one another and with that one.
    Blocks of the largest component have numbers from 0 up, others from -1 down."""
    large = _numbered(candidates, ["hub"]).where("blocks > 1").select("doc_id", "hub", "n_shingles")
    placed = large.join(merged, F.col("doc_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "doc_id"))
    main = (placed.groupBy("hub", "component").count().groupBy("hub")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts")))
    members = placed.join(main.where("parts > 1"), "hub").withColumn("other", F.col("component") != F.col("main"))
    numbered = _numbered(members, ["hub", "other"])
    counts = numbered.groupBy("hub").agg(F.max(F.when(F.col("other"), F.col("blocks"))).alias("others"),
                                         F.max(F.when(~F.col("other"), F.col("blocks"))).alias("mains"))
    own = F.when(F.col("other"), -1 - F.col("own")).otherwise(F.col("own"))
    partners = F.when(F.col("other"), F.sequence(-F.col("others"), F.col("mains") - 1)).otherwise(F.sequence(-F.col("others"), F.lit(-1)))
    # A block of others meets itself wherever it meets another one.
    met = F.filter(partners, lambda k: k != F.col("block"))
    return (numbered.join(counts, "hub").withColumn("block", own).select("doc_id", "hub", "block", F.explode(met).alias("partner"))
            .select("doc_id", "hub", F.least("block", "partner").alias("i"), F.greatest("block", "partner").alias("j")))


def compared(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the members of each group (hub, i, j)."""
    return (groups.join(texts.where(maybe_among(F.col("doc_id"), groups.select("doc_id"))), "doc_id").repartition("hub", "i", "j")
            .sortWithinPartitions("hub", "i", "j", "doc_id").mapInArrow(_compare, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): ``n_shingles``, the size of
    its set, ``component_id``, the smallest id in its group of near copies,
    and ``kept``, whether it is that one."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    sketches = stored(texts.mapInArrow(_sketch, SKETCH_DDL), "sketches")
    first = sketches.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    distinct = sketches.join(first, "set_key").where("doc_id = first").dropDuplicates(["doc_id"])
    members = distinct.select("doc_id", "n_shingles", F.explode("buckets").alias("bucket"))
    hubs = (members.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
            .where("hub < last").select("bucket", "hub"))
    candidates = stored(members.join(hubs, "bucket").select("doc_id", "n_shingles", "hub").distinct(), "candidates")

    merged = components(compared(stored(with_hubs(candidates), "groups"), texts))
    apart = stored(still_apart(candidates, merged), "apart")
    if not apart.isEmpty():
        more = compared(apart, texts).union(merged.select(F.col("node").alias("a"), F.col("component").alias("b")))
        merged = components(more)
    named = first.join(merged, F.col("first") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "first").alias("component"))
    return sketches.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with the first document of each group of near copies."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_duplicates(documents(spark, data_dir))
