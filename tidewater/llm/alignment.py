"""Token alignment between two tokenizers.

Two tokenizers cut the same bytes at different places.  Where a token of
each ends, the two are linked, and the tokens since the last such place form
a group.  How often a pair of ids is linked, and in how many documents, tells
which tokens stand for each other, as needed to move embeddings or
distributions from one vocabulary to another.

1. A task numbers its documents in blocks of up to 4,096.  For each pair of
   ids it keeps the block's documents as compressed bitmaps: plane k has those
   that link the pair a number of times whose bit k is set.
2. The planes of a pair ORed and counted give its documents; counted by plane
   and doubled k times, its links.
3. Each pair's counts meet its bitmaps again, and these return them to the
   documents.

So what is shuffled has one row for a pair and block, however common the pair.

A text is read with a space before it.  NULL and empty texts, and those whose
tokens don't give back their bytes, have no tokens and zeros throughout.
Equal rows are separate documents; an empty table gives no rows.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidewater.llm.text import documents
from tidewater.session import run_dir

#: Cuts text as the byte-level vocabulary's own tokenizer does.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are encoded in parts, cut where no token of either kind reaches across.
PART = 1 << 20
CUT = re.compile("(?<=[A-Za-z]) (?=[A-Za-z])")

BLOCK_DOCUMENTS, BLOCK_POSTINGS = 4096, 1 << 20
BITMAP_BYTES = BLOCK_DOCUMENTS // 8
SIDE = 32  # bits of a pair's number that hold the second id

DOCUMENT = [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
            ("groups_sha256", pa.string())]
ENCODED = pa.schema([("block", pa.int64()), ("place", pa.int64()), *DOCUMENT,
                     ("pair", pa.int64()), ("planes", pa.list_(pa.binary()))])
ENCODED_DDL = ("block long, place long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
               "pair long, planes array<binary>")
COUNTED = pa.schema([("pair", pa.int64()), ("documents", pa.int64()), ("links", pa.int64())])
COUNTED_DDL = "pair long, documents long, links long"
SCORES = ("n_links", "n_best", "n_single", "count_sum")
SCORED = pa.schema([*DOCUMENT, *[(name, pa.int64()) for name in SCORES]])
SCORED_DDL = ("doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
              + ", ".join(f"{name} long" for name in SCORES))


class Aligner:
    """Both tokenizers, with the bytes of each id."""

    def __init__(self, ranks_file: str, piece_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=piece_file)
        self.a_bytes = np.full(max(ranks.values()) + 1, b"", object)
        self.a_bytes[list(ranks.values())] = list(ranks)
        self.b_bytes = np.array([bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                                 for i, piece in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))], object)
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))
        a, b = len(self.a_bytes), len(self.b_bytes)
        # Each id as text, within a group and at the end of its side of one.
        self.written = np.array([f"{i}{end}" for count, ends in ((a, ",|"), (b, ",;")) for end in ends for i in range(count)], object)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers; none if they don't give back the text."""
        parts, at = [], 0
        while len(text) - at > PART and (cut := CUT.search(text, at + PART)):
            parts.append(text[at:cut.start()])
            at = cut.end()
        parts.append(text[at:])
        a = np.concatenate([np.array(self.a.encode_ordinary(f" {part}"), np.int64) for part in parts])
        b = np.concatenate([np.array(self.b.encode(part), np.int64) for part in parts])
        raw = f" {text}".encode()
        same = text and b"".join(self.a_bytes[a]) == raw and b"".join(self.b_bytes[b]) == raw
        return (a, b) if same else (a[:0], b[:0])

    def align(self, text: str) -> tuple[int, int, int, str, np.ndarray]:
        """Number of ids of both, number of groups, the groups' hash, and the linked pairs."""
        a, b = self.encode(text)
        if not len(a):
            return 0, 0, 0, "", a
        a_end, b_end = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_last, b_last = np.isin(a_end, b_end, assume_unique=True), np.isin(b_end, a_end, assume_unique=True)
        links = a[a_last] << SIDE | b[b_last]

        # A group's ids of the first kind come before those of the second.
        a_place = np.arange(len(a)) + np.append(0, np.flatnonzero(b_last) + 1)[np.cumsum(a_last) - a_last]
        rest = np.ones(len(a) + len(b), bool)
        rest[a_place] = False
        order = np.empty(len(rest), np.int64)
        order[a_place] = a + len(self.a_bytes) * a_last
        order[rest] = b + len(self.b_bytes) * b_last + 2 * len(self.a_bytes)
        groups = "".join(self.written[order])[:-1]
        return len(a), len(b), len(links), sha256(groups.encode()).hexdigest(), links


@lru_cache(1)
def aligner(ranks_file: str, piece_file: str) -> Aligner:
    """The tokenizers, read once per worker."""
    return Aligner(ranks_file, piece_file)


def pack(pairs: np.ndarray, docs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """The distinct pairs, ascending, and the bitmaps of each.  ``docs``
    ascend for each pair, and ``times`` is how often a document has it.

    A bitmap of few documents is stored as their 16-bit numbers."""
    order = np.argsort(pairs, kind="stable")
    pairs, docs, times = pairs[order], docs[order], times[order]
    begins = np.flatnonzero(np.diff(pairs, prepend=-1))
    row = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(pairs)))
    planes = np.frexp(np.maximum.reduceat(times, begins).astype(float))[1]  # bits of the largest number
    first = np.append(0, np.cumsum(planes))

    members = [np.flatnonzero(times >> k & 1) for k in range(planes.max())]
    bitmap = np.concatenate([first[row[m]] + k for k, m in enumerate(members)])
    doc = docs[np.concatenate(members)]
    order = np.argsort(bitmap, kind="stable")
    bitmap, doc = bitmap[order], doc[order]
    count = np.bincount(bitmap, minlength=first[-1])
    size = np.minimum(2 * count, BITMAP_BYTES)
    at = np.append(0, np.cumsum(size))
    data, listed = np.zeros(at[-1], np.uint8), 2 * count[bitmap] < BITMAP_BYTES
    place = np.arange(len(doc)) - (np.cumsum(count) - count)[bitmap]
    data.view("<u2")[at[bitmap[listed]] // 2 + place[listed]] = doc[listed]
    dense = doc[~listed]
    np.add.at(data, at[bitmap[~listed]] + dense // 8, (1 << dense % 8).astype(np.uint8))
    bitmaps = pa.BinaryArray.from_buffers(pa.binary(), len(count), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])
    return pairs[begins], pa.ListArray.from_arrays(pa.array(first, pa.int32()), bitmaps)


def unpack(planes: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, plane and document of every set bit."""
    bounds, bitmaps = planes.offsets.to_numpy().astype(np.int64), planes.values
    row = np.repeat(np.arange(len(planes)), np.diff(bounds))
    number = np.arange(bounds[0], bounds[-1])
    plane = number - bounds[row]
    offsets = np.frombuffer(bitmaps.buffers()[1], np.int32)[bitmaps.offset:][bounds[0]:bounds[-1] + 1].astype(np.int64)
    data, size = np.frombuffer(bitmaps.buffers()[2] or b"", np.uint8), np.diff(offsets)
    dense, listed = np.flatnonzero(size == BITMAP_BYTES), np.where(size == BITMAP_BYTES, 0, size // 2)
    owner = np.repeat(np.arange(len(size)), listed)
    low = offsets[owner] + 2 * (np.arange(len(owner)) - (np.cumsum(listed) - listed)[owner])
    docs = data[low] | data[low + 1].astype(np.int64) << 8
    which, more = np.nonzero(np.unpackbits(data[offsets[dense][:, None] + np.arange(BITMAP_BYTES)], axis=1, bitorder="little"))
    owner, docs = np.append(owner, dense[which]), np.append(docs, more)
    return row[owner], plane[owner], docs


def _encoded(parts: Iterator[pa.RecordBatch], ranks_file: str, piece_file: str) -> Iterator[pa.RecordBatch]:
    """A row for each document, in order, and one for each pair of a block."""
    own, block = aligner(ranks_file, piece_file), TaskContext.get().partitionId() << 32
    rows: list[tuple] = []
    found: list[tuple[np.ndarray, ...]] = []

    def table(**columns: pa.Array) -> pa.RecordBatch:
        count = len(next(iter(columns.values())))
        columns["block"] = pa.array(np.full(count, block))
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(count, f.type)) for f in ENCODED], schema=ENCODED)

    def flushed() -> Iterator[pa.RecordBatch]:
        described = zip(DOCUMENT, zip(*rows, strict=True), strict=True)
        yield table(place=pa.array(range(len(rows))), **{name: pa.array(column, kind) for (name, kind), column in described})
        pairs, docs, times = map(np.concatenate, zip(*found, strict=True))
        if len(pairs):
            pairs, planes = pack(pairs, docs, times)
            yield table(pair=pa.array(pairs), planes=planes)

    held = 0
    for part in parts:
        for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"], strict=True):
            *counts, links = own.align(text.as_py() or "")
            pairs, times = np.unique(links, return_counts=True)
            found.append((pairs, np.full(len(pairs), len(rows)), times))
            rows.append((doc_id, *counts))
            held += len(pairs)
            if len(rows) == BLOCK_DOCUMENTS or held >= BLOCK_POSTINGS:
                yield from flushed()
                rows, found, held, block = [], [], 0, block + 1
    if rows:
        yield from flushed()


def encode(docs: DataFrame, ranks_file: str, piece_file: str) -> DataFrame:
    """Documents and bitmaps of ``docs`` (doc_id, text), stored in the shared folder."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "alignment")
    (docs.select("doc_id", "text").mapInArrow(lambda parts: _encoded(parts, ranks_file, piece_file), ENCODED_DDL)
     .write.parquet(folder))
    return spark.read.schema(ENCODED_DDL).parquet(folder)


def _counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        row, plane, doc = unpack(part["planes"])
        either = np.unique(row * BLOCK_DOCUMENTS + doc) // BLOCK_DOCUMENTS
        links = np.zeros(len(part), np.int64)
        np.add.at(links, row, 1 << plane)
        yield pa.RecordBatch.from_arrays([part["pair"], pa.array(np.bincount(either, minlength=len(part))), pa.array(links)],
                                         schema=COUNTED)


def pair_counts(encoded: DataFrame) -> DataFrame:
    """Each linked pair's ``documents`` and ``links``, and whether it is
    ``best``: no other id is linked more often with its second id."""
    counts = (encoded.where("pair is not null").select("pair", "planes").mapInArrow(_counted, COUNTED_DDL)
              .groupBy("pair").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links")))
    second = F.col("pair").bitwiseAND(F.lit((1 << SIDE) - 1))
    # A group has at most one row for each id of the first vocabulary.
    return counts.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy(second)))


def _returned(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by block; a block's documents get their sums."""
    block, rows, sums = None, [], np.zeros((len(SCORES), BLOCK_DOCUMENTS), np.int64)

    def finished() -> Iterator[pa.RecordBatch]:
        documents = pa.Table.from_batches(rows).combine_chunks().sort_by("place")
        yield pa.RecordBatch.from_arrays(
            [documents[name].combine_chunks() for name, _ in DOCUMENT] + [pa.array(s[:len(documents)]) for s in sums], schema=SCORED)

    for part in parts:
        blocks = part["block"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for lo, hi in zip(cuts, cuts[1:], strict=False):
            if lo == hi:
                continue
            if blocks[lo] != block:
                if rows:
                    yield from finished()
                block, rows = blocks[lo], []
                sums[:] = 0
            run = part.slice(lo, hi - lo)
            rows.append(run.filter(run["place"].is_valid()).select(["place", *[name for name, _ in DOCUMENT]]))
            run = run.filter(run["links"].is_valid())
            row, plane, doc = unpack(run["planes"])
            times, links = 1 << plane, run["links"].to_numpy()[row]
            best, single = (run[c].to_numpy(zero_copy_only=False)[row] for c in ("best", "single"))
            for total, amount in zip(sums, (times, times * best, times * single, times * links), strict=True):
                np.add.at(total, doc, amount)
    if rows:
        yield from finished()


def align_documents(docs: DataFrame, ranks_file: str, piece_file: str) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): its tokens of both kinds,
    groups, links, how many links are ``n_best`` for their second id or
    ``n_single``, in no other document, and the sum of the links' counts."""
    encoded = encode(docs, ranks_file, piece_file)
    counts = pair_counts(encoded).select("pair", "links", "best", (F.col("documents") == 1).alias("single"))
    postings = encoded.where("pair is not null").select("block", "pair", "planes").join(counts, "pair").drop("pair")
    rows = encoded.where("pair is null").drop("pair", "planes")
    return (postings.unionByName(rows, allowMissingColumns=True).repartition("block").sortWithinPartitions("block")
            .mapInArrow(_returned, SCORED_DDL))


def aligned_documents(spark: SparkSession, data_dir: str, ranks_file: str | None = None,
                      piece_file: str | None = None) -> DataFrame:
    """All documents, aligned between a byte-level vocabulary and one of
    pieces; by default, those in ``TOKENIZER_DIR``."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    return align_documents(documents(spark, data_dir), ranks_file or os.path.join(folder, "byte_bpe_50k.tiktoken"),
                           piece_file or os.path.join(folder, "piece_bpe_32k.model"))
