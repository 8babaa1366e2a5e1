"""Document probabilities from a lattice of subwords.

The pieces of an existing subword vocabulary, each with a probability, make
a text by being put one after another.  A text's probability is the sum over
all ways to cut it into pieces.  Pieces don't cross white space, so it is
the product of its words' probabilities and that of the end, and each
distinct word of the corpus needs one forward pass, in log space.

The vocabulary's order of scores gives the first probabilities; one round of
expectation maximisation over the training words then fits them to the
corpus.  Characters without a piece are spelt in bytes.

A word-count model with half a count for each word is scored beside it.

Texts are lower-cased (A to Z) and cut at ASCII white space; each ends with
an end token.  NULL and empty texts consist of their end.  Equal rows are
scored alike; a table without training documents gives the vocabulary's own
probabilities.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidewater.llm.files import batches
from tidewater.llm.text import documents, fold_case, words
from tidewater.session import run_dir

SPACE_MARK = "▁"
FOLDS, HELD_OUT_FOLD = 5, 1
#: Words that make up at least this share of all tokens go to every task.
#: There can't be more than a million of them.
COMMON_SHARE = 1e-6
#: Added to each piece's expected count.
PIECE_PRIOR = 0.1
CHARACTER_BITS = 21
#: Words are scored in blocks of about this many characters; a longer word in stretches of as many.
BLOCK_CHARACTERS = 1 << 17
#: Texts are cut into words about so many bytes at a time.
SLICE_BYTES = 1 << 20
WHITE = re.compile(rb"[ \t-\r]")

SCORED = pa.schema([("token", pa.int64()), ("trained", pa.int64()), ("seen", pa.int64()), ("score", pa.float64())])
SCORED_DDL = "token long, trained long, seen long, score double"
SUMS = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("words", pa.int64()),
                  ("known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()), ("rare", pa.list_(pa.int64()))])
SUMS_DDL = ("row long, doc_id long, held_out boolean, words long, known long, base double, score double, "
            "rare array<long>")
EXPECTED = pa.schema([("piece", pa.int64()), ("expected", pa.float64())])


class Lattice:
    """The pieces of a vocabulary, laid over many words at once.

    The beginnings of all pieces form a tree.  Its edges are sorted numbers
    made of a node and a character, so one search follows many edges."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)}
        self.pieces = {model.id_to_piece(i): i for i in ids
                       if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.longest = max(map(len, self.pieces))
        nodes = {"": 0}
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        edges = sorted((nodes[text[:-1]] << CHARACTER_BITS | ord(text[-1]), node) for text, node in nodes.items() if text)
        self.edges, self.children = np.array(edges, np.int64).T.copy()
        self.piece_at = np.array([self.pieces.get(text, -1) for text in nodes])
        order = sorted(ids, key=lambda i: (i not in self.bytes.values(), model.get_score(i)), reverse=True)
        rank = np.empty(len(order))
        rank[order] = np.arange(len(order))
        self.first = np.log(1 / (rank + 10)) - np.log(np.sum(1 / (rank + 10)))

    def arcs(self, text: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and piece of every piece found in the code points
        ``text``, where ``left`` characters are left of each one's word.
        A character that is no piece gives minus itself, less one."""
        found = []
        at, node = np.arange(len(text)), np.zeros(len(text), np.int64)
        for length in range(1, self.longest + 1):
            edge = node << CHARACTER_BITS | text[at + length - 1]
            place = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            known = self.edges[place] == edge
            piece = np.where(known, self.piece_at[self.children[place]], -1)
            if length == 1:
                piece = np.where(piece < 0, -1 - text, piece)
                found.append((at, np.ones_like(at), piece))
            else:
                found.append((at[piece >= 0], np.full(np.count_nonzero(piece >= 0), length), piece[piece >= 0]))
            going = known & (left[at] > length)
            at, node = at[going], self.children[place[going]]
        starts, lengths, pieces = map(np.concatenate, zip(*found, strict=True))
        return starts, lengths, pieces

    def spelling(self, character: int) -> list[int]:
        """The byte pieces of a character."""
        return [self.bytes[b] for b in chr(character).encode()]

    def log_probabilities(self, words: list[str], logs: np.ndarray, uses: np.ndarray | None = None,
                          counts: np.ndarray | None = None) -> np.ndarray:
        """Each word's log probability, summed over all its cuts.  With
        ``uses``, adds to it how often each piece is expected in the words,
        which occur ``counts`` times."""
        result = np.empty(len(words))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(sizes, kind="stable")
        block = np.cumsum(sizes[order]) // BLOCK_CHARACTERS
        for rows in np.split(order, np.flatnonzero(np.diff(block)) + 1):
            if len(rows) == 1 and sizes[rows[0]] > BLOCK_CHARACTERS:
                result[rows] = self._stretches(words[rows[0]], logs, uses, 0 if counts is None else counts[rows[0]])
            elif len(rows):
                result[rows] = self._block([words[i] for i in rows], sizes[rows], logs, uses,
                                           None if counts is None else counts[rows])
        return result

    def _weighted(self, text: np.ndarray, left: np.ndarray, logs: np.ndarray) -> tuple:
        """Start, length and log probability of every arc, and a function that
        adds how often each is expected to the uses of its pieces."""
        starts, lengths, pieces = self.arcs(text, left)
        spelt = np.flatnonzero(pieces < 0)
        characters, which = np.unique(-1 - pieces[spelt], return_inverse=True)
        spellings = [self.spelling(int(c)) for c in characters]
        weights = logs[pieces.clip(0)]
        weights[spelt] = np.array([logs[s].sum() for s in spellings])[which] if len(spelt) else 0

        def add(uses: np.ndarray, expected: np.ndarray) -> None:
            plain = pieces >= 0
            uses += np.bincount(pieces[plain], expected[plain], len(uses))
            for spelling, amount in zip(spellings, np.bincount(which, expected[spelt], len(spellings)), strict=True):
                np.add.at(uses, spelling, amount)

        return starts, lengths, weights, add

    def _block(self, words: list[str], sizes: np.ndarray, logs: np.ndarray, uses: np.ndarray | None,
               counts: np.ndarray | None) -> np.ndarray:
        """``log_probabilities`` of words in order of length, none empty."""
        text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        begins = np.cumsum(sizes) - sizes
        starts, lengths, weights, add = self._weighted(text, np.repeat(begins + sizes, sizes) - np.arange(len(text)), logs)

        # Row i of ``into`` has the arcs that end with character i, the longest first.
        into = np.full((len(text), self.longest), -np.inf)
        into[starts + lengths - 1, self.longest - lengths] = weights
        reached, total = np.zeros(len(text)), np.empty(len(words))  # before each character; whole words
        groups = [(g[0], g[-1] + 1, int(sizes[g[0]])) for g in np.split(np.arange(len(words)), np.flatnonzero(np.diff(sizes)) + 1)]
        for first, last, size in groups:
            span = slice(begins[first], begins[first] + (last - first) * size)
            logs_at = _forward(into[span].reshape(last - first, size, -1))
            reached[span], total[first:last] = logs_at[:, :-1].ravel(), logs_at[:, -1]
        if uses is None:
            return total

        # The same from the other side: row i has the arcs that start with character i.
        out_of, onward = into, np.zeros(len(text))  # after each character
        out_of.fill(-np.inf)
        out_of[starts, self.longest - lengths] = weights
        for first, last, size in groups:
            span = slice(begins[first], begins[first] + (last - first) * size)
            onward[span] = _forward(out_of[span].reshape(last - first, size, -1)[:, ::-1])[:, :-1][:, ::-1].ravel()
        word = np.repeat(np.arange(len(words)), sizes)[starts]
        add(uses, counts[word] * np.exp(reached[starts] + weights + onward[starts + lengths - 1] - total[word]))
        return total

    def _stretches(self, word: str, logs: np.ndarray, uses: np.ndarray | None, count: int) -> float:
        """``log_probabilities`` of a word of any length.  Each stretch goes on
        from the last values of the one before."""
        text, longest = np.frombuffer(word.encode("utf-32-le"), np.uint32), self.longest
        spans = [(lo, min(lo + BLOCK_CHARACTERS, len(text))) for lo in range(0, len(text), BLOCK_CHARACTERS)]

        def weighted(lo: int, hi: int) -> tuple:
            return self._weighted(text[lo:hi].astype(np.int64), np.arange(hi - lo, 0, -1), logs)

        reached, before = np.empty(len(text) + 1), None  # up to each position
        for lo, hi in spans:
            first = max(0, lo - longest + 1)
            starts, lengths, weights, _ = weighted(first, hi)
            row = first + starts + lengths - 1 - lo
            own = row >= 0
            into = np.full((1, hi - lo, longest), -np.inf)
            into[0, row[own], longest - lengths[own]] = weights[own]
            reached[lo:hi + 1] = _forward(into, before)[0]
            before = reached[hi + 1 - longest:hi + 1]
        if uses is None:
            return reached[-1]

        after = None  # from the last positions of the next stretch, backwards
        for lo, hi in reversed(spans):
            starts, lengths, weights, add = weighted(lo, min(hi + longest - 1, len(text)))
            own = starts < hi - lo
            out_of = np.full((1, hi - lo, longest), -np.inf)
            out_of[0, starts[own], longest - lengths[own]] = weights[own]
            values = _forward(out_of[:, ::-1], after)[0]
            onward = np.concatenate([values[::-1], [] if after is None else after[-2::-1]])
            expected = np.zeros(len(starts))
            expected[own] = count * np.exp(reached[lo + starts[own]] + weights[own] + onward[(starts + lengths)[own]] - reached[-1])
            add(uses, expected)
            after = values[-longest:]
        return reached[-1]


def _forward(into: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """Log probability of reaching each position of equally long words, over
    all paths.  ``into[w, i]`` has the arcs to position i + 1, the longest first.
    ``before`` are the values up to the first position, if words go on."""
    words, size, longest = into.shape
    reached = np.full((words, longest + size), -np.inf)
    reached[:, longest - 1] = 0
    if before is not None:
        reached[:, longest - len(before):longest] = before
    for i in range(size):
        paths = reached[:, i:i + longest] + into[:, i]
        best = paths.max(axis=1)
        reached[:, longest + i] = best + np.log(np.exp(paths - best[:, None]).sum(axis=1))
    return reached[:, longest - 1:]


@lru_cache(1)
def lattice(path: str) -> Lattice:
    """The vocabulary's lattice, read once per worker."""
    return Lattice(path)


def fit_pieces(vocabulary: DataFrame, ends: int, piece_file: str) -> tuple[np.ndarray, float]:
    """Log probabilities of the pieces and of the end, from the training
    counts of all words.  Tasks return one number per piece."""
    first = lattice(piece_file).first

    def expect(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, total = lattice(piece_file), np.zeros(len(first))
        for part in parts:
            own.log_probabilities([SPACE_MARK + w for w in part["word"].to_pylist()], first, total, part["trained"].to_numpy())
        yield from batches(((int(i), float(total[i])) for i in np.flatnonzero(total)), EXPECTED)

    counts = np.full(len(first), PIECE_PRIOR) * (ends > 0)
    for piece, expected in (vocabulary.where("trained > 0").select("word", "trained")
                            .mapInArrow(expect, "piece long, expected double").groupBy("piece").sum("expected").collect()):
        counts[piece] += expected
    if not ends:
        return first + math.log(0.5), math.log(0.5)
    total = counts.sum() + ends
    return np.log(counts / total), math.log(ends / total)


def score_words(vocabulary: DataFrame, logs: np.ndarray, piece_file: str) -> DataFrame:
    """Each word's hash, counts and log10 probability."""
    shared = vocabulary.sparkSession.sparkContext.broadcast(logs)  # one number per piece

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, logs = lattice(piece_file), shared.value
        for part in parts:
            known = part["word"].to_pylist()
            tokens = np.fromiter((xxhash.xxh3_64_intdigest(w.encode()) for w in known), np.uint64, len(known)).view(np.int64)
            scores = own.log_probabilities([SPACE_MARK + w for w in known], logs) / math.log(10)
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens), part["trained"], part["seen"], pa.array(scores, pa.float64())], schema=SCORED)

    return vocabulary.select("word", "trained", "seen").mapInArrow(score, SCORED_DDL)


def _slices(texts: pa.BinaryArray) -> Iterator[tuple[list[int], list[bytes]]]:
    """Texts and their rows, some at a time; a long text comes in parts, cut at white space."""
    rows: list[int] = []
    held: list[bytes] = []
    size = 0
    for row, value in enumerate(texts):
        text, at = value.as_py(), 0
        while at < len(text):
            cut = WHITE.search(text, at + SLICE_BYTES)
            end = cut.start() if cut else len(text)
            rows.append(row)
            held.append(text[at:end])
            size, at = size + end - at, end
            if size >= SLICE_BYTES:
                yield rows, held
                rows, held, size = [], [], 0
    if rows:
        yield rows, held


def _looked_up(common: tuple[np.ndarray, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that sums the scores of common words and lists the others."""
    keys, *values = common

    def task(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for part in parts:
            count = len(part)
            sizes, others, sums = np.zeros(count, np.int64), np.zeros(count, np.int64), np.zeros((len(values), count))
            rare = [np.zeros(0, np.int64)]
            for rows, texts in _slices(part["text"]):
                tokens = [text.lower().split() for text in texts]
                owner = np.repeat(rows, list(map(len, tokens)))
                token = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(tokens)), np.uint64, len(owner)).view(np.int64)
                at = np.minimum(np.searchsorted(keys, token), len(keys) - 1)
                hit = keys[at] == token
                sizes += np.bincount(owner, minlength=count)
                others += np.bincount(owner[~hit], minlength=count)
                rare.append(token[~hit])
                for total, value in zip(sums, values, strict=True):
                    total += np.bincount(owner[hit], value[at[hit]], count)
            known, base, score = sums
            yield pa.RecordBatch.from_arrays([
                pa.array(row + np.arange(count)), part["doc_id"], part["held_out"], pa.array(sizes),
                pa.array(known.astype(np.int64)), pa.array(base), pa.array(score),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(others)), pa.int32()), pa.array(np.concatenate(rare)))],
                schema=SUMS)
            row += count

    return task


def score_documents(docs: DataFrame, held_out: Column, piece_file: str) -> DataFrame:
    """Per document of ``docs`` (doc_id, text), its log10 probability under
    both models, which learn from the documents that aren't ``held_out``.

    Common words go to every task; the others meet their scores in a join."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "language-model")
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    (rows.select("held_out", F.explode(words(fold_case(F.col("text")))).alias("word"))
     .groupBy("word").agg(F.count_if(~F.col("held_out")).alias("trained"), F.count("*").alias("seen"))
     .write.parquet(f"{folder}/words"))
    vocabulary = spark.read.schema("word string, trained long, seen long").parquet(f"{folder}/words")
    ends = rows.where(~F.col("held_out")).count()
    total = vocabulary.agg(F.sum("trained"), F.count_if(F.col("trained") > 0), F.sum("seen")).first()
    train_tokens, distinct, seen = (total[0] or 0) + ends, total[1] + (ends > 0), total[2] or 0
    unit = train_tokens + 0.5 * (distinct + 1)

    logs, end_log = fit_pieces(vocabulary, ends, piece_file)
    score_words(vocabulary, logs, piece_file).write.parquet(f"{folder}/scores")
    scores = spark.read.schema(SCORED_DDL).parquet(f"{folder}/scores").select(
        "token", (F.col("trained") > 0).cast("long").alias("known"), F.log10((F.col("trained") + 0.5) / F.lit(unit)).alias("base"),
        "score", (F.col("seen") >= COMMON_SHARE * seen).alias("common"))
    common = scores.where("common").drop("common").toArrow().sort_by("token")  # at most a million rows of 32 bytes
    arrays = tuple(np.append(common[c].to_numpy(), common[c].type.to_pandas_dtype()(0)) for c in common.column_names)
    arrays[0][-1] = np.iinfo(np.int64).max

    texts = rows.select("doc_id", "held_out", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts.mapInArrow(_looked_up(arrays), SUMS_DDL).write.parquet(f"{folder}/sums")
    sums = spark.read.schema(SUMS_DDL).parquet(f"{folder}/sums")
    rare = (sums.select("row", F.explode("rare").alias("token")).join(scores.where("not common"), "token")
            .groupBy("row").agg(*[F.sum(c).alias(f"rare_{c}") for c in ("known", "base", "score")]))
    both = {c: F.col(c) + F.coalesce(f"rare_{c}", F.lit(0)) for c in ("known", "base", "score")}
    return sums.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", (F.col("words") + 1).alias("n_tokens"), (both["known"] + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"), (both["base"] + math.log10((ends + 0.5) / unit)).alias("base_score"),
        (both["score"] + end_log / math.log(10)).alias("score"))


def document_scores(spark: SparkSession, data_dir: str, piece_file: str | None = None) -> DataFrame:
    """Every document's probability; a fifth of them, by id, is held out.
    The default vocabulary lies in ``TOKENIZER_DIR``."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS
    return score_documents(documents(spark, data_dir), fold == HELD_OUT_FOLD,
                           piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
