"""Token files: ids packed into as few bits as the vocabulary needs.

Layout, little-endian:

====================  =====================================================
blocks                ids packed one after another, most significant bit
                      first; each block starts on a byte
document table        one (doc_id int64, end uint64) for each document; a
                      document's ids end there, counted from the file's start
trailer, 24 bytes     ``b"TIDETOK1"``, bits per id (uint32), ids per block
                      (uint32), number of documents (uint64)
====================  =====================================================

Every block but the last has the same size, so block b starts at
``b * block_bytes`` and any range of ids is read and unpacked
with numpy, without the blocks before it.

Documents come in ascending id over all files, equal ids by text.  NULL
texts count as empty; an empty text has only its end id.  An empty table
gives no files.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.files import attempt_file, batches, file_system
from tidewater.llm.text import documents
from tidewater.session import run_dir

MAGIC = b"TIDETOK1"
TRAILER = struct.Struct("<8sIIQ")
BLOCK_IDS = 1 << 16
TABLE = np.dtype([("doc_id", "<i8"), ("end", "<u8")])
END_ID = 2
#: Encoded words that a worker remembers, about 150 bytes each.
WORD_MEMORY = 1_000_000
#: Texts whose encodings show whether a tokenizer works word by word.
PROBES = ("of the, of. né, né", "The  THE\n\nthe", "a, b. c,\td.", "the end.\x0b\x0cOf", "of*** THE!!! né?! É;: ,the")
#: Words in small letters, which most tokenizers hand to their model letter by letter.
PLAIN_PROBES = ("the", "of", "tokenization", "qxzvjk", "größe", "ciónñez", "éèêç", "λόγος", "слово")
#: Latin, Greek and Cyrillic, in which no two letters are normalised to one.
ALPHABETS = range(0x61, 0x530)
#: After letters, these stand apart from them.
MARKS = b"!#$%&*,.:;?"

FILES = pa.schema([("path", pa.string()), ("first", pa.int64()), ("documents", pa.int64()), ("ids", pa.int64())])
FILES_DDL = "path string, first long, documents long, ids long"
READ = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])
READ_DDL = "doc_id long, start long, n_tokens long, ids_crc32 long"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as ``bits`` bits each, the last byte filled with zeros."""
    if bits == 16:
        return ids.astype(">u2").tobytes()
    rows = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(rows[:, 32 - bits:]).tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    if bits == 16:
        return np.frombuffer(data, ">u2", count).astype("<u4")
    rows = np.zeros((count, 32), np.uint8)
    rows[:, 32 - bits:] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
    return np.packbits(rows, axis=1).view(">u4").ravel().astype("<u4")


class Encoder(dict):
    """Encodes texts, as bytes of little-endian 32-bit ids.

    If the tokenizer drops white space and encodes each word by itself, the
    encoder remembers the words' ids; else it encodes whole texts."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.plain = self.tokenizer.model, False
        self.normalizer = self.tokenizer.normalizer
        # Added tokens count only as written: in capitals they are ordinary text.
        self.added = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forms = self._forms()
        self.letters = re.compile(f"[{''.join(map(chr, self.forms))}]+" if self.forms else "(?!)").fullmatch
        self.by_word = all(self._encode(p) == b"".join(map(self._word, p.encode().split())) for p in PROBES)
        self.plain = self.by_word and all(self._encode(w) == self._merge(w) for w in PLAIN_PROBES if self.letters(w))
        self.clear()

    def _normal(self, text: str) -> str:
        return text if self.normalizer is None else self.normalizer.normalize_str(text)

    def _forms(self) -> dict[int, str]:
        """What the model gets for each letter that normalising keeps."""
        split = self.tokenizer.pre_tokenizer
        forms = {c: [(c, None)] if split is None else split.pre_tokenize_str(c)
                 for c in map(chr, ALPHABETS) if c.isalpha() and self._normal(c) == c}
        return {ord(c): pieces[0][0] for c, pieces in forms.items() if len(pieces) == 1}

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _merge(self, word: str) -> bytes:
        """The model's ids, without the steps before it."""
        form = word if word.isascii() else word.translate(self.forms)
        return array("I", [t.id for t in self.model.tokenize(form)]).tobytes()

    def _word(self, word: bytes) -> bytes:
        """Capitals, and marks after letters, are encoded apart, so that fewer
        different words reach the tokenizer."""
        text = word.decode()
        if self.plain and self.letters(text):
            return self._merge(text)
        stem = word.rstrip(MARKS)
        if len(stem) < len(word) and self._letters(stem):
            return self[stem] + self[word[len(stem):]]
        lower = word.lower() if word.isascii() else self._normal(text).encode() if text.isalpha() else word
        if lower != word and (word.isascii() or self.letters(lower.decode())) and not any(token in lower for token in self.added):
            return self[lower]
        return self._encode(text)

    def _letters(self, word: bytes) -> bool:
        """Whether a word is all letters and stays so when normalised, which
        turns some letters into a letter and a mark."""
        if word.isascii():
            return word.isalpha()
        text = word.decode()
        return text.isalpha() and (self.letters(text) is not None or self._normal(text).isalpha())

    def __missing__(self, word: bytes) -> bytes:
        ids = self._word(word)
        if len(self) >= WORD_MEMORY:
            self.clear()
        if len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split())) if self.by_word else self._encode(text)


@lru_cache(1)
def encoder(path: str) -> Encoder:
    """The tokenizer's encoder, made once per worker."""
    return Encoder(path)


def vocabulary_bits(tokenizer_file: str, end_id: int = END_ID) -> int:
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    largest = max(end_id, *spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"]))
    return int(largest).bit_length()


def _write(texts: Iterable[tuple[int, str]], folder: str, tokenizer_file: str, end_id: int, bits: int) -> Iterator[tuple]:
    """One task's documents as one file."""
    encode, end = encoder(tokenizer_file).encode, np.array([end_id], "<u4").tobytes()
    store, path = attempt_file(folder, ".tokens")
    table, total, held = [], 0, bytearray()
    with store.open_output_stream(path) as out:
        for doc_id, text in texts:
            held += encode(text) + end
            table.append((doc_id, total + len(held) // 4))
            whole = len(held) // (4 * BLOCK_IDS) * BLOCK_IDS
            for at in range(0, whole, BLOCK_IDS):
                out.write(pack(np.frombuffer(held, "<u4", BLOCK_IDS, at * 4), bits))
            total += whole
            held = held[whole * 4:] if whole else held
        out.write(pack(np.frombuffer(held, "<u4"), bits))
        total += len(held) // 4
        out.write(np.array(table, TABLE).tobytes())
        out.write(TRAILER.pack(MAGIC, bits, BLOCK_IDS, len(table)))
    if table:
        yield path, table[0][0], len(table), total


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID,
                 files: int | None = None) -> DataFrame:
    """Write ``docs`` (doc_id, text) as token files in ``folder`` and return
    the list of files, which is stored beside them."""
    spark = docs.sparkSession
    bits = vocabulary_bits(tokenizer_file, end_id)
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def task(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = ((i, t) for part in parts for i, t in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True))
        yield from batches(_write(texts, f"{folder}/files", tokenizer_file, end_id, bits), FILES)

    (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(task, FILES_DDL).write.parquet(f"{folder}/list"))
    return spark.read.schema(FILES_DDL).parquet(f"{folder}/list")


class TokenFile:
    """Random access to one file."""

    def __init__(self, path: str):
        store, path = file_system(path)
        self.source = store.open_input_file(path)
        size = self.source.size()
        magic, self.bits, self.block, count = TRAILER.unpack(self.source.read_at(TRAILER.size, size - TRAILER.size))
        if magic != MAGIC:
            raise ValueError(f"not a token file: {path}")
        at = size - TRAILER.size - count * TABLE.itemsize
        self.table = np.frombuffer(self.source.read_at(count * TABLE.itemsize, at), TABLE)
        self.block_bytes = -(-self.block * self.bits // 8)
        self.total = int(self.table["end"][-1]) if count else 0

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end``, from the blocks that hold them."""
        if start >= end:
            return np.zeros(0, "<u4")
        first, last = start // self.block, (end - 1) // self.block
        data = self.source.read_at((last - first + 1) * self.block_bytes, first * self.block_bytes)
        parts = [unpack(data[k * self.block_bytes:(k + 1) * self.block_bytes], self.bits,
                        min(self.block, self.total - (first + k) * self.block)) for k in range(last - first + 1)]
        return np.concatenate(parts)[start - first * self.block:end - first * self.block]

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Each document's id, start and token ids, read some blocks at a time."""
        ends = self.table["end"].astype(np.int64)
        starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        lo = 0
        while lo < len(ends):
            hi = max(lo + 1, int(np.searchsorted(ends, starts[lo] + 16 * self.block, "right")))
            ids = self.ids(int(starts[lo]), int(ends[hi - 1]))
            for k in range(lo, hi):
                yield int(self.table["doc_id"][k]), int(starts[k]), ids[starts[k] - starts[lo]:ends[k] - starts[lo]]
            lo = hi


def read_tokens(files: DataFrame) -> DataFrame:
    """Per document, from the files: its start among all ids, its number of
    ids and their checksum."""
    before = Window.orderBy("first", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("base", F.coalesce(F.sum("ids").over(before), F.lit(0)))  # one row per file

    def task(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((doc_id, base + start, len(ids), zlib.crc32(ids.tobytes()))
                for part in parts for path, base in zip(part["path"].to_pylist(), part["base"].to_pylist(), strict=True)
                for doc_id, start, ids in TokenFile(path).documents())
        yield from batches(rows, READ)

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.select("path", "base").repartition(tasks).mapInArrow(task, READ_DDL)


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files and report what the files hold."""
    return tokenize(documents(spark, data_dir), tokenizer_file)


def tokenize(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """As :func:`tokenized_documents`, for any documents; the files stay in
    the shared folder.  The default tokenizer lies in ``TOKENIZER_DIR``."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_tokens(write_tokens(docs, run_dir(docs.sparkSession, "tokens"), path))
