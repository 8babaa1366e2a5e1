"""Token alignment against a plain count over every pair of tokens.  All
texts are made up for these tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidewater.llm import alignment

SCHEMA = "doc_id long, text string, pair string, block string, n_links long"
TEXTS = [None, "", " ", "  two  blanks ", "Plain words, and plain words again. " * 40, "é中文 naïve 𐍈 İ\n\tend", "a▁b is not kept",
         "<|endoftext|> <s> </s> <0x41>", "x" * 5000, "1234567 3.14 'll they'll", "\x00\r\n\r\n", "Plain words, and plain words again. " * 40]


def expected(texts):
    """Per text: ids of both kinds and their ends, from the tokenizers' own files."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = {}  # the byte-level alphabet: printable bytes stand for themselves, others follow from 256
    for byte in range(256):
        printable = 33 <= byte <= 126 or 161 <= byte <= 172 or 174 <= byte
        letters[chr(byte) if printable else chr(256 + sum(1 for x in letters.values() if x[1]))] = (byte, not printable)

    def ends(parts):
        return np.cumsum([len(p) for p in parts]).tolist()

    rows = []
    for text in texts:
        a = first.encode(f" {text or ''}", add_special_tokens=False).ids
        a_bytes = [bytes(letters[c][0] for c in first.id_to_token(i)) for i in a]
        b = second.encode(text or "")
        b_bytes = [bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, second.id_to_piece(b), strict=True)]
        whole = f" {text}".encode()
        rows.append(([], [], [], []) if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole
                    else (a, b, ends(a_bytes), ends(b_bytes)))
    links = [[(i, j) for i, at in zip(a, ae, strict=True) for j, end in zip(b, be, strict=True) if at == end] for a, b, ae, be in rows]
    counts = Counter(pair for pairs in links for pair in pairs)
    spread = Counter(pair for pairs in links for pair in set(pairs))
    highest = {}
    for (_, j), count in counts.items():
        highest[j] = max(count, highest.get(j, 0))
    for (a, b, ae, be), pairs in zip(rows, links, strict=True):
        groups, lo = [], 0
        for end in sorted(set(ae) & set(be)):
            groups.append(",".join(str(i) for i, at in zip(a, ae, strict=True) if lo < at <= end) + "|"
                          + ",".join(str(j) for j, at in zip(b, be, strict=True) if lo < at <= end))
            lo = end
        yield (len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "", len(pairs),
               sum(counts[p] == highest[p[1]] for p in pairs), sum(spread[p] == 1 for p in pairs), sum(counts[p] for p in pairs))


@pytest.mark.parametrize("block", [4096, 2])
def test_equals_a_count_over_all_pairs(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_POSTINGS", 1 if block == 2 else 1 << 20)  # a block for each document, or one for all
    spark.createDataFrame([(i, t, "x", "y", 0) for i, t in enumerate(TEXTS)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r[0]: tuple(r[1:]) for r in alignment.aligned_documents(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate(expected(TEXTS)))


def test_bitmaps_round_trip():
    rng = np.random.default_rng(5)
    keys = np.unique(rng.integers(0, 9, 20_000) ** 3 * 4096 + rng.integers(0, 4096, 20_000))
    pairs, docs, times = keys // 4096, keys % 4096, rng.integers(1, 70, len(keys))
    distinct, planes = alignment.pack(pairs, docs, times)
    for lo, hi in ((0, len(distinct)), (2, 5)):
        row, plane, doc = alignment.unpack(planes[lo:hi])
        seen = Counter()
        for r, k, d in zip(distinct[lo:hi][row], plane, doc, strict=True):
            seen[r, d] += 1 << int(k)
        assert seen == {(p, d): t for p, d, t in zip(pairs, docs, times, strict=True) if p in distinct[lo:hi]}


def test_long_texts_are_cut_where_no_token_reaches_across(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    own = alignment.Aligner(f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
    text = "Some words  and\n more of them, don't cut 12 here. é " * 30
    whole = [x.tolist() for x in own.encode(text)]
    monkeypatch.setattr(alignment, "PART", 7)
    assert [x.tolist() for x in own.encode(text)] == whole


def test_empty_table_and_rows_without_id(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model"
    docs = spark.createDataFrame([(None, "same text"), (None, "same text"), (1, None)], "doc_id long, text string")
    assert alignment.align_documents(docs.where(F.lit(False)), *files).count() == 0
    rows = alignment.align_documents(docs, *files).sort("doc_id").collect()
    assert rows[0] == rows[1] and rows[0].count_sum == 4 and rows[2].n_a == 0
