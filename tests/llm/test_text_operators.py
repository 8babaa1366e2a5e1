"""Operators that work on a document by itself or against a benchmark,
compared with plain Python.  All texts are made up for these tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import decontamination, personal_data, quality, token_files
from tidewater.session import run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _hits string, hash string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def table(spark, texts):
    """Documents with columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "en", None, None, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def lower(text):
    return (text or "").encode().lower().decode()


ITEM = "One two three four five six seven eight nine ten eleven twelve"
TEXTS = [None, "", " \n", ITEM, f"É so {ITEM.upper()}, and more. {ITEM}", "short item here", "a b " * 9000, "x" * 50_000,
         f"{ITEM}\n{ITEM}\n{ITEM}", "Short, ITEM", ITEM]


def test_quality_counts(spark):
    def repeated(words):
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        return len({i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)})

    texts = [t for t in TEXTS if t is None or len(t) < 9000]
    got = table(spark, texts).select("doc_id", *[c.alias(n) for n, c in quality.metrics(F.col("text")).items()]).collect()
    for row in got:
        text = texts[row.doc_id] or ""
        words = [w.decode() for w in text.encode().split()]
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), repeated(words))


def test_cascade_order_never_changes_the_verdict(spark):
    docs = table(spark, [*TEXTS, "### " * 20, "plain words " + " ".join(f"w{i}" for i in range(40))])
    counts = quality.metrics(F.col("text"))
    orders = [list(quality.RULES), list(quality.RULES)[::-1], quality.rule_order(docs)]
    kept = [{r[0] for r in docs.where(quality.rejected_by(o, counts).isNull()).select("doc_id").collect()} for o in orders]
    assert kept[0] == kept[1] == kept[2] == {3, 4, 10, 12} and quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(docs.limit(0)).count() == 0


@pytest.mark.parametrize("table_windows", [decontamination.TABLE_WINDOWS, 1])
def test_benchmark_windows(spark, table_windows):
    items = [(7, ITEM), (10, "short item"), (9, None), (11, "?"), (12, ITEM + " thirteen"), (10, "short item")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = WORD.findall(lower(text))
        width = min(10, len(words))
        for i in range(len(words) - width + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + width]), set()).add(str(item))
    docs = table(spark, TEXTS)
    rows = decontamination.with_hits(docs, bench, table_windows).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        words = WORD.findall(lower(TEXTS[row.doc_id]))
        want = [(i, n, sorted(windows[w])) for i in range(len(words)) for n in (2, 10)
                if len(w := tuple(words[i:i + n])) == n and w in windows]
        assert [(h.start, h.width, sorted(h["items"])) for h in row["__hits"]] == want
    clean = {r.doc_id: r.text for r in decontamination.remove_spans(docs, bench).collect()}
    assert clean[4] == "É so, and more" and clean[5] == " here" and clean[6] == TEXTS[6] and clean[0] is None
    assert decontamination.remove_documents(docs, bench.limit(0)).count() == len(TEXTS)


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("a@.b-+1 2%é"), max_size=60))
def test_expansion_finds_what_a_scan_finds(text):
    spans = personal_data.find_spans(text)
    assert spans["email"] == [m.span() for m in EMAIL.finditer(text)]


def test_personal_spans(spark):
    text = "é x.y@mail.example.com 10.0.0.300 10.0.0.30 or 4111 1111 1111 1111 +1 (555) 555-0100 ftp://me:pw@host/ AKIA" + "A" * 16
    assert {k: [text[a:b] for a, b in v] for k, v in personal_data.find_spans(text).items()} == {
        "email": ["x.y@mail.example.com"], "ip": ["10.0.0.30"], "card": ["4111 1111 1111 1111"],
        "phone": ["+1 (555) 555-0100"], "login": ["me:pw"], "account": ["AKIA" + "A" * 16]}
    assert personal_data.iban_valid("GB82 WEST 1234 5698 7654 32")
    rows = personal_data.personal_spans(table(spark, [None, "", text])).orderBy("doc_id").collect()
    assert [r.n_email for r in rows] == [0, 0, 1] and rows[0].spans == ""


def test_announced_credentials():
    # All credentials are made up for this test.
    key = "0123456789abcdef" * 2 + "01234567"
    text = f'İ token = "{key}", API_KEY: k3y-{key}. My Password:hunter2hunter; account number: 12345678 Secret: nothing here, token=short1'
    assert [text[a:b] for a, b in personal_data.find_spans(text)["account"]] == [key, f"k3y-{key}", "hunter2hunter", "12345678"]
    assert key not in personal_data.redact(text)


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 32), st.data())
def test_packing_is_exact(bits, data):
    ids = np.array(data.draw(st.lists(st.integers(0, 2**bits - 1), max_size=50)), "<u4")
    assert (token_files.unpack(token_files.pack(ids, bits), bits, len(ids)) == ids).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [*TEXTS, "<|ENDOFTEXT|> a<|EndOfText|>, <|endoftext|>B <|STARTOFTEXT|>.", "The END",
             "Ünï, <|endoftext|> don't\tstop...", "Å J̌ ΑΣ,"]
    folder = run_dir(spark, "test-tokens")
    files = token_files.write_tokens(table(spark, texts), folder, path, files=3)
    tokenizer, start = Tokenizer.from_file(path), 0
    rows = token_files.read_tokens(files).orderBy("doc_id").collect()
    whole = np.concatenate([ids for f in sorted(files.collect(), key=lambda f: f.first)
                            for _, _, ids in token_files.TokenFile(f.path).documents()])
    for row, text in zip(rows, texts, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        assert (whole[start:start + len(ids)] == ids).all()
        start += len(ids)
    one = token_files.TokenFile(files.orderBy("first").first().path)
    assert (one.ids(3, 9) == whole[3:9]).all()
    assert token_files.tokenize(table(spark, texts).limit(0), path).count() == 0


def test_every_letter_before_punctuation():
    own = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert own.by_word
    texts = [f"a{c}{mark}" for c in map(chr, range(0x110000)) if c.isalpha() for mark in ",."]
    whole = own.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [t for t, w in zip(texts, whole, strict=True) if own.encode(t) != np.array(w.ids, "<u4").tobytes()] == []


def test_accented_words_skip_the_steps_before_the_model(monkeypatch):
    own = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(3)
    letters = [c for c in map(chr, range(0x41, 0x530)) if c.isalpha()]
    marks = ["", "", ".", ",", "***", "?!", "$%&", "'s", "…", "́", "-a"]
    # Words of random letters and marks, made up for this test.
    texts = ["".join(rng.choices(letters if k % 2 else letters[:150], k=rng.randrange(1, 9))) + rng.choice(marks) for k in range(20_000)]
    whole = own.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [t for t, w in zip(texts, whole, strict=True) if own.encode(t) != np.array(w.ids, "<u4").tobytes()] == []
    own.clear()
    encoded = []
    monkeypatch.setattr(own, "_encode", lambda text: encoded.append(text) or b"")
    own.encode("größe Größe, ciónñez*** ÉÈÊ? слово")
    assert set(encoded) <= {",", "***", "?"}
