"""Licence statements against a comparison of every block with every
statement.  All texts are made up for these tests."""

from __future__ import annotations

import random
import re

from tidewater.llm import licenses

SCHEMA = "doc_id long, text string, row string, label string, word string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower().decode())


def expected(text):
    w = words(text)
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(w))
              if w[i:i + len(phrase.split())] == phrase.split()]
    labels, score = {label for _, label in places}, 0.0
    blocks = [set(w[i:i + 64]) for i in range(0, max(len(w) - 32, 1), 32)]
    for label, statement in licenses.STATEMENTS:
        known = set(words(statement))
        share = max(len(known & block) for block in blocks) / len(known)
        if 10 * share >= 9:
            labels, score = labels | {label}, max(score, share)
    starts = [i for i, _ in places]
    return (len(w), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})), ",".join(sorted(labels)), score)


def made_up():
    rng = random.Random(4)
    filler = "the of and to license under version software é mit by".split() + [f"w{i}" for i in range(40)]
    for _, statement in licenses.STATEMENTS:
        known = statement.split()
        for missing in (0, 1, 2, 3):
            kept = [w for i, w in enumerate(known) if i not in rng.sample(range(len(known)), min(missing, len(known)))]
            around = [" ".join(rng.choices(filler, k=rng.randrange(90))) for _ in "ab"]
            yield f"{around[0]}\n{' '.join(kept)}.\n{around[1]}"
    yield from (None, "", " .", "cc by cc by", "CC-BY", "Apache License apache LICENSE", "gnu general public", "x" * 50_000,
                "Released under the MIT License. " * 3000, "MIT License", "MIT License")


def test_equals_a_comparison_of_all_blocks(spark, tmp_path):
    texts = list(made_up())
    spark.createDataFrame([(i, t, "a", "b", "c") for i, t in enumerate(texts)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r[0]: tuple(r[1:]) for r in licenses.license_report(spark, str(tmp_path)).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_empty_table_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "MIT License"), (7, "Released under the MIT License"), (7, "nothing"), (7, "nothing")],
                                 "doc_id long, text string")
    assert licenses.scan(docs.limit(0)).count() == 0
    assert sorted((r.doc_id or 0, r.n_words, r.found) for r in licenses.scan(docs).collect()) == [
        (0, 2, []), (7, 1, []), (7, 1, []), (7, 5, ["mit"])]
