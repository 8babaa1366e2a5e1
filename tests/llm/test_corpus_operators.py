"""Operators that relate documents to one another, compared with plain
Python.  All rows are made up for these tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_text_operators import TEXTS, table
from tidewater.llm import components as module
from tidewater.llm import language_model, mixing, near_duplicates, repeated_lines, sharding, web_archive
from tidewater.llm.components import components
from tidewater.session import run_dir


def groups(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 4)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == groups({n for e in links for n in e}, links)


def test_few_edges_are_joined_at_once(spark, monkeypatch):
    links, written = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)], []
    stored = module._stored
    monkeypatch.setattr(module, "_stored", lambda df, path: written.append(path) or stored(df, path))
    for limit, tables in ((100, range(3, 4)), (20, range(4, 12)), (0, range(8, 40))):
        written.clear()
        monkeypatch.setattr(module, "LAST_EDGES", limit)
        got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
        assert got == groups({n for e in links for n in e}, links) and len(written) in tables


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)  # several blocks for the large group
    rng = random.Random(5)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    texts = [*TEXTS, "a b c", "A b  C", "a b c"]
    for k in range(40):
        words = list(base)
        for _ in range(k % 5):
            words[rng.randrange(120)] = "changed"
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = groups(range(len(texts)), links)
    docs = table(spark, texts)
    got = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in range(len(texts))}
    kept = near_duplicates.one_of_each(docs)
    assert {r.doc_id for r in kept.collect()} == {i for i in want if want[i] == i} and kept.columns == docs.columns
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_are_read_about_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 10)
    read, compared = [], near_duplicates.compared
    monkeypatch.setattr(near_duplicates, "compared", lambda groups, texts: read.append(groups.count()) or compared(groups, texts))
    base = [f"w{i}" for i in range(300)]
    copies = [" ".join([*base[:i], "x", *base[i + 1:]]) for i in range(250)]
    rows = near_duplicates.near_duplicates(table(spark, copies)).collect()
    assert {r.component_id for r in rows} == {0}
    hubs = read[0] / len(copies)  # a copy can share buckets with several hubs
    assert hubs < 12 and sum(read[1:]) == 0


def test_links_between_blocks_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 2)
    # Each text differs a little from the next and much from the ones after it; a common start makes them share hubs.
    texts = [" ".join([f"s{i}" for i in range(60)] + [f"w{i}" for i in range(4 * k, 4 * k + 40)]) for k in range(30)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    links = [(a, b) for a, b in combinations(range(30), 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert got == groups(range(30), links) and 0 < len(links) < 435


def test_all_windows_are_searched_for_repeats_once(spark, monkeypatch):
    uses, among = [], repeated_lines.maybe_among
    monkeypatch.setattr(repeated_lines, "maybe_among", lambda key, keys: uses.append(keys) or among(key, keys))
    read, writer = [], type(spark.range(1).write)
    monkeypatch.setattr(writer, "parquet", lambda self, path, f=writer.parquet: read.append(self._df.inputFiles()) or f(self, path))
    text = " ".join(f"w{i}" for i in range(80))
    assert repeated_lines.repeats(table(spark, [text, text])).count() == 1 and len(uses) == 1
    assert sum(any("/windows/" in f for f in files) for files in read) == 1


def test_repeated_passages_go_from_later_documents(spark):
    a, b = "l1\nl2\nl3\nl4", "new\n\n l2\nl3\n\nl4\nend"
    rows = repeated_lines.remove_repeated_passages(table(spark, [a, b, None, "", "l1\nl2", a])).orderBy("doc_id").collect()
    assert [(r.text, r.removed_lines) for r in rows] == [(a, 0), ("new\n\n\nend", 3), (None, 0), ("", 0), ("l1\nl2", 0), ("", 4)]


def test_long_passages_go_wherever_they_begin(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(10**6)}"
    passages = [[word() for _ in range(51)] for _ in range(40)] + [["a", "b", f"c{k}"] * 17 for k in range(3)]
    texts = [" ".join(p) for p in passages]
    for p in passages:  # inside a line, and over a line break
        texts += [f"{word()} start {' '.join(p)} end", f"start\n{word()} {' '.join(p[:20])}\n\t{'  '.join(p[20:])} end\nlast"]
    rows = repeated_lines.remove_repeated_passages(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows[:len(passages)]] == texts[:len(passages)]
    for k, row in enumerate(rows[len(passages):]):
        left, passage = row.text.split(), passages[k // 2]
        assert " ".join(passage) not in " ".join(left) and len(left) <= len(texts[row.doc_id].split()) - 26
        assert left[-1] == ("last" if k % 2 else "end") and "start" in left
        assert row.text.count("\n") == texts[row.doc_id].count("\n") - row.removed_lines


def test_nothing_else_is_lost(spark):
    texts = [t for t in TEXTS if t] + ["", " ", "\n", "\n\n", " a", "a ", "\t a \x0b b\r\n \n  c  d \n", "é\n\x85 x\u2028y"]
    rows = table(spark, texts).select("text", repeated_lines._without(F.col("text"), F.array().cast("array<int>")).alias("left")).collect()
    assert [r.text for r in rows] == [r.left for r in rows]


def test_every_long_passage_has_a_run_in_all_its_copies(spark):
    rng = random.Random(9)
    rows = []
    for k in range(60):
        passage = [f"w{rng.randrange(12)}" for _ in range(51)]
        rows += [(k, [*(f"x{rng.random()}" for _ in range(rng.randrange(30))), *passage, *(f"y{rng.random()}" for _ in range(rng.randrange(30)))])
                 for _ in range(3)]
    found = spark.createDataFrame(rows, "k int, w array<string>").select("k", "w", repeated_lines._run_starts(F.col("w")).alias("at")).collect()
    for k in range(60):
        runs = [{tuple(r.w[i:i + 26]) for i in r["at"]} for r in found if r.k == k]
        assert set.intersection(*runs) and all(r["at"] == sorted(r["at"]) for r in found)


def test_own_columns_may_clash(spark):
    docs = table(spark, [*TEXTS, TEXTS[-1]]).withColumns({"epoch": F.lit("mine"), "removed_lines": F.lit("mine"), "a.b": F.lit(1)})
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and {r.epoch for r in mixed.collect()} == {"mine"}
    assert mixing.mix(docs, mixing.document_levels()).select("epoch").distinct().count() <= 2
    lines = repeated_lines.remove_repeated_passages(docs)
    assert sorted(lines.columns) == sorted(docs.columns) and {type(r.removed_lines) for r in lines.collect()} == {int}


def test_new_shard_takes_only_its_own_rows(spark):
    keys = spark.range(4000).union(spark.createDataFrame([(None,), (5,)], "id long"))
    old, new = ([1.0, 2.0, 1.0], [1.0, 2.0, 1.0, 1.0])
    rows = keys.select("id", sharding.rendezvous_shard(F.col("id"), old).alias("a"),
                       sharding.rendezvous_shard(F.col("id"), new).alias("b"))
    numbered = sharding.with_slots(rows, "a", "id").collect()
    assert all(r.b in (r.a, 3) for r in numbered) and len(numbered) == 4002
    slots = [sorted(r.slot for r in numbered if r.a == s) for s in range(3)]
    assert all(s == list(range(len(s))) for s in slots) and 0.45 < len(slots[1]) / 4002 < 0.55
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.col("id"), [1.0, 0.0])


def test_shortage_goes_to_siblings_first():
    supply = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 100}
    assert mixing.share_budget(100, supply, {}) == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    assert mixing.share_budget(180, supply, {}) == {("a", "x"): 10, ("a", "y"): 80, ("b", "z"): 90}
    assert mixing.share_budget(500, supply, {}) == supply


def test_mix_meets_its_budgets(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), 10).alias("text"),
                                    F.when(F.col("id") % 3 > 0, "big").alias("source"))
    rows = mixing.mix(docs, {"source": F.col("source")}, {("big",): 1.0, ("(none)",): 3.0}, total_tokens=50_000).collect()
    taken = {s: [(r.epoch, r.doc_id) for r in rows if r.source == s] for s in ("big", None)}
    assert abs(len(taken["big"]) - 1250) <= 1 and abs(len(taken[None]) - 3750) <= 1
    assert len(set(taken[None])) == len(taken[None]) and {d for e, d in taken[None] if e == 0} == set(range(0, 6000, 3))
    assert mixing.mix(docs.limit(0), {"source": F.col("source")}).count() == 0
    assert mixing.mix(table(spark, TEXTS), mixing.document_levels()).count() > 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(2)
    for count in range(9):
        runs = [sorted((rng.randrange(20), i) for i in range(rng.randrange(6))) for _ in range(count)]
        assert list(web_archive.merge_runs([iter(r) for r in runs], 2)) == sorted(sum(runs, []))


def test_archives_round_trip(spark):
    pages = [(4, "http://b.example.org/x?y=1", "<p>é</p>"), (2, "http://a.example.org/é\r\n", "<p>é</p>"), (9, None, None),
             (10, "http://[broken", ""), (11, "http://a.example.org/é\r\n", "z" * 200_000), (None, None, "q")]
    captured = F.lit("2026-01-01 00:00:00").cast("timestamp")
    archives = web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                          run_dir(spark, "test-archives"), captured)
    rows = web_archive.capture_index(archives).collect()
    assert [r.url_key for r in rows] == sorted(r.url_key for r in rows) and len(rows) == 6
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in rows}
    assert got == {2: ("response", None, 9), 4: ("revisit", 2, 9), 9: ("response", None, 0), 10: ("revisit", 9, 0),
                   11: ("response", None, 200_000), None: ("response", None, 1)}


def test_lattice_sums_over_all_cuts():
    lattice = language_model.Lattice(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    logs, words, counts = lattice.first, ["▁then漢", "▁", "▁a\x00😀", "▁there", "漢"], np.array([1, 5, 2, 3, 0])
    totals, expected = [], np.zeros(len(logs))
    for word, count in zip(words, counts, strict=True):
        paths = []
        for cuts in range(2 ** (len(word) - 1)):
            ends = [i + 1 for i in range(len(word) - 1) if cuts >> i & 1] + [len(word)]
            parts = [word[a:b] for a, b in zip([0, *ends], ends)]
            if all(p in lattice.pieces or len(p) == 1 for p in parts):
                used = [i for p in parts for i in ([lattice.pieces[p]] if p in lattice.pieces else lattice.spelling(ord(p)))]
                paths.append((math.exp(logs[used].sum()), used))
        totals.append(sum(p for p, _ in paths))
        for p, used in paths:
            np.add.at(expected, used, count * p / totals[-1])
    uses = np.zeros(len(logs))
    assert np.allclose(lattice.log_probabilities(words, logs, uses, counts), np.log(totals))
    assert np.allclose(uses, expected) and math.isclose(np.exp(logs).sum(), 1)
    assert len(lattice.log_probabilities([], logs)) == 0


@pytest.mark.parametrize("size", [41, 80, 100])
def test_long_words_are_scored_in_stretches(monkeypatch, size):
    lattice = language_model.Lattice(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    word, counts = ("internationalisation漢of the words" * 4)[:size], np.array([3])
    whole, parts = np.zeros(len(lattice.first)), np.zeros(len(lattice.first))
    total = lattice.log_probabilities([word], lattice.first, whole, counts)
    monkeypatch.setattr(language_model, "BLOCK_CHARACTERS", 40)
    assert np.allclose(lattice.log_probabilities([word, "a"], lattice.first, parts, np.array([3, 0]))[:1], total)
    assert np.allclose(parts, whole) and np.allclose(lattice.log_probabilities([word], lattice.first), total)


def test_word_counts_score_against_plain_python(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SLICE_BYTES", 20)
    texts = [*TEXTS, *["The cat sat on the mat", "a\x0bdog\x00 sat  there", "É é"] * 7]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = [i % 5 == 1 for i in range(len(texts))]
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for ws, out in zip(tokens, held_out, strict=True) if not out for w in ws)
    total = sum(counts.values())
    for row in language_model.score_documents(table(spark, texts), F.col("doc_id") % 5 == 1, path).collect():
        words = tokens[row.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held_out[row.doc_id], len(words), sum(w in counts for w in words), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)


def test_scores_follow_the_training_text(spark):
    docs = table(spark, [*TEXTS, *["the cat sat on the mat"] * 40])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = {r.doc_id: r for r in language_model.score_documents(docs, F.col("doc_id") % 5 == 1, path).collect()}
    assert len(rows) == len(TEXTS) + 40 and rows[0].n_tokens == rows[1].n_tokens == 1
    assert rows[16].held_out and rows[16].score > -20 > rows[8].score
    assert language_model.score_documents(docs.limit(0), F.lit(False), path).count() == 0
