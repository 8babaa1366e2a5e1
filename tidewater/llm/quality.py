"""Quality rules as a short-circuit cascade.

A rule rejects a document.  The cascade measures, on a small sample, how
long each rule takes and how many documents it rejects, and asks first the
rule that rejects most per second; a rejected document skips the rules
that are left.  The order changes the cost, never the verdict: a document
is kept exactly if no rule rejects it.

NULL and empty texts have no words and are rejected.  Repeated rows are
judged alike, and other columns pass through.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import SPACE, covered, documents, let, windows, words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
SAMPLE_ROWS = 500

Metrics = Mapping[str, Column]
Rules = Mapping[str, Callable[[Metrics], Column]]

#: Each rule says, from a document's metrics, whether to reject it.
RULES: Rules = {
    "too_short": lambda m: m["n_words"] < 10,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["word_chars"],
    "repeated_lines": lambda m: 3 * m["n_dup_lines"] > m["n_lines"],
    "run_together": lambda m: m["word_chars"] > 40 * m["n_words"],
}
#: The rules that every configuration has.
BASE_RULES = ("too_short", "repeated_passages")


def _repeat_words(w: Column) -> Column:
    """Words inside five-word windows that the text has more than once."""

    def positions(hashes: Column) -> Column:
        """Starts of the windows whose hash occurs again: neighbours once sorted."""
        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(order, lambda s: F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                                              | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))))
        return F.sort_array(F.transform(again, lambda x: x["i"]))

    return let(windows(w, REPEAT_WINDOW), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
        let(positions(h), lambda p: covered(p, REPEAT_WINDOW))))


def metrics(text: Column) -> dict[str, Column]:
    """Counts that the rules compare, each an expression over the text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    values = {
        "n_words": F.size(words(text)),
        "word_chars": F.char_length(F.regexp_replace(text, SPACE, "")),
        "n_symbols": F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, "")),
        "n_lines": F.size(lines),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": let(words(text), _repeat_words),
    }
    return {name: value.cast("bigint") for name, value in values.items()}


def rule_order(docs: DataFrame, rules: Rules = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules by rejected documents per second, best first, as measured
    on ``sample_rows`` documents.  The sample decides the order only."""
    sample = docs.select("text").limit(sample_rows).cache()
    counts = metrics(F.col("text"))

    def measured(reject: Column) -> tuple[float, float]:
        began = time.perf_counter()
        share = sample.agg(F.avg(reject.cast("double"))).first()[0] or 0.0
        return share, time.perf_counter() - began

    measured(F.lit(False))  # fills the cache
    idle = measured(F.lit(False))[1]
    gain = {}
    for name, rule in rules.items():
        share, seconds = measured(rule(counts))
        gain[name] = share / max(seconds - idle, 1e-3)
    sample.unpersist()
    return sorted(rules, key=lambda name: -gain[name])


def rejected_by(order: list[str], counts: Metrics, rules: Rules = RULES) -> Column:
    """The first rule in ``order`` that rejects the document, else NULL.
    CASE stops at the first match, so later rules cost nothing then."""
    first, *rest = order
    cascade = F.when(rules[first](counts), F.lit(first))
    for name in rest:
        cascade = cascade.when(rules[name](counts), F.lit(name))
    return cascade


def keep_good(docs: DataFrame, rules: Rules = RULES) -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    return docs.where(rejected_by(rule_order(docs, rules), metrics(F.col("text")), rules).isNull())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts and whether the cascade keeps it."""
    docs = documents(spark, data_dir)
    order = rule_order(docs)
    counted = docs.select("doc_id", F.inline(F.array(F.struct(*[c.alias(n) for n, c in metrics(F.col("text")).items()]))))
    counts = {n: F.col(n) for n in counted.columns}
    base = RULES[BASE_RULES[0]](counts) | RULES[BASE_RULES[1]](counts)
    reason = rejected_by(order, counts)
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          base.alias("base_failed"), reason.isNull().alias("kept"), reason.alias("rejected_by"))
