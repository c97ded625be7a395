"""Quality rules that vote, weighed by how accurate they prove to be.

Each rule looks at one measure of a text and votes for good or bad, or abstains
between its two thresholds. Several rules look for each kind of fault, and none
rejects by itself: expectation-maximisation estimates from the agreement among
votes how often each rule is right about good texts and about texts with each
kind of fault, and a text's quality probability follows from its votes and those
accuracies. A lone vote against a text whose other rules speak for it is thus
weighed by how often such votes prove wrong. The measures are built-in SQL
functions; the estimation runs on vote patterns, of which there are at most 3 to
the power of the number of rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasksmith.llm.shared import SEPARATORS, bind, read, staged

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = "[#*$%&|<>]"

# Kind of fault that the rule looks for, the most that its measure is in a good text, and the least in a bad one.
RULES = {
    "symbols_per_word": ("symbols", 0.05, 0.3),
    "mark_share": ("symbols", 0.06, 0.12),
    "repeat_share": ("repetition", 0.05, 0.2),
    "word_reuse": ("repetition", 0.25, 0.4),
    "dup_line_share": ("repetition", 0.1, 0.3),
    "upper_share": ("capitals", 0.15, 0.4),
}
ROUNDS = 50


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of words, characters, symbols, repeated lines and repeated passages of whole texts.

    A null text counts as empty. ``n_repeat_words`` counts the words that lie in
    a window of five words found twice or more in the text. A column of ``docs``
    that is named like a measure is replaced by it.
    """
    text = F.coalesce(F.col("row")["text"], F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": bind(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
        "n_lines": F.size(F.split(text, "\n")),
        "n_repeat_words": F.when(F.size("words") <= WINDOW, 0).otherwise(bind(F.transform("words", lambda w: F.xxhash64(w)), _repeated_words)),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_upper": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_marks": F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s]")),
    }
    return (docs.select(F.struct("*").alias("row"))
            .withColumn("words", F.filter(F.split(text, SEPARATORS), lambda w: w != ""))
            .select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in measures),
                    *(measure.cast("long").alias(name) for name, measure in measures.items())))


def _repeated_words(hashes: Column) -> Column:
    """Words covered by repeated windows, from the array of a text's word hashes."""
    windows = F.transform(F.slice(hashes, 1, F.size(hashes) - WINDOW + 1),
                          lambda first, i: F.xxhash64(first, *(F.get(hashes, i + k) for k in range(1, WINDOW))))
    return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered(w)))


def _covered(windows: Column) -> Column:
    """Words in windows whose hash occurs twice or more.

    Sorted by hash and position, repeated windows are neighbours. Back in order
    of position, each adds the words that the one before does not cover.
    """
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    repeated = bind(ordered, lambda s: F.filter(s, lambda x, i: (
        ((i > 0) & (F.get(s, i - 1)["hash"] == x["hash"])) | F.coalesce(F.get(s, i + 1)["hash"] == x["hash"], F.lit(False)))))
    starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
    return bind(starts, lambda s: F.aggregate(
        F.transform(s, lambda at, i: F.when(i == 0, WINDOW).otherwise(F.least(F.lit(WINDOW), at - F.get(s, i - 1)))),
        F.lit(0), lambda total, more: total + more))


def votes(measures: DataFrame) -> dict[str, Column]:
    """A vote per rule: 1 for good, -1 for bad, 0 to abstain, as texts without words always do."""
    per_word = lambda c: F.try_divide(F.col(c), F.col("n_words"))
    values = {
        "symbols_per_word": per_word("n_symbols"),
        "mark_share": F.try_divide(F.col("n_marks"), F.col("word_chars")),
        "repeat_share": per_word("n_repeat_words"),
        # Long texts use their words again: distinct words grow about as the root of all.
        "word_reuse": F.try_divide(F.sqrt("n_words"), F.col("n_distinct_words")),
        "dup_line_share": F.try_divide(F.col("n_dup_lines"), F.col("n_lines")),
        "upper_share": F.try_divide(F.col("n_upper"), F.col("word_chars")),
    }
    return {name: F.when(values[name] <= good, 1).when(values[name] >= bad, -1).otherwise(0)
            for name, (_, good, bad) in RULES.items()}


def estimate(patterns: list[tuple[tuple[int, ...], int]], kinds: list[str]) -> list[tuple[float, list[dict[int, float]]]]:
    """For each kind of fault: log odds that a text has it rather than being good, and what each rule's vote adds to them.

    ``patterns`` are vote patterns with how often they occur, and ``kinds`` the
    kind of fault that each rule looks for. Starts from texts with two votes or
    more against them having the fault whose rules agree most, and all others
    being good. From then on only agreement counts. Rules that abstain say
    nothing.
    """
    faults = list(dict.fromkeys(kinds))
    chances = []
    for pattern, _ in patterns:
        against = [sum(v < 0 for v, k in zip(pattern, kinds) if k == fault) / kinds.count(fault) for fault in faults]
        likely = 1 + against.index(max(against)) if pattern.count(-1) > 1 else 0
        chances.append([float(k == likely) for k in range(len(faults) + 1)])
    odds = []
    for _ in range(ROUNDS):
        sizes = [1 + sum(c[k] * n for c, (_, n) in zip(chances, patterns)) for k in range(len(faults) + 1)]
        # Per class and rule, the share of each vote among those cast.
        shares = []
        for k in range(len(sizes)):
            shares.append([])
            for j in range(len(kinds)):
                cast = {v: 0.1 + sum(c[k] * n for c, (pattern, n) in zip(chances, patterns) if pattern[j] == v) for v in (-1, 1)}
                shares[-1].append({v: n / sum(cast.values()) for v, n in cast.items()})
        odds = [(math.log(size / sizes[0]), [{0: 0.0, **{v: math.log(bad[v] / good[v]) for v in bad}} for good, bad in zip(shares[0], fault)])
                for size, fault in zip(sizes[1:], shares[1:])]
        chances = [class_chances(pattern, odds) for pattern, _ in patterns]
    return odds


def class_chances(pattern: tuple[int, ...], odds: list[tuple[float, list[dict[int, float]]]]) -> list[float]:
    """Probabilities that a text with these votes is good, and that it has each kind of fault."""
    parts = [1.0, *(math.exp(prior + sum(w[v] for v, w in zip(pattern, weights))) for prior, weights in odds)]
    return [part / sum(parts) for part in parts]


def judged(docs: DataFrame) -> DataFrame:
    """The measures of ``docs``, a vote per rule (``vote_...``) and ``quality_probability``.

    ``docs`` needs ``text``; its other columns are kept and written once to the
    shared folder with the measures. Those named like a result are replaced by
    it. An empty table gives an empty result.
    """
    measures = measured(docs).drop("text")
    cast = staged(measures.withColumns({f"vote_{name}": vote for name, vote in votes(measures).items()}), "rule-votes")
    names = [f"vote_{name}" for name in RULES]
    # At most 3 ** len(RULES) rows.
    patterns = [(tuple(r[n] for n in names), r["count"]) for r in cast.groupBy(*names).count().orderBy(*names).collect()]
    odds = estimate(patterns, [kind for kind, _, _ in RULES.values()])
    added = lambda name, weight: F.when(F.col(name) > 0, weight[1]).when(F.col(name) < 0, weight[-1]).otherwise(0.0)
    faults = [F.exp(sum(map(added, names, weights), F.lit(prior))) for prior, weights in odds]
    return cast.withColumn("quality_probability", 1 / sum(faults, F.lit(1.0)))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its counts, whether it fails the basic limits, and whether it is kept.

    Kept are texts within the limits whose quality probability is at least a half.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return judged(read(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("quality_probability") >= 0.5)).alias("kept"), "quality_probability")
