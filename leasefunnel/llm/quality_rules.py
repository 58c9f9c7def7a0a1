"""Learn a decision list that tells low-quality documents from the labelled ones.

Sequential covering learns one rule at a time.  A rule is a conjunction of
thresholds on text statistics.  It grows by the threshold that gains most
information about low quality, is pruned on held-out labels, and the documents
it covers are taken out before the next rule is learned.  The finished list is
one ordered Spark expression.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasefunnel.llm.ordering import document_key
from leasefunnel.session import settle, settle_compactly

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = {
    "n_words": "double(n_words)",
    "word_length": "coalesce(try_divide(word_chars, n_words), 0D)",
    "symbols": "coalesce(try_divide(n_symbols, n_words), 0D)",
    "repeated": "coalesce(try_divide(n_repeat_words, n_words), 0D)",
    "duplicate_lines": "double(n_dup_lines)",
    "capitals": "coalesce(try_divide(n_capitals, word_chars), 0D)",
}
BINS = 8
MOST_RULES, MOST_CONDITIONS, LEAST_PRECISION = 12, 4, 0.8

Cell = tuple[tuple[int, ...], int, int]  # bin of each feature, low-quality documents, other documents
Rule = list[tuple[int, str, int]]  # (feature, "<=" or ">", bin)


def text_counts(rows: DataFrame) -> DataFrame:
    """Add the counts of ``row.text``: words, their characters, symbols, repeated lines and repeated words.

    ``n_repeat_words`` counts words inside 3-word windows that occur at least twice.  Each window is a number
    with its hash in the high bits and its position in the low ones, so that sorting the numbers puts equal
    windows side by side.  No other row is needed, and the work is that of sorting one text's words.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_replace(line, WORD_BREAK, "") != "")
    return (
        rows.withColumns({"words": words, "lines": lines})
        .withColumn("bits", F.length(F.bin(F.size("words"))))
        .withColumn(
            "windows",
            F.expr(
                """sort_array(transform(
                    if(size(words) >= 3, sequence(0, size(words) - 3), cast(array() AS array<int>)),
                    i -> shiftleft(xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)), bits) | i))"""
            ),
        )
        .withColumn(
            "repeats",
            F.expr(
                """sort_array(transform(
                    filter(windows, (w, i) -> shiftright(w, bits) = shiftright(get(windows, i - 1), bits)
                                           OR shiftright(w, bits) = shiftright(get(windows, i + 1), bits)),
                    w -> w & (shiftleft(1L, bits) - 1)))"""
            ),
        )
        .withColumns(
            {
                "n_words": F.size("words").cast("long"),
                "word_chars": F.expr("aggregate(words, 0L, (n, w) -> n + length(w))"),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
                "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                "n_repeat_words": F.expr(
                    "aggregate(transform(repeats, (p, i) -> least(3L, coalesce(get(repeats, i + 1) - p, 3L))), 0L, (n, k) -> n + k)"
                ),
                "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
            }
        )
        .drop("words", "lines", "bits", "windows", "repeats")
    )


def base_failed() -> Column:
    """Too short, or mostly repeated phrases."""
    return (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)


def _covered(rule: Rule, bins: tuple[int, ...]) -> bool:
    return all((bins[f] <= b) if side == "<=" else (bins[f] > b) for f, side, b in rule)


def _tally(rule: Rule, cells: list[Cell]) -> tuple[int, int]:
    hit = [c for c in cells if _covered(rule, c[0])]
    return sum(c[1] for c in hit), sum(c[2] for c in hit)


def _grown(cells: list[Cell]) -> Rule:
    rule: Rule = []
    for _ in range(MOST_CONDITIONS):
        cells = [c for c in cells if _covered(rule, c[0])]
        low, other = _tally([], cells)
        if not low or not other:
            break
        best, best_gain = None, 0.0
        for f in range(len(FEATURES)):
            for b in sorted({c[0][f] for c in cells}):
                for side in ("<=", ">"):
                    p, n = _tally([(f, side, b)], cells)
                    gain = p * (math.log2(p / (p + n)) - math.log2(low / (low + other))) if p else 0.0
                    if gain > best_gain + 1e-9:
                        best, best_gain = (f, side, b), gain
        if best is None:
            break
        rule.append(best)
    return rule


def _pruned(rule: Rule, held_out: list[Cell]) -> Rule:
    def worth(r: Rule) -> float:
        p, n = _tally(r, held_out)
        return (p - n) / (p + n) if p + n else -1.0

    return max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=[])


def sequential_covering(grow: list[Cell], prune: list[Cell]) -> list[Rule]:
    """Rules for low quality, in the order to try them, from counts of labelled documents by bin."""
    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        rule = _pruned(_grown(grow), prune)
        low, other = _tally(rule, grow + prune) if rule else (0, 0)
        if low < 3 or low < LEAST_PRECISION * (low + other):
            break
        rules.append(rule)
        grow = [c for c in grow if not _covered(rule, c[0])]
        prune = [c for c in prune if not _covered(rule, c[0])]
    return rules


def learn_rules(counted: DataFrame, labels: DataFrame) -> Column:
    """Learn from the rows of ``counted`` that ``labels`` (``doc_id``, ``quality``) covers; TRUE means low quality.

    All labelled rows count.  They are reduced to counts per combination of bins, at most ``BINS`` to the power of
    the number of features, before the rules are learned.  Every fourth document, by hash, is held out for pruning.
    Documents labelled both ways count as both; without any labels no document is rejected.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality").distinct()
    features = [F.expr(e).alias(name) for name, e in FEATURES.items()]
    labelled = counted.where(~base_failed()).select("doc_id", *features).join(known, "doc_id")
    labelled = settle_compactly(labelled)
    shares = [i / BINS for i in range(1, BINS)]
    # The tails tell junk apart, so the bins there are finer than in the middle.
    edges = labelled.approxQuantile(list(FEATURES), sorted({0.02, 0.05, 0.95, 0.98, *shares[1:-1]}), 0.002)
    edges = [sorted(set(e)) for e in edges]
    bins = [
        reduce(lambda a, b: a + b, [(F.col(name) > edge).cast("int") for edge in cuts], F.lit(0)).alias(f"bin_{name}")
        for name, cuts in zip(FEATURES, edges)
    ]
    held_out = (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("held_out")
    cells = labelled.select(*bins, held_out, "quality").groupBy(*[f"bin_{n}" for n in FEATURES], "held_out").agg(
        F.count_if(F.col("quality") == 0).alias("low"), F.count_if(F.col("quality") != 0).alias("other")
    )
    split: dict[bool, list[Cell]] = {True: [], False: []}
    for r in sorted(cells.collect()):
        split[r.held_out].append((tuple(r[: len(FEATURES)]), r.low, r.other))
    names = list(FEATURES)
    verdict = F.lit(False)
    for rule in reversed(sequential_covering(split[False], split[True])):
        conditions = []
        for f, side, b in rule:
            if b < len(edges[f]):  # the last bin has no upper edge, so "<=" holds for every document there
                value, edge = F.expr(FEATURES[names[f]]), F.lit(edges[f][b])
                conditions.append(value <= edge if side == "<=" else value > edge)
        verdict = F.when(reduce(lambda a, b: a & b, conditions, F.lit(True)), True).otherwise(verdict)
    return verdict


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id``, ``text`` and any others) by rules learned from ``labels``.

    Returns one row per row of ``docs``: ``doc_id``, ``doc_key`` (hash of id and text), the counts of
    ``text_counts``, ``base_failed`` and ``kept``: the base rules and the learned list both let the row pass.
    A row without text has no words and fails.  The counts are written once, since learning and judging read them.
    """
    rows = text_counts(docs.select(F.struct("doc_id", "text").alias("row")))
    key = document_key(F.col("row.doc_id"), F.col("row.text"))
    counted = settle(rows.select("row.doc_id", key.alias("doc_key"), *COUNTS, "n_capitals"))
    low_quality = learn_rules(counted, labels)
    return counted.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~low_quality)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with their own columns."""
    kept = judge_quality(docs, labels).where("kept").select("doc_key").distinct()
    rows = docs.select(F.struct("*").alias("row"), document_key(F.col("doc_id"), F.col("text")).alias("doc_key"))
    return rows.join(kept, "doc_key", "left_semi").select("row.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every row of the table ``documents``, with rules learned from ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    judged = judge_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "n_capitals")
