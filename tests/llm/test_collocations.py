"""Phrases and their scores against plain counting."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from leasefunnel.llm import collocations


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def plain(rows, most_words: int, least: int) -> dict[str, list[tuple]]:
    counts: dict[str, Counter] = {}
    for r in rows:
        own = counts.setdefault(r.lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(r.text or "")):
            words = re.findall(r"[^\x20\t]+", piece)
            own[()] += len(words)
            own.update(tuple(words[i : i + m]) for m in range(1, most_words + 1) for i in range(len(words) - m + 1))
    found = {}
    for lang, f in counts.items():
        frequent = [g for g, a in f.items() if len(g) > 1 and a >= least]
        covered = set()
        for longer in frequent:
            parts = {longer[i : i + m] for m in range(2, len(longer)) for i in range(len(longer) - m + 1)}
            covered |= {g for g in parts if 100 * f[longer] >= 50 * f[g]}
        rows_out = []
        for g in set(frequent) - covered:
            a = f[g]
            score, k = min((1_000_000 * a * a // (f[g[:k]] * f[g[k:]]), k) for k in range(1, len(g)))
            rows_out.append((" ".join(g), a, f[g[:k]], f[g[k:]], f[()], score))
        found[lang] = sorted(rows_out, key=lambda r: (-r[5], -r[1], r[0].encode()))
    return found


def test_report_equals_plain_counts(spark, documents):
    folder, rows = documents
    want = [(lang, i + 1, *r) for lang, own in plain(rows, 3, 10).items() for i, r in enumerate(own[:2000])]
    got = [tuple(r) for r in collocations.collocation_report(spark, folder).collect()]
    assert want and sorted(got) == sorted(want)


def test_longer_phrases(spark, documents):
    folder, rows = documents
    found = collocations.collocations(spark.read.parquet(f"{folder}/documents.parquet"), most_words=4, least_count=4)
    want = [(lang, *r) for lang, own in plain(rows, 4, 4).items() for r in own]
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 987_654_321_012, 999_999_999_989, 998_877_665_544_332
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert row.select(collocations._score(row.a, row.l, row.r)).first()[0] == 1_000_000 * a * a // (left * right)


@pytest.mark.parametrize("texts", [[], [None], [" . "]])
def test_nothing_to_count(spark, texts):
    rows = spark.createDataFrame([(t, None) for t in texts], "text string, lang string")
    assert collocations.collocations(rows).count() == 0
