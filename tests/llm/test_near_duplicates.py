"""Groups of near-duplicates against all pairs of whole texts."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from leasefunnel.llm import near_duplicates


def shingles(text: str | None, words_each: int) -> frozenset:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    width = min(words_each, len(words))
    return frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1)) if words else frozenset()


def plain_groups(rows: list[tuple[int, str | None]], words_each: int) -> list[tuple[int, int, int]]:
    sets = [shingles(text, words_each) for _, text in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        a, b = sets[i], sets[j]
        if a and b and 10 * min(len(a), len(b)) >= 8 * max(len(a), len(b)):
            shared = len(a & b)
            if 100 * shared >= 80 * (len(a) + len(b) - shared):
                group[top(i)] = top(j)
    least: dict[int, int] = {}
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)] = min(doc_id, least.get(top(i), doc_id))
    return sorted((doc_id, len(sets[i]), least[top(i)]) for i, (doc_id, _) in enumerate(rows))


def test_report_equals_all_pairs(spark, documents):
    folder, rows = documents
    got = near_duplicates.near_duplicate_report(spark, folder).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == plain_groups([(r.doc_id, r.text) for r in rows], 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


@pytest.mark.parametrize("changes", [1, 3])
def test_pairs_just_above_the_threshold(spark, changes):
    # Made-up texts: pairs at 80 to 85% similarity among texts that share passages, and many near copies of one text.
    rng = random.Random(changes)
    words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(3000)]
    passages = [rng.choices(words, k=30) for _ in range(6)]
    texts = []
    for _ in range(100):
        own = rng.choices(words, k=100)
        text = own[:50] + rng.choice(passages) + own[50:]
        near = list(text)
        for at in (5, 25, 90) if rng.random() < 0.5 else (3, 40):
            near[at] = rng.choice(words)
        texts += [text, near]
    copied = rng.choices(words, k=40)
    for _ in range(300):
        near = list(copied)
        for at in rng.sample(range(40), changes):
            near[at] = rng.choice(words)
        texts.append(near)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    got = near_duplicates.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == plain_groups(rows, 5)
