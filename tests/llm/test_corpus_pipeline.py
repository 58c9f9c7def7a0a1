"""The whole chain on the odd tables: each filtering stage removes what it should and keeps the rest."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from tests.llm.test_near_duplicates import plain_groups
from tests.llm.test_plain_versions import ASCII_LOWER, BARE_WORD, plain_counts, plain_hits


def test_every_stage_on_odd_tables(spark, odd, tmp_path):
    docs, kept = spark.read.parquet(f"{odd}/documents.parquet"), []
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == columns or number == len(corpus_pipeline.STAGES) - 1
        kept.append([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    good, single, clean, mixed, sharded = kept
    for _, text in good:
        n_words, _, _, _, n_repeated = plain_counts(text)
        assert n_words >= 50 and 100 * n_repeated <= 50 * n_words
    # One document of each group of near-duplicates stays.
    group = {doc: first for doc, _, first in plain_groups(good, 5)}
    assert sorted(group[doc] for doc, _ in single) == sorted(set(group.values()))
    windows = defaultdict(set)
    for item, text in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect():
        words = BARE_WORD.findall((text or "").translate(ASCII_LOWER))
        for start in range(max(len(words) - 12, min(len(words), 1))):
            windows[tuple(words[start : start + 13])].add(item)
    hits = {doc: plain_hits(text, windows) for doc, text in single}
    assert sorted(doc for doc, _ in clean) == sorted(doc for doc, (n, hit, _) in hits.items() if not (hit and 20 * hit >= n))
    assert {doc for doc, _ in mixed} <= {doc for doc, _ in clean} and sorted(mixed) == sorted(sharded)
    slots = defaultdict(list)
    for shard, slot in docs.select("shard", "slot").collect():
        slots[shard].append(slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
