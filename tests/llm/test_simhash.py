"""Fingerprints and their groups against all pairs, and the promise of the covering masks."""

from __future__ import annotations

import itertools
import random
import re

import xxhash
from pyspark.sql import functions as F

from leasefunnel.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    width = min(3, len(words))
    hashes = [xxhash.xxh64(" ".join(words[i : i + width]).encode(), seed=42).intdigest() for i in range(len(words) - width + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(first_ids: dict[int, int], radius: int = 3) -> dict[int, int]:
    """The smallest id that each fingerprint reaches, by comparing all pairs."""
    group = {f: f for f in first_ids}

    def top(f):
        while group[f] != f:
            f = group[f]
        return f

    for a, b in itertools.combinations(first_ids, 2):
        if (a ^ b).bit_count() <= radius:
            group[top(a)] = top(b)
    least: dict[int, int] = {}
    for f, i in first_ids.items():
        least[top(f)] = min(i, least.get(top(f), i))
    return {f: least[top(f)] for f in first_ids}


def test_report_equals_all_pairs(spark, documents):
    folder, rows = documents
    prints = [(r.doc_id, plain_fingerprint(r.text)) for r in rows]
    first: dict[int, int] = {}
    for i, f in prints:
        first[f] = min(i, first.get(f, i))
    groups = plain_groups(first)
    got = sorted(tuple(r) for r in simhash.close_document_report(spark, folder).collect())
    assert got == sorted((i, f"{f:016x}", groups[f]) for i, f in prints)


def test_masks_cover_every_choice_of_bits():
    first = simhash.covering_masks()
    for kept in (0, first[0], simhash.covering_masks(first[0])[6]):
        masks = simhash.covering_masks(kept)
        free = [bit for bit in range(64) if not kept >> bit & 1]
        assert all(any(not mask & (1 << a | 1 << b | 1 << c) for mask in masks) for a, b, c in itertools.combinations(free, 3))
        assert all(mask & kept == kept for mask in masks)
        assert max(64 - mask.bit_count() for mask in masks) <= len(free) / 2 + 1


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    # Made-up fingerprints: many around a few centres, so that buckets overflow and are dealt out by finer masks.
    monkeypatch.setattr(simhash, "CROWD", 64)
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(3)]
    prints = {rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(20), rng.randint(0, 6))) for _ in range(900)}
    groups = plain_groups({f: f for f in prints})
    signed = [(simhash._signed(f),) for f in prints]
    links = simhash.close_links(spark.createDataFrame(signed, "fingerprint long"))
    found = {f: {f} for f in prints}
    for a, b in links.collect():
        a, b = a % 2**64, b % 2**64
        assert (a ^ b).bit_count() <= 3
        if found[a] is not found[b]:
            found[a] |= found[b]
            for member in found[b]:
                found[member] = found[a]
    assert all(min(found[f]) == groups[f] for f in prints)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, fingerprint string")
    assert simhash.close_documents(docs).count() == 0
    assert simhash.close_documents(docs.union(spark.createDataFrame([(None, None, "x")], docs.schema))).where(F.col("component_id").isNull()).count() == 1
