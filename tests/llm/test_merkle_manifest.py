"""The manifest against one grown level by level in plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from leasefunnel.llm import merkle_manifest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, lower: bool = False) -> str:
    text = row.text
    if lower and text is not None:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grown(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    witness, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for i, at in enumerate(place):
            run = runs[at // 16]
            witness[i].append(("".join(run[: at % 16]), "".join(run[at % 16 + 1 :])))
        nodes, place = [digest("".join(run)) for run in runs], [at // 16 for at in place]
    return nodes[0], witness


def test_report_equals_a_plain_tree(spark, documents):
    folder, rows = documents
    sources = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r.source == s), key=lambda r: (r.doc_id, leaf(r))) for s in sources}
    subtrees = {s: grown([leaf(r) for r in own]) for s, own in trees.items()}
    root, tops = grown([subtrees[s][0] for s in sources])
    want = []
    for s, top in zip(sources, tops):
        for r, own in zip(trees[s], subtrees[s][1]):
            node = leaf(r, lower=zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
            for before, after in own + top:
                node = digest(before + node + after)
            proof = digest("".join(a + b for a, b in own + top))
            want.append((r.doc_id, leaf(r), subtrees[s][0], root, proof, node, node == root))
    got = [tuple(r) for r in merkle_manifest.manifest_report(spark, folder).collect()]
    # Rows equal in every value may swap places, and with them their proofs.
    assert sorted(got) == sorted(want)
    assert {r[-1] for r in got} == {True, False}


@pytest.mark.parametrize("n", [1, 16, 17, 256, 257, 4097])
def test_every_witness_leads_to_the_root(spark, n):
    rows = spark.range(n).select("id", F.lit("s").alias("source"))
    made = merkle_manifest.manifest(rows, "source", "id", F.sha2(F.col("id").cast("string"), 256), id=F.col("id")).collect()
    root, witnesses = grown([digest(str(i)) for i in range(n)])
    assert {r.root for r in made} == {root} and len(made) == n
    assert all([tuple(w) for w in r.witness] == witnesses[r.id] for r in made)


def test_empty_table(spark):
    rows = spark.range(0).select("id", F.lit("s").alias("source"))
    assert merkle_manifest.manifest(rows, "source", "id", F.lit("x"), id=F.col("id")).count() == 0
