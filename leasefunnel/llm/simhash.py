"""Group documents whose SimHash fingerprints are close.

A fingerprint has 64 bits, each the majority vote of the hashes of all shingles.
Covering masks find the close pairs: each bit gets a short vector, and a mask
keeps the bits whose vector has an odd product with the mask's own.  However the
few bits in which two fingerprints differ are chosen, some mask keeps none of
them, so every close pair is equal under at least one mask.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasefunnel.operators.components import connected_components
from leasefunnel.session import settle, settle_compactly

BITS, RADIUS, SHINGLE_WORDS, SEED = 64, 3, 3, 42
CROWD = 2048  # fingerprints that one task compares with each other


def fingerprint(text: bytes | None, words_each: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text, A-Z in lower case; 0 without words.  Fewer words than a shingle needs are one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(words_each, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - width + 1)
    votes = sum(np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(words_each: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), words_each) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return add


def covering_masks(kept: int = 0, radius: int = RADIUS) -> list[int]:
    """Masks that keep the bits of ``kept`` and about half of the others.

    For any ``radius`` bits outside ``kept``, at least one mask keeps none of them.
    """
    free = [bit for bit in range(BITS) if not kept >> bit & 1]
    n_masks = 2 ** (radius + 1) - 1
    odd = lambda own, vector: (own & vector).bit_count() % 2
    return [kept | sum(1 << bit for i, bit in enumerate(free) if odd(own, i % n_masks + 1)) for own in range(1, n_masks + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _links_within(radius: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Close pairs among each bucket's members, thinned to one tree per group."""
        for batch in batches:
            found: list[tuple[int, int]] = []
            for members in batch.column("members"):
                own = members.values.to_numpy()
                left = np.arange(1, len(own))
                frontier = [0]
                while len(left) or frontier:
                    if not frontier:
                        frontier, left = [left[0]], left[1:]
                    here = frontier.pop()
                    near = np.bitwise_count((own[left] ^ own[here]).view(np.uint64)) <= radius
                    found += [(own[here], own[i]) for i in left[near]]
                    frontier += list(left[near])
                    left = left[~near]
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return links


def close_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) that join all of the distinct ``fingerprint`` values within ``radius`` bits of each other.

    Members of a bucket agree in all bits that its mask keeps.  A bucket too large for one task is dealt out again by
    finer masks, which cover its free bits in the same way.  Each time about half of the free bits are fixed, and
    there can't be more members than the free bits have values, so the last buckets are small by necessity.
    """
    spark, links, masks = fingerprints.sparkSession, None, {0}
    dealt = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    while True:
        rows = [(_signed(mask), [_signed(m) for m in covering_masks(mask, radius)]) for mask in masks]
        table = F.broadcast(spark.createDataFrame(rows, "mask long, finer array<long>"))  # at most 1, 15, 225 and 3,375 rows
        split = dealt.join(table, "mask").select("fingerprint", F.explode("finer").alias("mask"))
        bucket = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bucket")
        split = settle(split.select("fingerprint", "mask", bucket).distinct())
        sizes = settle_compactly(split.groupBy("mask", "bucket").agg(F.count("*").alias("size")).where("size > 1"))
        shared = split.join(sizes, ["mask", "bucket"])
        buckets = shared.where(F.col("size") <= CROWD).groupBy("mask", "bucket").agg(F.collect_list("fingerprint").alias("members"))
        near = settle_compactly(buckets.select("members").mapInArrow(_links_within(radius), "a long, b long"))
        links = near if links is None else links.union(near)
        crowded = sizes.where(F.col("size") > CROWD)
        masks = {row.mask % (1 << BITS) for row in crowded.select("mask").distinct().collect()}
        if not masks:
            return links
        dealt = shared.where(F.col("size") > CROWD).select("fingerprint", "mask")


def close_documents(docs: DataFrame, words_each: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text`` and any others) whose fingerprints are linked.

    Fingerprints within ``radius`` bits are linked, and groups follow links of any length.  Returns ``doc_id``,
    ``fingerprint`` and ``component_id``, the smallest ``doc_id`` of the group.  Texts without words (NULL too) have
    fingerprint 0 and are linked like others.  Rows without an id join groups but name none that has ids.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    rows = settle(texts.mapInArrow(_fingerprints(words_each), "doc_id long, fingerprint long"))
    distinct = settle_compactly(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(close_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    named = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = settle_compactly(named.join(ids, "component").select("fingerprint", "component_id"))
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def as_hex(fingerprint: Column) -> Column:
    """All 16 hex digits of a fingerprint."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def close_document_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every row of the table ``documents``."""
    found = close_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")
