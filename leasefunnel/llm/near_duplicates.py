"""Group near-duplicate documents with MinHash.

Each document becomes its set of word shingles, and each set is reduced to the
minima of many universal hash functions.  Bands of minima put similar sets into
shared buckets.  Documents that share a bucket and whose minima agree well
enough form loose clusters; inside these, every pair is compared on the full
shingle sets.  Links that pass are joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leasefunnel.llm.ordering import document_key
from leasefunnel.operators.components import connected_components
from leasefunnel.session import settle, settle_compactly

SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80
BANDS, ROWS = 32, 5  # two sets at 80% similarity miss each other in all bands in 3 of a million cases
LOOSE = 0.4
CLOSE = 0.7  # minima of two similar sets differ in less than CLOSE - LOOSE of all places
SPLITS, WIDTH = 8, 6
BROADCAST_MEMBERS = 500_000  # about 50 MB
BLOCK = 256
SKETCH_SCHEMA = "doc_id long, doc_key long, n_shingles long, node binary, bands array<long>, minima binary"
MEMBER_SCHEMA = "component binary, blocks int, node binary, shingles binary"
_random = np.random.RandomState(7)
MULTIPLIERS = (_random.randint(0, 2**31, BANDS * ROWS).astype(np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
OFFSETS = _random.randint(0, 2**32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32)[:, None]
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes | None, words_each: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a UTF-8 text, A-Z in lower case.

    A text of fewer words is one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    width = min(words_each, len(words))
    count = len(words) - width + 1
    shingles = np.full(count, width, np.uint64)
    for i in range(width):
        shingles = (shingles ^ (shingles >> np.uint64(31))) * MIX + hashes[i : i + count]
    return np.unique(shingles)


def hash_minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function over a set, in pieces of bounded memory."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [(MULTIPLIERS * low[i : i + 4096] + OFFSETS).min(axis=1) for i in range(0, len(low), 4096)]
    return np.minimum.reduce(parts)


def _sketches(words_each: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                columns: list[list] = [[], [], [], []]
                for text in part.column("text"):
                    shingles = shingle_set(text.as_py(), words_each)
                    minima = hash_minima(shingles) if len(shingles) else np.empty(0, np.uint32)
                    bands = [xxhash.xxh3_64_intdigest(row.tobytes(), i) for i, row in enumerate(minima.reshape(-1, ROWS))]
                    node = xxhash.xxh3_128_digest(shingles.tobytes())
                    row = (len(shingles), node, np.array(bands, np.uint64).view(np.int64), minima.astype(np.uint8).tobytes())
                    for column, value in zip(columns, row):
                        column.append(value)
                types = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
                arrays = [pa.array(c, t) for c, t in zip(columns, types)]
                names = ["doc_id", "doc_key", "n_shingles", "node", "bands", "minima"]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("doc_key"), *arrays], names)

    return sketch


def _with_shingles(words_each: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                sets = pa.array([shingle_set(text.as_py(), words_each).tobytes() for text in part.column("text")], pa.binary())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("component", "blocks", "node")), sets], ["component", "blocks", "node", "shingles"])

    return add


@F.pandas_udf(T.DoubleType())
def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of hash functions whose minima agree, an estimate of the similarity of two sets."""
    left = np.frombuffer(b"".join(a), np.uint8).reshape(len(a), -1)
    return pd.Series((left == np.frombuffer(b"".join(b), np.uint8).reshape(len(b), -1)).mean(axis=1))


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, from products of slices of their incidence matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    order = order[count[column[order]] > 1]  # a shingle of one set adds to no intersection
    owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        cells = np.zeros((len(sets), 4096), np.float32)
        cells[owner[a:b], column[a:b] - start] = 1
        shared += cells @ cells.T
    return shared.astype(np.int64)


def _links_within(similar_percent: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Exact links among at most two blocks of a cluster, thinned to one tree per group."""
        nodes = list(rows["node"])
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets])
        shared = _shared_counts(sets)
        linked = 100 * shared >= similar_percent * (sizes[:, None] + sizes[None, :] - shared)
        found, open_ = [], np.ones(len(nodes), bool)
        for root in range(len(nodes)):
            frontier = [root] if open_[root] else []
            open_[root] = False
            while frontier:
                near = linked[frontier].any(axis=0) & open_
                open_ &= ~near
                frontier = list(np.flatnonzero(near))
                found += [(nodes[root], nodes[i]) for i in frontier]
        return pd.DataFrame(found, columns=["a", "b"])

    return links


def _smaller_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.arange(batch.num_rows)
        minima = np.frombuffer(b"".join(batch.column("minima").to_pylist()), np.uint8).reshape(len(rows), -1)
        bucket = batch.column("bucket").to_numpy().view(np.uint64)
        for split in range(SPLITS):
            picks = (bucket ^ (bucket >> np.uint64(31))) * MIX + np.uint64(split)
            picks = (picks ^ (picks >> np.uint64(29))) * MIX
            picks ^= picks >> np.uint64(32)
            key = picks
            for i in range(WIDTH):
                place = (picks >> np.uint64(10 * i) & np.uint64(1023)) % np.uint64(BANDS * ROWS)
                key = (key ^ (key >> np.uint64(31))) * MIX + minima[rows, place.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(key.view(np.int64))], ["node", "bucket"])


def _narrowed(members: DataFrame, minima: DataFrame) -> DataFrame:
    """Deal each bucket's members into smaller buckets, one for each of ``SPLITS`` groups of ``WIDTH`` more minima.

    The bucket's own hash picks the minima, so a pair missed in one bucket can still meet in each other one it shares.
    Sets at 80% similarity share about two of the smaller buckets on average, sets at half of that hardly ever one.
    """
    return members.join(minima, "node").select("node", "bucket", "minima").mapInArrow(_smaller_buckets, "node binary, bucket long")


def loose_clusters(nodes: DataFrame) -> DataFrame:
    """Clusters that hold the similar pairs of ``nodes`` (``node``, ``bands``, ``minima``) that share buckets.

    The first set of each bucket leads it.  Sets whose minima agree with the leader's at least loosely are linked to
    it, and those that agree ``CLOSE``-ly leave the bucket: whatever is similar to them agrees loosely with the leader
    too.  The rest are dealt into smaller buckets by more of their minima, until no two share one; a bucket whose rest
    already belongs to one cluster is done, for pairs within a cluster are compared anyway.  So sets that share
    a bucket by chance, as texts with common passages do, seldom hide a similar pair behind a leader unlike both: a pair
    at 80% similarity is missed in 9% of such buckets, independently in each that it shares, about ten.  Each set is
    compared with one leader per bucket, however large the bucket is.
    """
    # Written as they are: a task that takes over many partitions of a sorted join holds the memory of all of them.
    keyed = nodes.select("node", F.explode("bands").alias("bucket"))
    minima = nodes.select("node", "minima")
    links = clusters = None
    while True:
        firsts = keyed.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
        met = settle(keyed.join(firsts.drop("last"), "bucket").where("node != first"))
        scored = settle(
            met.select("node", "first").distinct()
            .join(minima, "node")
            .join(minima.select(F.col("node").alias("first"), F.col("minima").alias("first_minima")), "first")
            .select("node", "first", agreement("minima", "first_minima").alias("agreed"))
        )
        near = scored.where(F.col("agreed") >= LOOSE).select("node", "first")
        links = near if links is None else links.union(near)
        is_first = clusters is None  # later turns add few links, so the first clusters serve them all
        clusters = connected_components(links) if is_first else clusters
        unlike = scored.where(F.col("agreed") < CLOSE)
        rest = met.join(unlike, ["node", "first"]).join(clusters, "node", "left")
        rest = settle(rest.select("node", "bucket", F.coalesce("component", "node").alias("component")))
        apart = rest.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
        rest = settle(rest.join(apart.select("bucket"), "bucket", "left_semi").select("node", "bucket"))
        if rest.isEmpty():
            return clusters if is_first else connected_components(links)
        minima = settle(minima.join(rest.select("node").distinct(), "node", "left_semi"))
        keyed = settle(_narrowed(rest, minima))


def duplicate_groups(docs: DataFrame, words_each: int = SHINGLE_WORDS, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text`` and any others) whose shingle sets are similar.

    Two rows are linked if the intersection of their sets is at least ``similar_percent`` of the union; groups
    follow links of any length.  Returns, per row of ``docs``, ``doc_id``, ``doc_key`` (hash of id and text),
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of the group) and ``kept`` (the row has that id).
    Rows without words stay alone.  Rows with one ``doc_id`` share their fate if their texts are alike, and a row
    without an id is kept only if its group has no id at all.

    Equal sets count as one from the start.  A cluster of many different sets is compared in pairs of blocks, each
    a task of its own, so no task holds more than two blocks.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), document_key(F.col("doc_id"), F.col("text")).alias("doc_key"), F.col("text").cast("binary").alias("text")
    )
    sketched = settle(texts.mapInArrow(_sketches(words_each), SKETCH_SCHEMA))
    nodes = settle_compactly(
        sketched.where("n_shingles > 0")
        .groupBy("node")
        .agg(F.min("doc_id").alias("first_id"), F.min("doc_key").alias("doc_key"), F.first("bands").alias("bands"), F.first("minima").alias("minima"))
    )
    clusters = loose_clusters(nodes)
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    chosen = settle_compactly(clusters.join(blocks, "component").join(nodes.select("node", "doc_key"), "node"))
    chosen = F.broadcast(chosen) if chosen.count() <= BROADCAST_MEMBERS else chosen
    members = texts.select("doc_key", "text").join(chosen, "doc_key").dropDuplicates(["doc_key"]).mapInArrow(_with_shingles(words_each), MEMBER_SCHEMA)
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    paired = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    compared = paired.groupBy("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    groups = connected_components(compared.applyInPandas(_links_within(similar_percent), "a binary, b binary"))
    named = groups.join(nodes.select("node", "first_id"), "node")
    ids = named.groupBy("component").agg(F.min("first_id").alias("group_id"))
    grouped = nodes.select("node", "first_id").join(groups.join(ids, "component").select("node", "group_id"), "node", "left")
    component = F.coalesce("group_id", "first_id", "doc_id")
    return sketched.select("doc_id", "doc_key", "n_shingles", "node").join(grouped, "node", "left").select(
        "doc_id", "doc_key", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, with its own columns."""
    kept = duplicate_groups(docs).where("kept").select("doc_key").distinct()
    rows = docs.select(F.struct("*").alias("row"), document_key(F.col("doc_id"), F.col("text")).alias("doc_key"))
    return rows.join(kept, "doc_key", "left_semi").dropDuplicates(["doc_key"]).select("row.*")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every row of the table ``documents``, on shingles of four words."""
    groups = duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), words_each=4)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
