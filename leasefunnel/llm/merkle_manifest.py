"""A manifest that commits to every row of a dataset, with a witness for each row.

Each source's rows form a hash tree, and the sources' roots form one more.  A
tree grows by appending: every subtree that is still open carries a partial
witness, the siblings found so far, and the completion of its run of siblings
extends it.  Trees are built in aligned blocks, one task each; the blocks' roots
are appended to the next level in the same way, however many there are.  With a
row's witness anyone can check the row against the root alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leasefunnel.operators.relational import surrogate_id
from leasefunnel.session import settle, settle_compactly

RUN = 16  # nodes that are hashed together
BLOCK_HEIGHT = 2
BLOCK = RUN**BLOCK_HEIGHT
NODE_SCHEMA = "tree string, position long, size long, digest string"
WITNESS = T.StructField("witness", T.ArrayType(T.StructType().add("before", "string").add("after", "string")))
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row in hex.  Lengths set values apart, and a dash stands for NULL."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def root_from(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf and its witness; it equals the manifest's if the row is unchanged."""
    return F.aggregate(witness, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def append_all(digests: list[str], height: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Append ``digests`` to an empty tree of ``height``; return its root and every digest's witness.

    A witness lists, from the bottom up, the siblings before and after the node that holds the digest.
    """
    open_runs: list[list[tuple[str, range]]] = [[] for _ in range(height + 1)]
    witnesses: list[list[tuple[str, str]]] = [[] for _ in digests]

    def complete(level: int) -> None:
        run = open_runs[level]
        whole = "".join(digest for digest, _ in run)
        for i, (digest, leaves) in enumerate(run):
            siblings = whole[: i * len(digest)], whole[(i + 1) * len(digest) :]
            for leaf in leaves:
                witnesses[leaf].append(siblings)
        parent = hashlib.sha256(whole.encode()).hexdigest()
        open_runs[level + 1].append((parent, range(run[0][1].start, run[-1][1].stop)))
        run.clear()

    for i, digest in enumerate(digests):
        open_runs[0].append((digest, range(i, i + 1)))
        for level in range(height):
            if len(open_runs[level]) == RUN:
                complete(level)
    for level in range(height):
        if open_runs[level]:
            complete(level)
    return open_runs[height][0][0], witnesses


def _grown(block: pa.Table) -> tuple[str, list[list[tuple[str, str]]]]:
    """Grow one block, in order of position.  A tree of one block ends at its root, others at the block's full height."""
    size, height = min(block["size"][0].as_py(), BLOCK), 0
    while RUN**height < size:
        height += 1
    return append_all(block["digest"].to_pylist(), height)


def _block_root(block: pa.Table) -> pa.Table:
    block = block.sort_by("position")
    tree, position, size = (block[c][0].as_py() for c in ("tree", "position", "size"))
    row = {"tree": tree, "position": position // BLOCK, "size": -(-size // BLOCK), "digest": _grown(block)[0]}
    return pa.Table.from_pylist([row])


def _extended(block: pa.Table, above: pa.Table) -> pa.Table:
    """Add ``witness`` to a block's nodes: their siblings in the block, then the witness of the block's root."""
    block = block.sort_by("position")
    upper = [(run["before"], run["after"]) for run in above["witness"][0].as_py()]
    witnesses = [witness + upper for witness in _grown(block)[1]]
    runs = [run for witness in witnesses for run in witness]
    sides = [pa.array([run[side] for run in runs], pa.string()) for side in (0, 1)]
    ends = [0]
    for witness in witnesses:
        ends.append(ends[-1] + len(witness))
    column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(sides, ["before", "after"]))
    return block.append_column("witness", column)


def _block() -> Column:
    return F.floor(F.col("position") / BLOCK).alias("block")


def _planted(rows: DataFrame, order: list[str]) -> DataFrame:
    """Give the rows of each ``tree`` their ``position`` in ``order``, from 0, and the tree's ``size``."""
    numbered = surrogate_id(rows, ["tree", *order], "_number")
    trees = settle_compactly(numbered.groupBy("tree").agg(F.min("_number").alias("_first"), F.count("*").alias("size")))
    return numbered.join(trees, "tree").withColumn("position", F.col("_number") - F.col("_first")).drop("_number", "_first")


def _levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes on which blocks stand, from the bottom up, and the roots of all trees."""
    levels = [nodes]
    while True:
        roots = settle_compactly(levels[-1].groupBy("tree", _block()).applyInArrow(_block_root, NODE_SCHEMA))
        if roots.where("size > 1").isEmpty():
            return levels, roots
        levels.append(roots)


def _with_witnesses(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Extend the witnesses of the trees' roots (``tree``, ``witness``) down to the lowest nodes."""
    above = above.select("tree", F.lit(0).cast("long").alias("position"), "witness")
    for nodes in reversed(levels):
        schema = T.StructType([*nodes.schema.fields, WITNESS])
        above = nodes.groupBy("tree", _block()).cogroup(above.groupBy("tree", "position")).applyInArrow(_extended, schema)
    return above


def manifest(docs: DataFrame, source: str, order: str, leaf: Column, **also: Column) -> DataFrame:
    """Build the manifest of ``docs``: one row per row, with ``also``, ``leaf``, ``subroot``, ``root`` and ``witness``.

    Rows of one ``source`` (NULL is one of its own, and comes first) stand in ``order``, NULL last; equal places are
    told apart by ``leaf``.  Every 16 neighbours are hashed together until one node is left, the source's ``subroot``;
    the same is done with the subroots, in order of source, to find ``root``.  An empty table has no rows and no root.
    Only ``also`` and digests are moved, so other columns of ``docs`` may have any name.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))  # sorts NULL before all names
    rows = settle(docs.select(F.struct(*[c.alias(name) for name, c in also.items()]).alias("also"), tree.alias("tree"), F.col(order).alias("place"), leaf.alias("digest")))
    levels, subroots = _levels(_planted(rows, ["place", "digest"]))
    tops = _planted(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), ["of"])
    top_levels, top = _levels(tops)
    root = top.select("digest").first()
    nothing = top.select("tree", F.array().cast(WITNESS.dataType).alias("witness"))
    above = _with_witnesses(top_levels, nothing).select(F.col("of").alias("tree"), "witness")
    levels[0] = levels[0].join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    return _with_witnesses(levels, above).select(
        "also.*", F.col("digest").alias("leaf"), "subroot", F.lit(root and root[0]).cast("string").alias("root"), "witness"
    )


def manifest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the table ``documents``, checked with each row's witness.

    To show that changes are found, the check sees a fifth of the texts in lower case (A to Z only).
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    digest: Callable[[Column], Column] = lambda text: row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    presented = F.when(tampered, digest(F.translate("text", CAPITALS, SMALL)))
    rows = manifest(docs, "source", "doc_id", digest(F.col("text")), doc_id=F.col("doc_id"), presented=presented)
    siblings = F.array_join(F.transform("witness", lambda run: F.concat(run["before"], run["after"])), "")
    checked = rows.withColumns(
        {"proof_sha256": F.sha2(siblings, 256), "folded_root": root_from(F.coalesce("presented", "leaf"), F.col("witness"))}
    )
    return checked.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
