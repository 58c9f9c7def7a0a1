"""Move documents between shards so that all shards are equally large, with the fewest bytes moved.

Old shard sizes and new capacities form a transport network: bytes that stay
in their shard cost nothing, bytes that move cost one each.  A minimum-cost
flow through it says how many bytes go from each shard to each other one.
Every old shard's documents, in a shuffled order, are then cut into stretches
of those sizes.  Only shards that gain or lose bytes need new files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasefunnel.llm.ordering import block_totals, packed, shuffled, with_running_totals
from leasefunnel.session import checkpoint_root, settle, settle_compactly

SHARDS = 16
#: Whole texts lie on disk twice while shards are rewritten, so they are packed tightly.
COMPRESSION = "zstd"
RESULTS = ["size", "old_shard", "shard", "slot"]


def cheapest_transfers(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to send from each old shard to each new one, as ``{(old, new): bytes}``; moves cost 1, staying 0.

    Successive shortest paths: as long as bytes are unplaced, find the cheapest way to place some, which may send
    bytes placed earlier elsewhere, and push as many as fit.  The capacities must hold all sizes.
    """
    left, room, flow = dict(enumerate(sizes)), dict(enumerate(capacities)), {}
    while any(left.values()):
        cost = {("old", i): 0 for i, n in left.items() if n}
        step: dict[tuple[str, int], tuple[str, int]] = {}
        changed = True
        while changed:
            changed = False
            for i in left:
                for j in room:
                    price = int(i != j)
                    a, b = ("old", i), ("new", j)
                    for u, v, c, open_ in ((a, b, price, True), (b, a, -price, flow.get((i, j), 0) > 0)):
                        if open_ and u in cost and cost[u] + c < cost.get(v, float("inf")):
                            cost[v], step[v], changed = cost[u] + c, u, True
        end = min((("new", j) for j, n in room.items() if n), key=lambda v: (cost[v], v))
        path = [end]
        while path[-1] in step:
            path.append(step[path[-1]])
        path.reverse()
        hops = list(zip(path, path[1:]))
        amount = min([left[path[0][1]], room[end[1]], *(flow[v[1], u[1]] for u, v in hops if u[0] == "new")])
        for u, v in hops:
            pair, sign = ((u[1], v[1]), 1) if u[0] == "old" else ((v[1], u[1]), -1)
            flow[pair] = flow.get(pair, 0) + sign * amount
        left[path[0][1]] -= amount
        room[end[1]] -= amount
    return {pair: n for pair, n in flow.items() if n}


def transfer_ranges(sizes: list[int], capacities: list[int]) -> list[tuple[int, int, int, int]]:
    """Cut each old shard into stretches ``(old, start, end, new)``; what stays comes first."""
    flow, ranges = cheapest_transfers(sizes, capacities), []
    for old in range(len(sizes)):
        start = 0
        for new in sorted(range(len(capacities)), key=lambda j: (j != old, j)):
            if n := flow.get((old, new)):
                ranges.append((old, start, start + n, new))
                start += n
    return ranges


def reshard(docs: DataFrame, old_shard: str, shards: int = SHARDS, seed: int = 29, columns: list[str] | None = None) -> DataFrame:
    """Place every row of ``docs`` (``doc_id``, ``text`` and any others) into one of ``shards`` equally large shards.

    ``old_shard`` is an SQL expression for the shard, from 0, that holds a row now.  Returns ``columns`` of ``docs`` (all if None) with ``size`` (UTF-8 bytes of
    the text plus 1; 1 without text), ``old_shard``, ``shard`` and ``slot`` (0, 1, 2... within the shard).
    A document goes where its middle byte goes, so a shard misses its capacity by parts of single documents.
    Only one size per old shard reaches the driver.  Columns of ``docs`` with a result's name are replaced.
    """
    spark = docs.sparkSession
    rows = packed(docs.withColumn("old_shard", F.expr(old_shard).cast("int")), RESULTS, columns, now="old_shard")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    placed = shuffled(rows, F.col("now"), [F.col("doc_id"), F.xxhash64("text")], size, seed).drop("doc_id", "text", "now")
    totals = block_totals(placed)
    known = dict(totals.groupBy("group_key").agg(F.sum("block_size")).collect())
    sizes = [known.get(i, 0) for i in range(max([shards - 1, *known]) + 1)]
    capacities = [(sum(sizes) + i) // shards for i in range(shards)]
    ranges = spark.createDataFrame(
        transfer_ranges(sizes, capacities) or [(0, 0, 0, 0)], "group_key int, start long, stop long, shard int"
    )
    middle = F.col("before") + F.floor(F.col("size") / 2)
    inside = (middle >= F.col("start")) & (middle < F.col("stop"))
    moved = (
        with_running_totals(placed, totals)
        .join(F.broadcast(ranges.withColumnRenamed("group_key", "old_key")), (F.col("group_key") == F.col("old_key")) & inside)
        .drop("old_key", "start", "stop")
    )
    # Slots: the rows of earlier pieces of the shard, plus the place within the piece.
    piece = ["shard", "group_key", "block"]
    earlier = Window.partitionBy("shard").orderBy("group_key", "block").rowsBetween(Window.unboundedPreceding, -1)
    counts = settle_compactly(moved.groupBy(*piece).count())
    first = counts.select(*piece, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first_slot"))
    numbered = moved.withColumn("nth", F.row_number().over(Window.partitionBy(*piece).orderBy("before")) - 1)
    return numbered.join(first, piece).select(
        "row.*", "size", F.col("group_key").alias("old_shard"), "shard", (F.col("first_slot") + F.col("nth")).alias("slot")
    )


def rewrite_affected_shards(placed: DataFrame, folder: str) -> list[int]:
    """Write new files, ``folder/shard=N``, for the shards that gain or lose documents; return their numbers.

    ``folder`` must not exist yet.  The files of all other shards stay valid as they are.
    """
    moves = placed.where("old_shard != shard").select(F.explode(F.array("old_shard", "shard")).alias("shard"))
    affected = sorted(r[0] for r in moves.distinct().collect())
    placed.where(F.col("shard").isin(affected)).repartition("shard", F.floor(F.col("slot") / 100_000)).write.partitionBy(
        "shard"
    ).parquet(folder, compression=COMPRESSION)
    return affected


def move_documents(placed: DataFrame) -> DataFrame:
    """Write new files for the shards of ``placed`` that change; return its rows from the files that now hold them."""
    spark, placed = placed.sparkSession, settle(placed, COMPRESSION)
    folder = f"{checkpoint_root(spark)}/shards/{uuid.uuid4().hex}"
    affected = rewrite_affected_shards(placed, folder)
    moved = spark.read.schema(placed.schema).parquet(folder)
    return placed.where(~F.col("shard").isin(affected)).unionByName(moved)


def arrival_shard(shards: int = SHARDS) -> str:
    """SQL for the shard a document arrives in: each source delivers to one shard, which leaves them uneven."""
    return f"pmod(xxhash64(source), {shards})"


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """New shard and slot of every row of the table ``documents``, which arrives in one shard per source."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return move_documents(reshard(docs, arrival_shard(), columns=["doc_id", "text"])).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "old_shard",
    )
