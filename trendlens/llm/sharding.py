"""Balanced shards by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.config import prepare_session
from trendlens.llm.texts import saved
from trendlens.sources.tables import read_table

SHARDS = 16
GROUPS_PER_TASK = 20_000  #: groups of equal texts that one task differences, about
FAN_IN = 1_000  #: partial partitions that one task combines at most


def difference(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions (one row of shard sums each) into one.

    The two with the largest spread are combined again and again, the fullest shard of one with the
    emptiest of the other.  Returns the final sums and, for every row and shard, the final shard.
    """
    n, k = sums.shape
    order = np.argsort(-sums, axis=1, kind="stable")
    nodes = list(np.take_along_axis(sums, order, axis=1))  # each in descending order
    heap = [(float(x[-1] - x[0]), i) for i, x in enumerate(nodes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        total = nodes[a] + nodes[b][::-1]
        rank = np.argsort(-total, kind="stable")
        merges.append((a, b, rank))
        nodes[a], nodes[b] = None, None
        nodes.append(total[rank])
        heapq.heappush(heap, (float(nodes[-1][-1] - nodes[-1][0]), len(nodes) - 1))
    place = {len(nodes) - 1: np.arange(k)}  # of a node's descending sums in the final ones
    for node in range(len(nodes) - 1, n - 1, -1):
        a, b, rank = merges[node - n]
        at = np.empty(k, np.int64)
        at[rank] = place.pop(node)
        place[a], place[b] = at, at[::-1]
    final = np.empty((n, k), np.int64)
    np.put_along_axis(final, order, np.array([place[i] for i in range(n)]), axis=1)
    return nodes[-1], final


def assign_groups(groups: DataFrame, shards: int, count: int) -> DataFrame:
    """``group, shard`` for ``groups`` (``group, bytes``), of which there are ``count``.

    Tasks difference some thousand groups each.  Their partial partitions are combined in the same
    way, a thousand to a task, until one is left, so no task ever holds all groups.
    """
    nodes = max(1, -(-count // GROUPS_PER_TASK))
    zeros = [0] * (shards - 1)

    def first_level(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values(["bytes", "group"], ascending=[False, True])
        sums = np.column_stack([found["bytes"], np.zeros((len(found), len(zeros)))])
        _, final = difference(sums)
        return pd.DataFrame({"group": found["group"], "node": found["node"], "bytes": found["bytes"], "place": final[:, 0]})

    def next_level(found: pd.DataFrame) -> pd.DataFrame:
        sums = found.pivot_table(index="node", columns="place", values="bytes", fill_value=0).reindex(columns=range(shards), fill_value=0)
        _, final = difference(sums.to_numpy(np.float64))
        rows = np.repeat(sums.index.to_numpy(), shards)
        return pd.DataFrame({"node": rows, "place": np.tile(np.arange(shards), len(sums)), "next_place": final.reshape(-1)})

    placed = saved(
        groups.withColumn("node", F.pmod(F.xxhash64("group"), F.lit(nodes)))
        .groupBy("node")
        .applyInPandas(first_level, "group string, node bigint, bytes bigint, place bigint"),
        "shard_groups",
    )
    while nodes > 1:
        sums = placed.groupBy("node", "place").agg(F.sum("bytes").alias("bytes"))
        nodes = -(-nodes // FAN_IN)
        moves = sums.groupBy(F.floor(F.col("node") / FAN_IN)).applyInPandas(next_level, "node bigint, place bigint, next_place bigint")
        placed = placed.join(moves, ["node", "place"]).select(
            "group", F.floor(F.col("node") / FAN_IN).alias("node"), "bytes", F.col("next_place").alias("place")
        )
    return placed.select("group", F.col("place").cast("int").alias("shard"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal documents to shards of nearly equal bytes; equal texts stay together.

    Returns ``doc_id, size, text_crc32, shard, slot``, one row for each row of ``docs``.  A document
    weighs the UTF-8 bytes of its text plus 1; a null text weighs 1 and goes with the empty ones.
    ``slot`` numbers a shard's documents from 0.  A group of equal texts that weighs more than an
    even shard would make balance impossible, so it alone is cut, into parts of an eighth of a shard.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = saved(
        docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("text_key")),
        "shard_documents",
    )
    texts = rows.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    total = texts.agg(F.sum("bytes")).first()[0] or 0
    heavy = texts.where(F.col("bytes") * shards > total).select(  # fewer rows than shards
        "text_key", F.ceil(F.col("bytes") * shards * 8 / total).alias("parts")
    )
    part = F.when(F.col("parts").isNotNull(), F.pmod(F.xxhash64("doc_id"), F.col("parts"))).otherwise(0)
    rows = rows.join(F.broadcast(heavy), "text_key", "left").withColumn("group", F.concat_ws("-", "text_key", part)).drop("parts", "text_key")
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    placed = rows.join(assign_groups(groups, shards, groups.count()), "group")
    return numbered(placed, int(spark.conf.get("spark.sql.shuffle.partitions"))).select("doc_id", "size", "text_crc32", "shard", "slot")


def numbered(placed: DataFrame, buckets: int) -> DataFrame:
    """Add ``slot``: a number from 0 without gaps for the rows of each ``shard``, in a fixed order.

    Rows are counted by shard and hash bucket, so that each task numbers one bucket of one shard.
    """
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    counts = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot"))
    within = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "size", "text_crc32"))
    return placed.withColumn("place_in_bucket", within).join(starts, ["shard", "bucket"]).withColumn("slot", F.col("first_slot") + F.col("place_in_bucket") - 1)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents to 16 shards of nearly equal bytes."""
    prepare_session(spark)
    found = shard_documents(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
