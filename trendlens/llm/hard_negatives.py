"""Hard negatives: for an anchor and one of its nearest rows, rows of other labels that are almost as near.

Every row stores its angles to some reference directions.  The angle between two rows lies between the difference
and the sum of their angles to any one direction, which bounds their cosine and, times their lengths, their score.
Anchors meet the rows in blocks; a block is scored only for anchors whose window of wanted scores its bounds touch.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.config import prepare_session
from trendlens.llm.texts import saved
from trendlens.sources.tables import read_table

DIRECTIONS = 16
ANCHORS_TOGETHER = 1 << 15  #: anchors that one task holds at most, about
ROWS_TOGETHER = 1 << 16
_ANCHORS, _ROWS = 2048, 1024  #: anchors and rows scored at a time
FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


def is_finite(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def one_per_id(rows: DataFrame, vector: str) -> DataFrame:
    """``vec_id, label`` and ``vector``; of rows that share an id, the one with the smallest label and vector counts."""
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", vector)).alias("row")).select("vec_id", "row.label", f"row.{vector}")


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones end in zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    values = np.zeros((len(lists), width), np.float64)
    values[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return values


def angles_to(vectors: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(angles, lengths)``; a vector of length 0 is at right angles to everything."""
    lengths = np.linalg.norm(vectors, axis=1)
    unit = directions / np.maximum(np.linalg.norm(directions, axis=1), 1e-300)[:, None]
    return np.arccos(np.clip(vectors @ unit.T / np.maximum(lengths, 1e-300)[:, None], -1, 1)), lengths


def score_bounds(angles: np.ndarray, lengths: np.ndarray, block_angles: np.ndarray, block_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that any row of a block can have with each vector, rounding included."""
    low, high = block_angles.min(axis=0), block_angles.max(axis=0)
    near = np.maximum(np.maximum(angles - high, low - angles), 0).max(axis=1, initial=0)
    far = np.minimum(np.minimum(angles + high, 2 * np.pi - angles - low), np.pi).min(axis=1, initial=np.pi)
    short, long = block_lengths.min(), block_lengths.max()
    margin = 1e-6 * (lengths * long + 1)
    least, greatest = np.cos(far), np.cos(near)
    return lengths * least * np.where(least > 0, short, long) - margin, lengths * greatest * np.where(greatest > 0, long, short) + margin


def best_in_windows(anchors: dict, rows: dict, low: np.ndarray, high: np.ndarray, same_label: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, window, row, score)`` of the first ``k`` rows in each window ``low`` to ``high`` of each anchor.

    Higher scores come first, then smaller ids.  ``anchors`` and ``rows`` hold ``ids, labels, vectors, angles, lengths``.
    """
    windows = low.shape[1]
    floor = low.astype(np.float64)  # rises to the score of the k-th row found
    kept = np.zeros((3, 0), np.int64)  # anchor and window, score, row
    start, size = 0, _ROWS // 16
    while start < len(rows["ids"]):
        block = {name: values[start : start + size] for name, values in rows.items()}
        least, greatest = score_bounds(anchors["angles"], anchors["lengths"], block["angles"], block["lengths"])
        open_ = ((greatest[:, None] >= floor) & (least[:, None] <= high)).any(axis=1)
        if same_label:
            open_ &= np.isin(anchors["labels"], block["labels"])
        some = np.flatnonzero(open_)
        scores = anchors["vectors"][some] @ block["vectors"].T
        fits = (anchors["labels"][some, None] == block["labels"]) == same_label
        fits &= anchors["ids"][some, None] != block["ids"]
        new = []
        for w in range(windows):
            a, b = np.nonzero(fits & (scores >= floor[some, w, None]) & (scores <= high[some, w, None]))
            new.append(np.stack([some[a] * windows + w, scores[a, b].astype(np.int64), b + start]))
        kept = np.concatenate([kept, *new], axis=1)
        kept = kept[:, np.lexsort((rows["ids"][kept[2]], -kept[1], kept[0]))]
        first = np.searchsorted(kept[0], kept[0])
        rank = np.arange(kept.shape[1]) - first
        full = kept[:, rank == k - 1]
        floor.ravel()[full[0]] = full[1]
        kept = kept[:, rank < k]
        start, size = start + size, min(2 * size, _ROWS)
    return kept[0] // windows, kept[0] % windows, kept[2], kept[1]


def _search(anchors: DataFrame, rows: DataFrame, directions: np.ndarray, same_label: bool, k: int, groups: int, slices: int) -> DataFrame:
    """The first ``k`` rows in every window of every anchor: :data:`FOUND`."""
    width = directions.shape[1]

    def unpacked(table: pa.Table) -> dict[str, np.ndarray]:
        vectors = matrix(table.column("vector"), width)
        angles, lengths = matrix(table.column("angles"), DIRECTIONS), np.linalg.norm(vectors, axis=1)
        return {"ids": table.column("vec_id").to_numpy(), "labels": table.column("label").to_numpy(), "vectors": vectors, "angles": angles, "lengths": lengths}

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        block = unpacked(right)
        order = np.lexsort((block["angles"].min(axis=1, initial=9), block["angles"].argmin(axis=1), block["labels"]))
        block = {name: values[order] for name, values in block.items()}
        for start in range(0, left.num_rows, _ANCHORS):
            part = left.slice(start, _ANCHORS)
            anchor = unpacked(part)
            windows = [part.column("windows").combine_chunks().flatten().field(name).to_numpy() for name in ("positive_id", "positive_score", "low", "high")]
            count = np.diff(part.column("windows").combine_chunks().offsets.to_numpy())
            place = np.arange(count.max()) < count[:, None]
            tables = []
            for values, default in zip(windows, (0, 0, 1, 0), strict=True):  # a missing window is empty
                tables.append(np.full(place.shape, default, np.int64))
                tables[-1][place] = values
            a, w, b, score = best_in_windows(anchor, block, tables[2], tables[3], same_label, k)
            found.append([anchor["ids"][a], tables[0][a, w], tables[1][a, w], block["ids"][b], score])
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found and right.num_rows else [np.zeros(0, np.int64)] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    def share(column: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    left = anchors.select("*", share("vec_id", groups).alias("g")).select("*", every(slices).alias("s")).groupBy("g", "s")
    right = rows.select("*", share("vec_id", slices).alias("s")).select("*", every(groups).alias("g")).groupBy("g", "s")
    return left.cogroup(right).applyInArrow(search, FOUND)


def _first(found: DataFrame, by: list[str], k: int) -> DataFrame:
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for all anchors among ``rows``.

    ``rows`` has ``vec_id, label`` and ``vector``, an array of whole numbers; the score of two rows is their inner
    product, which must stay below 2**53.  An anchor's positives are its best-scored other rows of the same label; for
    each of them it gets the best-scored rows of other labels between ``least_percent`` and ``most_percent`` of the
    positive's score.  Ties go to the smaller id.  Rows without a label or a vector take no part, shorter vectors count
    as if zeros followed, and of rows that share an id the one with the smallest label and vector counts.
    """
    rows = one_per_id(rows.where("vec_id is not null and label is not null and vector is not null"), "vector")
    rows = saved(rows.select("vec_id", F.col("label").cast("bigint").alias("label"), "vector", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "vectors")
    total, anchors_total, width = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    directions = np.zeros((DIRECTIONS, width or 0))
    for i, row in enumerate(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(DIRECTIONS).collect()):
        directions[i, : len(row.vector)] = row.vector

    def with_angles(batches):
        for batch in batches:
            angles, _ = angles_to(matrix(pa.chunked_array([batch.column("vector")]), directions.shape[1]), directions)
            yield batch.append_column("angles", pa.array(list(angles), pa.list_(pa.float64())))

    # Of equal rows only the first few can be among the answers; each anchor looks for its own answers all the same.
    copies = Window.partitionBy("label", "vector").orderBy("vec_id")
    some = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= max(positives + 1, negatives)).drop("copy")
    schema = "vec_id bigint, label bigint, vector array<bigint>, is_anchor boolean, angles array<double>"
    some = saved(some.mapInArrow(with_angles, schema), "candidates")
    anchors = saved(rows.where("is_anchor").mapInArrow(with_angles, schema), "anchors")
    groups = ceil(anchors_total / ANCHORS_TOGETHER) or 1
    slices = max(ceil(total / ROWS_TOGETHER), min(rows.sparkSession.sparkContext.defaultParallelism, ceil(total / 4096)), 1)

    def window(low: Column, high: Column, positive: Column, score: Column) -> Column:
        return F.struct(positive.alias("positive_id"), score.alias("positive_score"), low.alias("low"), high.alias("high"))

    limit, none = F.lit(2**53).cast("bigint"), F.lit(0).cast("bigint")
    everything = anchors.withColumn("windows", F.array(window(-limit, limit, none, none)))
    near = _first(_search(everything, some, directions, True, positives, groups, slices), ["anchor_id"], positives)
    score = F.col("score")
    wanted = window(F.ceil(score * least_percent / 100), F.floor(score * most_percent / 100), F.col("vec_id"), score)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(wanted).alias("windows"))
    found = _search(anchors.join(near, "vec_id"), some, directions, False, negatives, groups, slices)
    return _first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth row of ``embeddings``, in steps of 1/256; every seventh row has the next label."""
    prepare_session(spark)
    rows = read_table(spark, tables_dir, "embeddings").where(is_finite("embedding"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return hard_negatives(rows.select("vec_id", label.alias("label"), whole.alias("vector")), F.col("vec_id") % 50 == 0)
