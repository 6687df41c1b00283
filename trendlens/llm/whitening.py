"""Whitening of embeddings: their principal components, each scaled to variance 1, by distributed block matrices."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.config import prepare_session
from trendlens.llm.hard_negatives import is_finite
from trendlens.llm.texts import saved
from trendlens.sources.tables import read_table

BLOCK_ROWS = 1024
RESULT = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"


def numbered(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written out with a gapless ``index`` from 0, without bringing them together."""
    place = F.monotonically_increasing_id()  # the part in the upper bits, the row within it in the lower 33
    rows = saved(rows.withColumn("part", F.shiftright(place, 33)).withColumn("place", place.bitwiseAND((1 << 33) - 1)), job)
    before = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = rows.groupBy("part").agg(F.count("*").alias("rows")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(parts, "part").withColumn("index", F.col("place") + F.col("before")).drop("part", "place", "before")


def to_blocks(rows: DataFrame, values: str, width: int) -> BlockMatrix:
    """The arrays in the column ``values`` as the rows of a distributed matrix, each at its ``index``."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(values).alias("vector")), "vector")
    return IndexedRowMatrix(vectors).toBlockMatrix(BLOCK_ROWS, width)


def scatter(centred: BlockMatrix) -> np.ndarray:
    """The product of the transposed matrix with itself; every task multiplies a few blocks, and their products are added up."""
    blocks = -(-centred.numRows() // BLOCK_ROWS)
    product = centred.transpose()._java_matrix_wrapper.call("multiply", centred._java_matrix_wrapper._java_model, -(-blocks // 8))
    return BlockMatrix(product, centred.colsPerBlock, centred.colsPerBlock).toLocalMatrix().toArray()


def components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """``(values, vectors)`` of the largest eigenvalues, in falling order, without those that are 0 but for rounding."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    real = values > len(covariance) * np.finfo(float).eps * max(values.max(initial=0), 0)
    return values[real], vectors[:, real]


def whiten(rows: DataFrame, most: int = 8) -> DataFrame:
    """One row for each row of ``rows`` and component up to ``most``.

    ``rows`` has ``vec_id`` and ``vector``, an array of whole numbers; shorter vectors count as if zeros followed, and
    rows without one take no part.  Every row is fitted and projected, also if rows share an id.  ``whitened`` is the
    centred row's coordinate on the component over the component's standard deviation, ``explained`` the component's
    share of the variance, ``identity_error`` how far the results' covariance is from the identity, and ``deviation``
    the squared distance from the mean times ``n`` squared.  Components without variance are left out, so equal rows
    give no result.  The width of the vectors, not their number, bounds what the driver holds.
    """
    spark = rows.sparkSession
    rows = numbered(rows.where("vector is not null").select("vec_id", F.col("vector").cast("array<bigint>").alias("vector")), "vectors")
    sums = rows.select("index", F.posexplode("vector")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
    totals = [r.total for r in sums.orderBy("pos").collect()]
    n, width = rows.count(), len(totals)
    if not width:
        return spark.createDataFrame([], RESULT)
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector")))
    means = F.array(*[F.lit(float(t) / n) for t in totals])
    rows = rows.withColumn("vector", padded).withColumn("centred", F.zip_with("vector", means, lambda x, mean: x - mean))
    centred = to_blocks(rows, "centred", width)
    covariance = scatter(centred) / n
    values, vectors = components(covariance, most)
    if not len(values):
        return spark.createDataFrame([], RESULT)
    whitening = Matrices.dense(width, len(values), (vectors / np.sqrt(values)).ravel("F").tolist())
    projection = BlockMatrix(spark.sparkContext.parallelize([((0, 0), whitening)], 1), width, len(values))
    projected = callMLlibFunc("getIndexedRows", centred.multiply(projection).toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    exact = F.array(*[F.lit(t).cast("decimal(38,0)") for t in totals])
    apart = F.zip_with("vector", exact, lambda x, total: (x * F.lit(n) - total).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, x: (total + x * x).cast("decimal(38,0)"))
    whitened = projected.select("index", vector_to_array("vector").alias("whitened"))
    found = saved(rows.select("index", "vec_id", deviation.alias("deviation")).join(whitened, "index"), "whitened")
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    products = found.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    error = max(abs(x - (i == j)) for x, (i, j) in zip(products, pairs, strict=True))
    explained = F.array(*[F.lit(float(v)) for v in values / np.trace(covariance)])
    each = found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten all ``embeddings`` in steps of 1/1024; ``deviation`` is null where it exceeds 64 bits."""
    prepare_session(spark)
    rows = read_table(spark, tables_dir, "embeddings").where(is_finite("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024) + 100_000)
    return whiten(rows.select("vec_id", whole.alias("vector"))).withColumn("deviation", F.col("deviation").try_cast("bigint"))
