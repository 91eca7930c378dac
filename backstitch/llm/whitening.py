"""Whitening of embeddings: principal components with unit variance, by distributed block matrices.

Entries become whole numbers (``floor(SCALE * entry) + SHIFT``), so sums over
any number of rows are exact. The components are fitted on each distinct vector
once, so copies have no weight. Rows are centred and cut into blocks of a
``BlockMatrix``; the transpose times the matrix gives the scatter, whose
eigenvectors are found on one machine (it has one row per dimension), and a
second block multiplication projects all rows.

Rows whose vector is null or empty, or holds null or non-finite entries, are
dropped; ids may be null or repeat, every row is projected. An empty table gives
no rows. Directions without variance have no component, so a table of one
distinct vector gives no rows either. Vectors of different lengths are an error.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from backstitch.llm.storage import stored
from backstitch.tables import read_table

SCALE = 64
SHIFT = 1_000_000
COMPONENTS = 16
# Vectors in a block, and blocks that one task of a multiplication holds.
BLOCK_ROWS = 4096
TASK_BLOCKS = 4
# Components with a smaller share of the largest variance are rounding errors.
LEAST_VARIANCE = 1e-12

BLOCK = T.StructType([T.StructField("number", T.LongType()), T.StructField("matrix", MatrixUDT())])
ARROW_BLOCK = to_arrow_schema(BLOCK)


def whole_vectors(df: DataFrame, vector: str) -> DataFrame:
    """``df`` with ``vector`` as whole numbers, without rows whose vector can't be read as numbers."""
    entry = "CAST(c AS DOUBLE)"
    finite = f"forall(`{vector}`, c -> c IS NOT NULL AND abs({entry}) < double('infinity'))"
    return df.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.expr(finite)).withColumn(
        vector, F.expr(f"transform(`{vector}`, c -> floor({SCALE} * {entry}) + {SHIFT})"))


def vector_blocks(df: DataFrame, vector: str, id_col: str | None = None) -> DataFrame:
    """One row per up to ``BLOCK_ROWS`` vectors of a task: part, seq, ids, size (of a vector), entries."""
    id_type = df.schema[id_col].dataType if id_col else T.LongType()
    schema = T.StructType([
        T.StructField("part", T.LongType()), T.StructField("seq", T.LongType()),
        T.StructField("ids", T.ArrayType(id_type)), T.StructField("size", T.LongType()),
        T.StructField("entries", T.ArrayType(T.LongType()))])
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seq, held, rows = 0, [], 0

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            lists = table["vector"].combine_chunks()
            sizes = np.unique(np.diff(lists.offsets.to_numpy()))
            if len(sizes) > 1:
                raise ValueError(f"vectors have different lengths: {sizes.tolist()}")
            columns = [[table["part"][0].as_py()], [seq], pa.ListArray.from_arrays([0, len(table)], table["id"].combine_chunks()),
                       [int(sizes[0])], pa.ListArray.from_arrays([0, len(lists.flatten())], lists.flatten())]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) if isinstance(c, list) else c.cast(f.type)
                                               for c, f in zip(columns, arrow)], schema=arrow)

        for batch in batches:
            while batch.num_rows:
                piece = batch.slice(0, BLOCK_ROWS - rows)
                batch = batch.slice(piece.num_rows)
                held.append(piece)
                rows += piece.num_rows
                if rows == BLOCK_ROWS:
                    yield block()
                    seq, held, rows = seq + 1, [], 0
        if rows:
            yield block()

    ids = F.col(id_col) if id_col else F.lit(None).cast("long")
    return df.select(F.spark_partition_id().cast("long").alias("part"), ids.alias("id"),
                     F.col(vector).alias("vector")).mapInArrow(cut, schema)


def numbered(blocks: DataFrame) -> tuple[DataFrame, int]:
    """(blocks with a ``number`` each, one more than the highest)."""
    most = blocks.agg(F.max("part"), F.max("seq")).first()
    if most[0] is None:
        return blocks.withColumn("number", F.lit(0).cast("long")), 0
    return blocks.withColumn("number", F.col("part") * (most[1] + 1) + F.col("seq")), (most[0] + 1) * (most[1] + 1)


def column_sums(blocks: DataFrame) -> tuple[int, np.ndarray]:
    """(number of vectors, exact sum of each dimension)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = _vectors(batch, row)
                yield pa.RecordBatch.from_pydict({"n": [len(x)], "sums": [x.sum(0)]})

    sums = blocks.mapInArrow(add, "n long, sums array<long>").select("n", F.posexplode("sums"))
    rows = sums.groupBy("pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total")).orderBy("pos").collect()
    if len({r["n"] for r in rows}) > 1:
        raise ValueError("vectors have different lengths")
    return (rows[0]["n"] if rows else 0), np.array([r["total"] for r in rows], np.int64)


def _vectors(batch: pa.RecordBatch, row: int) -> np.ndarray:
    entries = batch.column("entries")[row].values.to_numpy()
    return entries.reshape(-1, batch.column("size")[row].as_py())


def _deviations(batch: pa.RecordBatch, row: int, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times what each entry differs from its dimension's mean: whole numbers."""
    return _vectors(batch, row) * n - sums


def _numbered_matrix(number: int, values: np.ndarray) -> pa.RecordBatch:
    """One row of (number, matrix)."""
    kind = ARROW_BLOCK.field("matrix").type
    parts = {"type": 1, "numRows": values.shape[0], "numCols": values.shape[1], "colPtrs": None, "rowIndices": None,
             "isTransposed": False}
    columns = [pa.ListArray.from_arrays(pa.array([0, values.size], pa.int32()), values.ravel(order="F")).cast(f.type)
               if f.name == "values" else pa.array([parts[f.name]], f.type) for f in kind]
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.StructArray.from_arrays(columns, fields=list(kind))],
                                      schema=ARROW_BLOCK)


def centred(blocks: DataFrame, n: int, sums: np.ndarray) -> DataFrame:
    """(number, matrix): the blocks with each dimension's mean taken away."""

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield _numbered_matrix(batch.column("number")[row].as_py(), _deviations(batch, row, n, sums) / n)

    return blocks.mapInArrow(centre, BLOCK)


def block_matrix(blocks: DataFrame, row: str, col: str, size: tuple[int, int], grid: tuple[int, int]) -> BlockMatrix:
    """A ``BlockMatrix`` of ``grid`` blocks of ``size`` each, at the places that ``row`` and ``col`` compute."""
    placed = blocks.select(F.struct(F.expr(row).cast("long").alias("_1"), F.expr(col).cast("long").alias("_2")).alias("_1"),
                           F.col("matrix").alias("_2"))
    java = callMLlibFunc("createBlockMatrix", placed, *size, size[0] * grid[0], size[1] * grid[1])
    return BlockMatrix(java, *size)


def scatter(blocks: DataFrame, width: int, count: int) -> np.ndarray:
    """Transpose times matrix, where ``blocks`` (number, matrix) lie one below the other."""
    tall = block_matrix(blocks, "number", "0", (BLOCK_ROWS, width), (count, 1))
    # The sum over blocks is split, or a single task would get them all.
    splits = math.ceil(count / TASK_BLOCKS)
    product = tall.transpose()._java_matrix_wrapper.call("multiply", tall._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, width, width).toLocalMatrix().toArray()


def project(spark: SparkSession, blocks: DataFrame, axes: np.ndarray, count: int) -> DataFrame:
    """(number, matrix): each block times ``axes``.

    The product of a single column of blocks would run in few tasks, since
    ``BlockMatrix`` deals out a square grid. So the blocks are laid out as a
    square, and ``axes`` stands once in each of its columns.
    """
    tasks = math.ceil(count / TASK_BLOCKS)
    side = math.ceil(math.sqrt(tasks))
    high = math.ceil(count / side)

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column("id").to_pylist():
                yield _numbered_matrix(number, axes)

    right = spark.range(0, side, 1, tasks).mapInArrow(copies, BLOCK)
    left = block_matrix(blocks, f"number DIV {side}", f"number % {side}", (BLOCK_ROWS, axes.shape[0]), (high, side))
    product = left.multiply(block_matrix(right, "number", "number", axes.shape, (side, side)))
    return callMLlibFunc("getMatrixBlocks", product._java_matrix_wrapper._java_model).select(
        (F.col("_1._1").cast("long") * side + F.col("_1._2")).alias("number"), F.col("_2").alias("matrix"))


def whiten(df: DataFrame, id_col: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Each row's first ``components`` principal components, scaled to unit variance.

    Columns: the id, component (from 1), n (distinct vectors fitted on),
    deviation (n squared times the squared distance from the mean, exact),
    whitened, explained (the component's share of all variance), identity_error
    (how far the fitted rows' covariance is from the identity at most).
    """
    spark = df.sparkSession
    id_type = df.schema[id_col].dataType
    whole = whole_vectors(df.select(id_col, vector), vector)
    schema = T.StructType([
        T.StructField(id_col, id_type), T.StructField("component", T.IntegerType()), T.StructField("n", T.LongType()),
        T.StructField("deviation", T.DecimalType(38, 0)), T.StructField("whitened", T.DoubleType()),
        T.StructField("explained", T.DoubleType()), T.StructField("identity_error", T.DoubleType())])
    fit, fit_count = numbered(stored(vector_blocks(whole.select(vector).distinct(), vector)))
    n, sums = column_sums(fit)
    if not n:
        return spark.createDataFrame([], schema)
    width = len(sums)
    covariance = scatter(centred(fit, n, sums), width, fit_count) / n
    variance, vectors = np.linalg.eigh(covariance)
    order = np.argsort(variance)[::-1][:components]
    order = order[variance[order] > LEAST_VARIANCE * max(variance.max(), LEAST_VARIANCE)]
    if not len(order):
        return spark.createDataFrame([], schema)
    axes = vectors[:, order] / np.sqrt(variance[order])
    explained = variance[order] / np.trace(covariance)
    white = project(spark, centred(fit, n, sums), axes, fit_count)
    error = float(np.abs(scatter(white, len(order), fit_count) / n - np.eye(len(order))).max())

    rows, count = numbered(stored(vector_blocks(whole, vector, id_col)))
    projected = project(spark, centred(rows, n, sums), axes, count)
    return rows.join(projected, "number").mapInArrow(_unfolded(n, sums, explained, error, schema), schema)


def _unfolded(n: int, sums: np.ndarray, explained: np.ndarray, error: float, schema: T.StructType) -> Callable:
    """Blocks with their projection as one row per vector and component."""
    arrow = to_arrow_schema(schema)

    def squares(d: np.ndarray) -> pa.Array:
        if (d.astype(np.float64) ** 2).sum(1).max() < 2**62:
            return pa.array((d * d).sum(1)).cast(pa.decimal128(38, 0))
        return pa.array([Decimal(sum(v * v for v in row)) for row in d.tolist()], pa.decimal128(38, 0))

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                d = _deviations(batch, row, n, sums)
                matrix = batch.column("matrix")[row]
                white = matrix["values"].values.to_numpy().reshape(len(explained), -1).T
                each = np.repeat(np.arange(len(d)), len(explained))
                component = np.tile(np.arange(len(explained)), len(d))
                yield pa.RecordBatch.from_arrays([
                    batch.column("ids")[row].values.take(pa.array(each)), pa.array((component + 1).astype(np.int32)),
                    pa.array(np.full(len(each), n)), squares(d).take(pa.array(each)), pa.array(white[:len(d)].ravel()),
                    pa.array(explained[component]), pa.array(np.full(len(each), error))], schema=arrow)

    return unfold


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened coordinates of all ``embeddings``."""
    return whiten(read_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
