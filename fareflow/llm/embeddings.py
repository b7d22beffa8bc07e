"""Find near-duplicate embeddings with spherical k-means cells and blocked cosine products.

Vectors are compared only within a cell. A vector lives in the cell of its nearest centre and visits
the cells of centres that are almost as near, so a close pair on a border still meets. Of every two
cells only one is visited from the other, so each pair meets exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.common import components, flat, local_components, stored
from fareflow.sources.tables import read_table

LEAST_COSINE = 0.98
SAMPLE_PER_CENTRE = 64
ROUNDS = 12
CELL_ROWS = 4096      # vectors of one label in a cell, while there are few cells
FEW_CELLS = 16        # from here on cells grow instead, so that a vector visits no more of them
CHUNK_ROWS = 1 << 16  # vectors compared with as many others in one task
BLOCK_PAIRS = 1 << 23


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision; scaled first so that squares cannot overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, count: int, seed: int = 5) -> np.ndarray:
    """Spherical k-means on unit rows: centres of length one. An emptied centre restarts at a row."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(ROUNDS):
        nearest = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        empty = np.linalg.norm(sums, axis=1) < 1e-9
        sums[empty] = sample[rng.integers(0, len(sample), empty.sum())]
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres


def _usable(vector: str = "embedding"):
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col("label").isNotNull() & F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def cell_count(largest: int) -> int:
    """Number of cells, given how many vectors the largest label has.

    A vector visits up to half of all cells, so their number is held while a task can take larger ones.
    """
    return max(min(FEW_CELLS, ceil(largest / CELL_ROWS)), ceil(largest / CHUNK_ROWS))


def vector_links(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``least``.

    Returns one row per input row: vec_id, n_links (other rows linked directly), component_id (smallest
    vec_id reachable by links, its own included) and kept (whether the row carries that id). Vectors that
    are null, zero, without a label or with null or non-finite parts link with nothing, and vectors of
    different length are never compared. Equal vectors are compared once and counted as often as they occur.

    The centres are fitted on 64 vectors per centre, and every vector is then assigned. Linked vectors lie
    at most sqrt(2 * (1 - least)) apart, so their products with two centres differ by no more than that times
    the distance between the centres. Vectors visit cells within this bound, so no pair is missed, however the
    vectors are spread. If they are spread evenly over many dimensions, the bound rules out little, and the
    comparisons grow with the square of a label's vectors; what is sent grows with their number up to a
    million vectors a label.
    """
    if vectors.schema["embedding"].dataType.simpleString() != "array<float>":
        vectors = vectors.withColumn("embedding", F.col("embedding").cast("array<double>"))
    rows = stored(vectors.select("vec_id", "label", "embedding", F.when(F.coalesce(_usable(), F.lit(False)), F.xxhash64(
        "label", F.col("embedding").cast("array<double>"))).alias("point")), "vectors")
    points = stored(rows.where("point IS NOT NULL").groupBy("point").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("times")), "points")
    sizes = points.groupBy(F.size("embedding").alias("d"), "label").count().groupBy("d").agg(
        F.sum("count").alias("count"), F.max("count").alias("largest")).orderBy("d").collect()
    placed = [_cells(points.where(F.size("embedding") == r["d"]), r["d"], r["count"], r["largest"], least) for r in sizes]
    found = None
    for part in placed:
        found = part if found is None else found.unionAll(part)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], "a long, b long, n long")
    found = stored(found, "vector-links")

    groups = components(found.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "point")
    counts = found.groupBy(F.col("a").alias("point")).agg(F.sum("n").alias("others"))
    times = points.select("point", "times")
    linked = rows.select("vec_id", "point").join(times.join(counts, "point", "left").join(groups, "point", "left"), "point", "left")
    linked = linked.withColumn("component", F.coalesce("component", "point"))
    lowest = linked.where("component IS NOT NULL").groupBy("component").agg(F.min("vec_id").alias("lowest"))
    component_id = F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("lowest"))
    return linked.join(lowest, "component", "left").select(
        "vec_id", (F.coalesce("others", F.lit(0)) + F.coalesce(F.col("times") - 1, F.lit(0))).alias("n_links"),
        component_id.alias("component_id"), F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"))


def _matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """A column of vectors as rows of length one."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    values = flat((part.flatten().to_numpy(zero_copy_only=False) for part in parts), float)
    return unit_rows(values.astype(float).reshape(-1, dimensions))


def close_pairs(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of unit rows with a cosine of at least ``least``.

    Single precision finds them, and double precision settles those within its rounding error of ``least``.
    """
    error = (left.shape[1] + 8) * float(np.finfo(np.float32).eps)
    cosines = left.astype(np.float32) @ right.astype(np.float32).T
    a, b = np.nonzero(cosines >= np.float32(least - error))
    kept = cosines[a, b] > least + error
    unsure = np.flatnonzero(~kept)
    for part in np.array_split(unsure, len(unsure) // CHUNK_ROWS + 1):
        kept[part] = np.einsum("ij,ij->i", left[a[part]], right[b[part]]) >= least
    return a[kept], b[kept]


def _cells(points: DataFrame, dimensions: int, count: int, largest: int, least: float) -> DataFrame:
    """Weighted link counts (a, n) and connecting links (a, b) of points with the same dimensions."""
    wanted = cell_count(largest)
    share = max(1, count // (wanted * SAMPLE_PER_CENTRE))
    sample = points.where(F.pmod(F.hash("point"), F.lit(share)) == 0).select("embedding").toArrow().column(0)
    centres = fit_centres(_matrix(sample, dimensions), wanted) if len(sample) else np.eye(1, dimensions)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))  # distance between centres
    margins = sqrt(2 * (1 - least)) * apart + 1e-7  # and room for rounding
    number = np.arange(len(centres))
    visited = (number[:, None] < number) == ((number[:, None] + number) % 2 == 0)  # one way for every two cells
    margins[~visited | np.eye(len(centres), dtype=bool)] = -np.inf

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _matrix(batch.column(2), dimensions) @ centres.T
            home = near.argmax(1)
            row, cell = np.nonzero(near >= near.max(1, keepdims=True) - margins[home])
            starts = np.searchsorted(row, np.arange(len(home) + 1))
            visits = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(cell, pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int32()), visits], [*batch.schema.names, "home", "visits"])

    kinds = {name: points.schema[name].dataType.simpleString() for name in ("label", "embedding")}
    placed = stored(points.select("point", "label", "embedding", "times").mapInArrow(
        assign, f"point long, label {kinds['label']}, embedding {kinds['embedding']}, times long, home int, visits array<int>"), "cells")
    placed = placed.select("*", F.explode(F.concat(F.array("home"), "visits")).alias("cell")).withColumn(
        "resident", F.col("cell") == F.col("home")).drop("home", "visits")
    # Residents are compared with each other and with visitors, in chunks; visitors not among themselves.
    chunks = placed.groupBy("label", "cell").agg(*[
        F.ceil(F.count_if(who) / CHUNK_ROWS).cast("int").alias(name)
        for name, who in (("own", F.col("resident")), ("others", ~F.col("resident")))]).where("own > 0")
    hashed = F.xxhash64("point")
    cut = placed.join(chunks, ["label", "cell"]).withColumn("chunk", F.when(F.col("resident"), F.pmod(hashed, "own")).otherwise(
        F.col("own") + F.pmod(hashed, "others")).cast("int"))
    partners = F.when(F.col("resident"), F.col("own") + F.col("others")).otherwise(F.col("own"))
    cut = cut.select("*", F.explode(F.sequence(F.lit(0), partners - 1)).alias("other")).withColumns(
        {"i": F.least("chunk", "other"), "j": F.greatest("chunk", "other")})

    def compare(table: pa.Table) -> pa.Table:
        point, times, chunk = (table.column(c).to_numpy() for c in ("point", "times", "chunk"))
        unit = _matrix(table.column("embedding"), dimensions)
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        left, right = np.flatnonzero(chunk == i), np.flatnonzero(chunk == j)
        links, root = np.zeros(len(point), np.int64), np.arange(len(point))
        step = max(1, BLOCK_PAIRS // max(1, len(right)))
        for start in range(0, len(left), step):
            rows, columns = left[start:start + step], right[start:] if i == j else right
            a, b = close_pairs(unit[rows], unit[columns], least)
            if i == j:
                a, b = a[a < b], b[a < b]
            if len(a):
                a, b = rows[a], columns[b]
                np.add.at(links, a, times[b])
                np.add.at(links, b, times[a])
                joined = np.flatnonzero(root != np.arange(len(root)))  # the links of earlier blocks
                root = local_components(len(point), np.concatenate([a, joined]), np.concatenate([b, root[joined]]))
        keep = links > 0
        return pa.table({"a": point[keep], "b": point[root[keep]], "n": links[keep]})

    return cut.select("label", "cell", "i", "j", "point", "times", "chunk", "embedding").groupBy(
        "label", "cell", "i", "j").applyInArrow(compare, "a long, b long, n long")


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links of all embeddings under ``root``."""
    return vector_links(read_table(spark, root, "embeddings"))
