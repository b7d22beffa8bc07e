"""Score documents for quality with a kernel ridge classifier over text statistics.

Random Fourier features turn a Gaussian kernel over a document's statistics into a linear model.
Its normal equations are sums over rows, so every partition adds up its own part and Spark adds the
parts. Isotonic regression on labelled rows kept out of the fit turns ridge scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from fareflow.llm.common import read_documents, stored, text_bytes
from fareflow.sources.tables import read_table

UPPER, LOWER, DIGITS = bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(48, 58))
STOPS, SPACE, HIGH = b".,;:'\"-", b" \t\n\x0b\x0c\r", bytes(range(128, 256))
STATISTICS = 14
FEATURES = 256
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
CALIBRATION_BINS = 1000
KEEP_SCORE = 0.3


def _statistics(text: bytes) -> list[float]:
    words = text.split()
    count, size = len(words), max(1, len(text))
    if not count:
        return [0.0] * STATISTICS
    share = [(len(text) - len(text.translate(None, kind))) / size
             for kind in (UPPER, LOWER, DIGITS, STOPS, SPACE, HIGH)]
    different = len(set(words))
    return [1.0, np.log1p(count), np.log(size / count), *share, 1.0 - sum(share), np.log(different) / np.log(count + 1),
            different / count, sum(map(eq, words, words[1:])) / count, text.count(b"\n") / count]


@pandas_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    """Statistics of whole texts given as bytes: length, character classes, variety and repetition."""
    return texts.map(_statistics)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: scaling, random features, ridge weights and the calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    values: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features with a constant first column."""
        scaled = np.clip((statistics - self.mean) / self.scale, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([np.ones(len(waves)), waves])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: Column) -> Column:
        """Probability, 0 to 1, that a document with these statistics is of good quality."""
        model = self

        @pandas_udf("double")
        def scored(rows: pd.Series) -> pd.Series:
            if not len(rows):
                return pd.Series([], dtype=float)
            return pd.Series(np.interp(model.raw(np.stack(rows.to_numpy())), model.edges, model.values))

        return scored(statistics)


def _normal_equations(model: QualityModel):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                x = model.features(np.array(batch.column(0).to_pylist()))
                y = batch.column(1).to_numpy(zero_copy_only=False)
                total = total + np.column_stack([x, y]).T @ np.column_stack([x, y])
        if not np.isscalar(total):
            cells = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(np.ravel_multi_index(cells, total.shape)), pa.array(total[cells])],
                                             ["cell", "value"])
    return sums


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Non-decreasing values nearest to ``values``: neighbours out of order are averaged."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (v, w, n), (u, x, m) = blocks.pop(), blocks.pop()
            blocks.append([(v * w + u * x) / (w + x), w + x, n + m])
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def fit_quality(rows: DataFrame, seed: int = 11) -> QualityModel:
    """Fit on labelled rows: ``statistics``, ``label`` (0 to 1) and boolean ``calibrates``.

    Rows that calibrate are kept out of the ridge fit. The driver receives fixed-size sums only.
    Without any labelled rows every document scores 0.5.
    """
    rng = np.random.default_rng(seed)
    columns = [F.col("statistics")[i] for i in range(STATISTICS)]
    moments = rows.agg(*map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    mean, scale = (np.array([v or 0.0 for v in part]) for part in (moments[:STATISTICS], moments[STATISTICS:]))
    size = FEATURES + 2
    model = QualityModel(mean, np.where(scale > 1e-9, scale, 1.0), rng.normal(0, 1 / KERNEL_WIDTH, (STATISTICS, FEATURES)),
                         rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    cells = (rows.where("NOT calibrates").select("statistics", "label")
             .mapInArrow(_normal_equations(model), "cell long, value double").groupBy("cell").agg(F.sum("value")).collect())
    if not cells:
        return model
    sums = np.zeros(size * size)
    sums[[c[0] for c in cells]] = [c[1] for c in cells]
    sums = sums.reshape(size, size)
    sums = sums + np.triu(sums, 1).T
    count = sums[0, 0]
    weights = np.linalg.solve(sums[:-1, :-1] + RIDGE * count / FEATURES * np.eye(size - 1), sums[:-1, -1])
    model = QualityModel(**{**model.__dict__, "weights": weights, "edges": np.array([-1e9, 1e9]),
                            "values": np.array([-1e9, 1e9])})
    bins = (rows.where("calibrates").select(model.score(F.col("statistics")).alias("raw"), "label")
            .groupBy(F.floor(F.least(F.greatest("raw", F.lit(-0.5)), F.lit(1.5)) * CALIBRATION_BINS).alias("bin"))
            .agg(F.avg("raw"), F.avg("label"), F.count("*")).orderBy("bin").collect())
    edges, labels, counts = (np.array([b[i] for b in bins]) for i in (1, 2, 3))
    if not len(bins):
        edges, labels, counts = np.array([0.0, 1.0]), np.array([0.0, 1.0]), np.ones(2)
    return QualityModel(**{**model.__dict__, "edges": edges, "values": np.clip(isotonic(labels, counts), 0, 1)})


def fold(key: str = "doc_id") -> Column:
    """Fold 0 to 4 of a row by its id. Fold 0 is never learned from."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(5))


def learn_quality(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all documents labelled in folds 1 to 4; fold 1 calibrates.

    ``statistics`` has doc_id and statistics. An id labelled more than once counts with its mean
    label; null ids and labels are left out.
    """
    marked = labels.groupBy("doc_id").agg(F.avg("quality").alias("label")).where("label IS NOT NULL")
    rows = statistics.join(marked, "doc_id").withColumn("__fold", fold()).where("__fold > 0")
    return fit_quality(stored(rows.select("statistics", "label", (F.col("__fold") == 1).alias("calibrates")), "labelled"))


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and text statistics of every document, stored. Null and empty texts count as no words."""
    return stored(docs.select("doc_id", text_statistics(text_bytes()).alias("statistics")), "statistics")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and predicted.

    One row per input row, repeated and null ids included; a null id is not held out. Only the text
    enters the score. An empty table gives no rows.
    """
    statistics = document_statistics(docs)
    model = learn_quality(statistics, labels)
    scored = statistics.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"),
                               model.score(F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = KEEP_SCORE) -> DataFrame:
    """The documents that score at least ``least``, with their own columns."""
    model = learn_quality(document_statistics(docs), labels)
    return docs.where(model.score(text_statistics(text_bytes())) >= least)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents under ``root``, learned from its labels."""
    return score_documents(read_documents(spark, root), read_table(spark, root, "labels"))
