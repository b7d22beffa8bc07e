"""Helpers shared by the corpus operators: stored tables, words, running totals, graph components."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.session import shared_dir

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed
# and carriage return. ``bytes.split()`` cuts UTF-8 text at exactly these characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    The stored copy cuts the lineage, so a lost executor costs a re-read, not a recomputation.
    """
    path = f"{shared_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes, in order."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = mixed(out + hashes[i:i + count]) if i % 4 == 3 else (out + hashes[i:i + count]) * np.uint64(
            0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return mixed(out)


def text_key(*columns: str) -> list[Column]:
    """Two 64-bit hashes that together identify a row by these columns, nulls included."""
    flags = [F.col(c).isNull() for c in columns]
    return [F.xxhash64(F.lit(seed), *columns, *flags).alias(name) for seed, name in ((1, "key_a"), (2, "key_b"))]


def running_total(df: DataFrame, keys: list[str], bucket: str, order: list[str], value: str,
                  name: str) -> DataFrame:
    """Add ``name``: the running sum of ``value`` within ``keys``, by ``bucket`` then ``order``.

    Only rows of one bucket are sorted together. The sums of earlier buckets come from a small
    table, so one large key is spread over as many tasks as it has buckets. ``keys`` and
    ``bucket`` must not be null. ``df`` is read twice and should be a stored table.
    """
    by = [*keys, bucket]
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(*by).agg(F.sum(value).alias("__sum")).select(
        *by, F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.join(offsets, by).withColumn(name, F.col("__before") + F.sum(value).over(within)).drop("__before")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of a graph.

    ``edges`` has two non-null long columns, ``a`` and ``b``. Returns ``node`` and ``component``,
    the smallest node reachable, for every node with a neighbour. Each round hooks the larger
    neighbours of a node, then its smaller ones, onto the smallest node next to it, until every
    node points straight at its component. The rows of one hub meet in one task.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        after = stored(small.select("e.a", "e.b").where("a <> b").distinct(), "edges")
        settled = after.select("b").distinct().join(after.select("a").distinct(), F.col("a") == F.col("b"), "left_semi")
        repeated = after.groupBy("a").count().where("count > 1")
        if settled.isEmpty() and repeated.isEmpty():
            break
        edges = after
    return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        after.select("b", "b").distinct())


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest member of each item's component, for ``size`` items and links ``left``-``right``."""
    label = np.arange(size)
    while len(left):
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if (label == before).all():
            break
    return label


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text, none for null."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def flat(arrays: Iterable[np.ndarray], dtype: type = np.uint64) -> np.ndarray:
    """All arrays in one, also when there are none."""
    arrays = list(arrays)
    return np.concatenate(arrays) if arrays else np.empty(0, dtype)
