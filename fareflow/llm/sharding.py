"""Pack documents into shards of near equal bytes by best-fit-decreasing bin packing.

Equal texts form a group that stays in one shard. Groups larger than a fine slice of a shard are
packed one by one. The countless smaller ones are first gathered by hash into a bounded number of
bundles, so the packing itself handles a few thousand items however large the corpus is.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.common import read_documents, running_total, stored, text_bytes

SHARDS = 40
SLICES = 128  # bundles per shard
ROW_OVERHEAD = 16


class CapacityTree:
    """Balanced binary tree over free capacities, as counts per shared bit prefix.

    The tree has one level per bit, so finding the tightest bin costs as many steps as a capacity
    has bits, whatever the number of bins.
    """

    def __init__(self, largest: int) -> None:
        self.bits = max(1, int(largest).bit_length())
        self.bins: dict[int, list[int]] = {}
        self.counts: dict[tuple[int, int], int] = {}

    def _count(self, free: int, step: int) -> None:
        for level in range(self.bits + 1):
            node = (level, free >> level)
            self.counts[node] = self.counts.get(node, 0) + step

    def add(self, free: int, bin_: int) -> None:
        self.bins.setdefault(free, []).append(bin_)
        self._count(free, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (free, bin) of the bin with the least free capacity of at least ``size``."""
        if size >> self.bits:
            return None
        free = size
        if not self.counts.get((0, free)):
            for level in range(self.bits):
                right = (free >> level) + 1
                if right & 1 and self.counts.get((level, right)):
                    break
            else:
                return None
            while level:  # down to the smallest capacity below this node
                level, right = level - 1, right * 2
                right += not self.counts.get((level, right))
            free = right
        self._count(free, -1)
        return free, self.bins[free].pop()


def pack(sizes: list[int], capacity: int) -> list[int]:
    """Bin of each item: items by falling size, each into the fullest bin that still holds it.

    A bin opens only when no open one fits. An item above the capacity gets a bin of its own.
    """
    tree, bins, opened = CapacityTree(capacity), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        free, bins[i] = tree.take(sizes[i]) or (capacity, opened)
        opened += bins[i] == opened
        if free > sizes[i]:
            tree.add(free - sizes[i], bins[i])
    return bins


def pack_into(sizes: list[int], shards: int) -> list[int]:
    """Bins 0 to ``shards`` - 1 with the smallest capacity that best-fit-decreasing can meet."""
    if not sizes:
        return []
    low = max(-(-sum(sizes) // shards), 1)
    high, step = max(low, max(sizes)), max(1, low // 10_000)
    while max(pack(sizes, high)) >= shards:
        low, high = high, high + max(1, high // 50)
    while high - low > step:
        middle = (low + high) // 2
        low, high = (low, middle) if max(pack(sizes, middle)) < shards else (middle, high)
    return pack(sizes, high)


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) to every row of ``docs``, in place of any column of that name.

    A row weighs its text's UTF-8 bytes plus 16; null and empty texts are one group. A group above
    a shard's share still stays whole, and the other shards then split the rest evenly. The driver
    packs at most ``2 * SLICES * shards`` items. An empty table stays empty.
    """
    group = F.xxhash64(F.coalesce("text", F.lit("")))
    groups = stored(docs.select(group.alias("group"), (F.octet_length(text_bytes()) + ROW_OVERHEAD).cast("long").alias("size"))
                    .groupBy("group").agg(F.sum("size").alias("size")), "shard-groups")
    slices = shards * SLICES
    least = (groups.agg(F.sum("size")).first()[0] or 0) / slices
    large = groups.where(F.col("size") >= least)
    bundles = groups.where(F.col("size") < least).groupBy(_bundle(F.col("group"), slices).alias("group")).agg(
        F.sum("size").alias("size"))
    items = sorted((part, r["group"], r["size"]) for part, rows in enumerate((large, bundles)) for r in rows.collect())
    bins = pack_into([size for _, _, size in items], shards)
    # Both tables have at most one row per slice, so they are broadcast at any corpus size.
    tables = []
    for part, name in enumerate(("large", "bundle")):
        chosen = [(key, bin_) for (p, key, _), bin_ in zip(items, bins, strict=True) if p == part]
        tables.append(docs.sparkSession.createDataFrame(pa.table({
            name: pa.array([key for key, _ in chosen], pa.int64()),
            f"{name}_shard": pa.array([bin_ for _, bin_ in chosen], pa.int32())})))
    return (docs.drop("shard").select(F.struct("*").alias("row"), group.alias("group"))
            .join(F.broadcast(tables[0]), F.col("group") == F.col("large"), "left")
            .join(F.broadcast(tables[1]), _bundle(F.col("group"), slices) == F.col("bundle"), "left")
            .select("row.*", F.coalesce("large_shard", "bundle_shard").alias("shard")))


def _bundle(group, slices: int):
    """Bundle of a small group. Bundle sizes rise from almost nothing, so the last ones fill gaps."""
    return F.floor(slices * F.sqrt(F.pmod(F.hash(group), F.lit(1 << 24)) / float(1 << 24)))


def shard_slots(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard of every document and its gapless place there, from 0.

    Returns doc_id, size, text_crc32 (0 for null), law, shard, slot and grown_shard (null: shards are
    balanced by bytes, so one more shard would move rows between all of them).
    """
    text = text_bytes()
    rows = stored(assign_shards(docs.select("doc_id", "text"), shards).select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        "shard", F.xxhash64("doc_id", "text").alias("spread")).withColumns(
        {"bucket": F.shiftright("spread", 54), "one": F.lit(1)}), "shard-rows")
    placed = running_total(rows, ["shard"], "bucket", ["spread", "doc_id", "text_crc32"], "one", "place")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         (F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents under ``root`` in 40 shards of near equal bytes."""
    return shard_slots(read_documents(spark, root))
