"""Group documents with equal texts by merging sorted runs of text digests.

Each task sorts the digests of its documents into a run with one entry per distinct text. Runs that cover
the same range of digests are merged sixteen at a time, in rounds, until every range has one run. An entry
keeps the preferred document and the number of copies, so a text that fills a third of the corpus is one
entry per run from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.common import read_documents, stored, text_bytes

# Documents are preferred by id, those without an id last, and equal ids by row.
ENTRY = np.dtype([("digest", "<u8", 4), ("unknown", "u1"), ("id", "<i8"), ("row", "<i8"), ("size", "<i8")])
RUN_ROWS = 1 << 19
FAN_IN = 16
HOT_SHARE = 1000
RUN_SCHEMA = "span long, run long, entries binary"


def merge_runs(entries: np.ndarray, largest: bool) -> np.ndarray:
    """One entry per distinct digest, in digest order: the preferred document and the sum of the sizes.

    Entries are equal only if all 32 bytes of their digests agree.
    """
    digest = entries["digest"]
    order = np.lexsort((entries["row"], ~entries["id"] if largest else entries["id"], entries["unknown"],
                        digest[:, 3], digest[:, 2], digest[:, 1], digest[:, 0]))
    entries = entries[order]
    first = np.flatnonzero(np.append(True, (entries["digest"][1:] != entries["digest"][:-1]).any(1))[:len(entries)])
    merged = entries[first]
    if len(first):
        merged["size"] = np.add.reduceat(entries["size"], first)
    return merged


def copy_groups(docs: DataFrame, largest: bool = True, with_document: bool = False) -> DataFrame:
    """Groups of rows with exactly the same text; null counts as empty.

    Returns one row per input row: doc_id, keep_id (doc_id of the row that stays), group_size, kept and
    text_sha256. The row with the largest doc_id stays, or with the smallest if ``largest`` is false. Rows
    without an id stay only if no other row has their text. Of rows that also share the id, one stays.
    ``with_document`` adds the input row as the struct ``document``, so ``kept`` rows give the deduplicated
    table. An empty table gives an empty result.
    """
    document = [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")] if with_document else []
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                              F.unhex(F.sha2(text_bytes(), 256)).alias("digest"), *document), "digests")
    total = rows.count()
    spans = total // RUN_ROWS + 1
    width = np.uint64((1 << 64) // spans + 1) if spans > 1 else None

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, held = TaskContext.get().partitionId(), []

        def flush() -> pa.RecordBatch:
            entries = merge_runs(np.concatenate(held), largest)
            span = entries["digest"][:, 0] // width if width else np.zeros(len(entries), np.uint64)
            cuts = np.flatnonzero(np.diff(span)) + 1
            parts = np.split(entries, cuts)
            return pa.RecordBatch.from_arrays(
                [pa.array(span[np.append(0, cuts)].astype(np.int64)), pa.array([run] * len(parts), pa.int64()),
                 pa.array([part.tobytes() for part in parts], pa.binary())], ["span", "run", "entries"])

        for batch in batches:
            entries = np.zeros(batch.num_rows, ENTRY)
            entries["digest"] = np.frombuffer(b"".join(batch.column("digest").to_pylist()), "<u8").reshape(-1, 4)
            entries["unknown"] = batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
            entries["id"] = batch.column("doc_id").fill_null(0).to_numpy()
            entries["row"], entries["size"] = batch.column("row").to_numpy(), 1
            held.append(entries)
            if sum(map(len, held)) >= RUN_ROWS:
                yield flush()
                held = []
        if sum(map(len, held)):
            yield flush()

    def merge(table: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(table.column("entries").to_pylist()), ENTRY)
        return pa.table({"span": table.column("span")[:1], "run": table.column("run")[:1],
                         "entries": pa.array([merge_runs(entries, largest).tobytes()], pa.binary())})

    runs = stored(rows.select("doc_id", "row", "digest").mapInArrow(sort_runs, RUN_SCHEMA), "digest-runs")
    last = runs.agg(F.max("run")).first()[0] or 0
    while True:
        last //= FAN_IN
        runs = runs.withColumn("run", F.expr(f"run div {FAN_IN}")).groupBy("span", "run").applyInArrow(merge, RUN_SCHEMA)
        if not last:
            break

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("entries").to_pylist():
                entries = np.frombuffer(data, ENTRY)
                entries = entries[entries["size"] > 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d.tobytes() for d in entries["digest"]], pa.binary()),
                     pa.array(entries["id"], mask=entries["unknown"] > 0), pa.array(entries["row"]), pa.array(entries["size"])],
                    ["digest", "keep_id", "keep_row", "group_size"])

    groups = stored(runs.mapInArrow(copies, "digest binary, keep_id long, keep_row long, group_size long"), "copy-groups")
    # At most HOT_SHARE groups can hold that share of all rows each, so this side is always small.
    hot = F.broadcast(groups.where(F.col("group_size") * HOT_SHARE >= total))
    found = rows.join(hot, "digest").unionByName(
        rows.join(hot.select("digest"), "digest", "left_anti").join(
            groups.where(F.col("group_size") * HOT_SHARE < total), "digest", "left"))
    alone = F.col("group_size").isNull()
    return found.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), *(["document"] if with_document else []))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents under ``root``; of each group the largest doc_id stays."""
    return copy_groups(read_documents(spark, root))
