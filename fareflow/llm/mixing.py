"""Mix sources to target weights by weighted fair queueing.

Every source sends its documents, in shuffled order and as often as repeats are allowed, into one
queue. A document's virtual finish time is its source's words up to and including it, divided by
the source's target. The mix takes documents by that time until the total budget is spent, so at
any cut each source is within about one document of its share.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.common import WORD_PATTERN, read_documents, running_total, stored, text_key

WEIGHT_CYCLE = (5.0, 2.0, 1.0)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
BUCKETS = 1024


def capped_targets(sizes: list[int], weights: list[float], budget: float, repeats: int) -> list[float]:
    """Share ``budget`` by weight; no target exceeds ``repeats`` times its size, the rest is reshared."""
    targets, open_ = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size and weights[i] > 0]
    left = min(budget, float(repeats * sum(sizes[i] for i in open_)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= repeats * sizes[i]]
        for i in full or open_:
            targets[i] = float(repeats * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def mix_plan(docs: DataFrame, weights: dict[str | None, float] | None = None, budget_share: float = BUDGET_SHARE,
             repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """Decide how many times the mix takes each document.

    ``weights`` maps each source to its weight, and sources not named get none. Without it, sources
    in code-point order, null last, weigh 5, 2, 1, repeating. The budget is ``budget_share`` times
    the words of all documents.

    Returns one row per input row: doc_id, source, size (words; null text has none), source_size,
    target, copies, taken (size times copies) and key_a, key_b, which identify the row's id and text.
    The order depends on id and text only, so reruns agree and identical rows are interchangeable.
    Documents without words are never taken. An empty table gives an empty plan. The driver holds
    one number per source, as the weights do.
    """
    spark = docs.sparkSession
    rows = stored(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        *text_key("doc_id", "text")).withColumn("spread", F.xxhash64(F.lit(seed), "key_a", "key_b")), "mix-sizes")
    totals = sorted(((r["source"], r["n"]) for r in rows.groupBy("source").agg(F.sum("size").alias("n")).collect()),
                    key=lambda x: (x[0] is None, x[0] or ""))
    shares = [WEIGHT_CYCLE[i % len(WEIGHT_CYCLE)] if weights is None else weights.get(name, 0.0)
              for i, (name, _) in enumerate(totals)]
    budget = budget_share * sum(n for _, n in totals)
    targets = capped_targets([n for _, n in totals], shares, budget, repeats)
    table = spark.createDataFrame(pa.table({
        "source_no": pa.array(range(len(totals)), pa.int32()), "name": pa.array([name for name, _ in totals], pa.string()),
        "source_size": pa.array([n for _, n in totals], pa.int64()), "target": pa.array(targets, pa.float64())}))

    queue = rows.join(table, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn(
        "bucket", F.shiftright("spread", 54))
    queue = stored(running_total(queue, ["source_no"], "bucket", ["spread", "key_a", "key_b"], "size", "served"),
                   "mix-queue")
    finish = [(F.col("served") + i * F.col("source_size")) / F.col("target") for i in range(repeats)]
    cut = _cut(queue.where("size > 0 AND target > 0").select("size", F.explode(F.array(*finish)).alias("finish")), budget)
    copies = sum((F.when((F.col("size") > 0) & (F.col("target") > 0) & (f <= cut), 1).otherwise(0) for f in finish),
                 F.lit(0))
    return queue.withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size")).select(
        "doc_id", "source", "size", "source_size", "target", "copies", "taken", "key_a", "key_b")


def _cut(queue: DataFrame, budget: float) -> float:
    """The last virtual time up to which the queue's words stay within the budget.

    Time is cut into ranges. Their sums show the range where the budget ends, and only that range
    is sorted.
    """
    ranges = queue.withColumn("range", F.floor(4096 * F.col("finish") / (1 + F.col("finish"))))
    sums = sorted((r["range"], r["n"]) for r in ranges.groupBy("range").agg(F.sum("size").alias("n")).collect())
    spent, last = 0, None
    for last, n in sums:
        if spent + n > budget:
            break
        spent += n
    else:
        return float("inf")
    times = ranges.where(F.col("range") == last).groupBy("range", "finish").agg(F.sum("size").alias("size"))
    total = F.sum("size").over(Window.partitionBy("range").orderBy("finish"))
    end = times.withColumn("total", total + spent).where(F.col("total") <= budget).agg(F.max("finish")).first()[0]
    # Nothing of this range fits: the mix ends with the range before it.
    return end if end is not None else last / (4096 - last) * (1 - 1e-15)


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as ``mix_plan`` takes it, with its own columns."""
    # Rows with the same id, text and source are told apart by number, so that each gets its own share.
    same = Window.partitionBy("key_a", "key_b", "source_key")
    plan = mix_plan(docs, **options).withColumn("source_key", F.xxhash64("source", F.col("source").isNull()))
    plan = plan.withColumn("number", F.row_number().over(same.orderBy(F.desc("copies")))).where("copies > 0")
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("source", F.col("source").isNull()).alias("source_key"),
                        *text_key("doc_id", "text")).withColumn("number", F.row_number().over(same.orderBy(F.xxhash64("row"))))
    return keyed.join(plan.select("key_a", "key_b", "source_key", "number", "copies"), ["key_a", "key_b", "source_key", "number"]).select(
        "row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mixed_source_words(spark: SparkSession, root: str) -> DataFrame:
    """Words the mix takes of each document under ``root``, beside its source's size and target."""
    return mix_plan(read_documents(spark, root)).select("doc_id", "size", "source_size", "target",
                                                        F.col("taken").cast("long").alias("taken"))
