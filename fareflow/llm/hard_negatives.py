"""Mine hard negatives for contrastive training with R-trees over the vectors.

A hard negative has another label than its anchor but scores nearly as high as a true match. Vectors are
sorted into tiles, tile by tile packed into leaves, and every leaf keeps the smallest and largest value of
each coordinate. These bounds give an interval for the inner product of an anchor with any vector of the
leaf. Leaves are searched from the highest possible score down, until none can change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.common import stored

SCALE = 256
EVERY = 100
POSITIVES = 5
NEGATIVES = 5
WINDOW = (80, 100)
LEAF_ROWS = 256
PAGE_ROWS = 8192
BLOCK_QUERIES = 2048
SAMPLE_ROWS = 32768
MOST_SPLITS = 9
LIMIT = (1 << 62) - 1  # the sum of two such products still fits 64 bits


def pack_leaves(values: np.ndarray, leaf_rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """Sort-tile-recursive packing: row numbers of each leaf.

    Rows are sorted by the widest coordinate and cut into slabs, each slab by the next coordinate, and so on.
    """
    leaves = [np.arange(len(values))]
    wide = np.argsort(-np.ptp(values, axis=0), kind="stable") if len(values) else []
    for done, coordinate in enumerate(wide):
        if max(map(len, leaves)) <= leaf_rows:
            break
        parts = []
        for rows in leaves:
            pages = ceil(len(rows) / leaf_rows)
            slabs = ceil(round(pages ** (1 / (len(wide) - done)), 9))
            rows = rows[np.argsort(values[rows, coordinate], kind="stable")]
            size = leaf_rows * ceil(pages / slabs)
            parts += [rows[i:i + size] for i in range(0, len(rows), size)]
        leaves = parts
    return leaves


def products(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, held just within plus or minus 2 to the 62."""
    largest = [max(int(x.max()), -int(x.min())) if x.size else 0 for x in (rows, others)]
    if largest[0] * largest[1] * rows.shape[1] < 1 << 53:
        return (rows.astype(float) @ others.T.astype(float)).astype(np.int64)
    return np.clip(rows.astype(object) @ others.T.astype(object), -LIMIT, LIMIT).astype(np.int64)


class Tree:
    """Vectors packed into leaves, with the bounds of every leaf."""

    def __init__(self, values: np.ndarray) -> None:
        leaves = pack_leaves(values)
        self.rows = np.concatenate(leaves)
        self.values = values[self.rows]
        self.ends = np.cumsum([len(leaf) for leaf in leaves])
        self.starts = self.ends - [len(leaf) for leaf in leaves]
        self.leaf = np.repeat(np.arange(len(leaves)), self.ends - self.starts)
        self.low, self.high = (f.reduceat(self.values, self.starts) for f in (np.minimum, np.maximum))

    def intervals(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner product of each query with each leaf."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        ends = products(up, self.low), products(down, self.high), products(up, self.high), products(down, self.low)
        return ends[0] + ends[1], ends[2] + ends[3]


class Search:
    """One query on a tree. Scores of a leaf are computed once, when a search first opens it."""

    def __init__(self, tree: Tree, query: np.ndarray, least: np.ndarray, most: np.ndarray) -> None:
        self.tree, self.query, self.least, self.most = tree, query[None, :], least, most
        self.scores, self.scored = np.zeros(len(tree.rows), np.int64), np.zeros(len(least), bool)

    def best(self, allowed: np.ndarray, names: np.ndarray, wanted: int, low: int, high: int) -> np.ndarray:
        """Positions of the first ``wanted`` allowed vectors scoring ``low`` to ``high``, by score, then name."""
        reach = np.minimum(self.most, high)
        queue = np.flatnonzero((self.most >= low) & (self.least <= high))
        queue = queue[np.argsort(-reach[queue], kind="stable")]
        opened, found, step = np.zeros(len(reach), bool), np.empty(0, np.int64), 1
        while len(queue):
            for leaf in queue[:step]:
                opened[leaf] = True
                if not self.scored[leaf]:
                    part = slice(self.tree.starts[leaf], self.tree.ends[leaf])
                    self.scores[part], self.scored[leaf] = products(self.tree.values[part], self.query)[:, 0], True
            queue, step = queue[step:], step * 2
            found = np.flatnonzero(opened[self.tree.leaf] & allowed & (self.scores >= low) & (self.scores <= high))
            if len(found) >= wanted:
                last = np.partition(self.scores[found], -wanted)[-wanted]
                found = found[self.scores[found] >= last]
                queue = queue[reach[queue] >= last]
        return found[np.lexsort((names[found], -self.scores[found]))][:wanted]


def _coordinates(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _paged(points: DataFrame, dimensions: int, count: int) -> tuple[DataFrame, int]:
    """``points`` with a page number each, and how many pages there are.

    Pages follow nested halves of the widest coordinates, fitted on about 32,768 rows. A half that holds
    more than a page, as many equal vectors do, is spread over several pages.
    """
    splits = min(MOST_SPLITS, ceil(log2(max(1, count / PAGE_ROWS))))
    share = max(1, count // SAMPLE_ROWS)
    sample = points.where(F.pmod(F.xxhash64("row"), F.lit(share)) == 0).select("values").toArrow()
    sample = _coordinates(sample.column(0)) if sample.num_rows else np.zeros((1, dimensions), np.int64)
    wide = np.argsort(-sample.std(axis=0), kind="stable")[np.arange(splits) % max(1, dimensions)]
    cuts, place = np.zeros((1 << splits) - 1), np.zeros(len(sample), np.int64)
    for coordinate in wide:
        for node in np.unique(place):
            cuts[node] = np.median(sample[place == node, coordinate])
        place = 2 * place + 1 + (sample[:, coordinate] > cuts[place])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, node = _coordinates(pa.chunked_array([batch.column("values")])), np.zeros(batch.num_rows, np.int64)
            for coordinate in wide:
                node = 2 * node + 1 + (values[:, coordinate] > cuts[node])
            yield batch.append_column("tile", pa.array(node - len(cuts)))

    tiled = stored(points.mapInArrow(assign, f"{_ddl(points)}, tile long"), "tiles")
    held = {r["tile"]: ceil(r["count"] / PAGE_ROWS) for r in tiled.groupBy("tile").count().collect()}  # 512 rows at most
    pages = [held.get(tile, 0) for tile in range(1 << splits)]
    first = np.cumsum([0, *pages]).tolist()
    page = F.array(*map(F.lit, first))[F.col("tile").cast("int")] + F.pmod(
        F.xxhash64("row"), F.array(*map(F.lit, pages))[F.col("tile").cast("int")])
    return tiled.withColumn("page", page.cast("int")).drop("tile"), first[-1]


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def _nearest(points: DataFrame, pages: int, queries: DataFrame, blocks: int, same_label: bool, wanted: int) -> DataFrame:
    """Best ``wanted`` vectors for each query and each of its windows (low, high).

    Every page of vectors meets every block of queries in a task of its own. Returns anchor, high, row,
    vec_id, score and rank.
    """
    windows = "windows array<struct<low: long, high: long>>"
    met = points.select("page", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "row", "vec_id", "label", "values",
                        F.lit(None).cast(windows.split(" ", 1)[1]).alias("windows")).union(
        queries.select(F.explode(F.sequence(F.lit(0), F.lit(pages - 1))), F.pmod(F.hash("row"), F.lit(blocks)), "row", "vec_id",
                       "label", "values", "windows"))

    def search(table: pa.Table) -> pa.Table:
        asked = table.column("windows").is_valid().to_numpy()
        row, name, label = (table.column(c).to_numpy() for c in ("row", "vec_id", "label"))
        values = _coordinates(table.column("values"))
        out: dict[str, list] = {c: [] for c in ("anchor", "high", "row", "vec_id", "score")}
        if asked.any() and not asked.all():
            tree = Tree(values[~asked])
            rows, names, labels = (x[~asked][tree.rows] for x in (row, name, label))
            tie = np.empty(len(rows), np.int64)
            tie[np.lexsort((rows, names))] = np.arange(len(rows))
            least, most = tree.intervals(values[asked])
            wanted_windows = table.column("windows").filter(pa.array(asked)).to_pylist()
            for i, at in enumerate(np.flatnonzero(asked)):
                one = Search(tree, values[at], least[i], most[i])
                allowed = ((labels == label[at]) == same_label) & (rows != row[at])
                for window in wanted_windows[i]:
                    best = one.best(allowed, tie, wanted, window["low"], window["high"])
                    for column, found in (("anchor", np.full(len(best), row[at])), ("high", np.full(len(best), window["high"])),
                                          ("row", rows[best]), ("vec_id", names[best]), ("score", one.scores[best])):
                        out[column].append(found)
        return pa.table({c: np.concatenate(parts).astype(np.int64) if parts else np.empty(0, np.int64) for c, parts in out.items()})

    found = met.groupBy("page", "block").applyInArrow(search, "anchor long, high long, row long, vec_id long, score long")
    order = Window.partitionBy("anchor", "high").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def hard_negatives(vectors: DataFrame, every: int = EVERY, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW) -> DataFrame:
    """Vectors of other labels that score nearly as high with an anchor as its best matches do.

    Each component becomes floor(256 * component), so scores are whole numbers and the same everywhere.
    Anchors are the rows whose vec_id ``every`` divides. An anchor's positives are its best ``positives`` other rows
    of the same label. For each positive, the best ``negatives`` rows of other labels are returned that score within
    ``window`` percent of it. Higher scores come first, then smaller vec_ids. Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.

    Rows with a null id, label, vector or component, or a component that is not finite, take no part.
    Vectors of different length are not compared. Rows that share an id count as different rows. An empty
    table, or one without anchors, gives an empty result.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    points = stored(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad)
                    .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
                            F.col("label").cast("long").alias("label"),
                            F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("values")), "vectors")
    result = vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                      "positive_score long, negative_score long")
    sizes = points.groupBy(F.size("values").alias("size")).agg(
        F.count("*").alias("rows"), F.count_if(F.col("vec_id") % every == 0).alias("anchors")).where("anchors > 0 AND size > 0").collect()
    for size, count, anchors in sizes:
        paged, pages = _paged(points.where(F.size("values") == size), size, count)
        blocks = ceil(anchors / BLOCK_QUERIES)
        queries = paged.where(F.col("vec_id") % every == 0).drop("page")
        anywhere = F.array(F.struct(F.lit(-LIMIT).alias("low"), F.lit(LIMIT).alias("high")))
        matches = stored(_nearest(paged, pages, queries.withColumn("windows", anywhere), blocks, True, positives).select(
            "anchor", F.col("vec_id").alias("positive_id"), F.col("row").alias("positive"), F.col("score").alias("high")), "matches")
        # 80 and 100 percent of a score, rounded inwards: window[0] * score <= 100 * negative <= window[1] * score.
        low = F.ceil(F.col("high").cast("decimal(20,0)") * window[0] / 100).cast("long")
        high = F.floor(F.col("high").cast("decimal(20,0)") * window[1] / 100).cast("long")
        matches = matches.withColumns({"low": low, "top": high})
        asked = queries.join(matches.groupBy(F.col("anchor").alias("row")).agg(
            F.collect_set(F.struct("low", F.col("top").alias("high"))).alias("windows")), "row")
        found = _nearest(paged, pages, asked, blocks, False, negatives).select(
            "anchor", F.col("high").alias("top"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
        result = result.union(matches.join(found, ["anchor", "top"]).join(
            queries.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor").select(
            "anchor_id", "positive_id", "rank", "negative_id", F.col("high").alias("positive_score"), "negative_score"))
    return result
