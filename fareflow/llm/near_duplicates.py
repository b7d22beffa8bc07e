"""Group documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The join is exact. Two similar sets must share several of their smallest hashes, so each set only
sends such a prefix. Among the shared prefix tokens, rare ones are indexed alone and frequent ones in
pairs, with prefixes long enough that similar sets meet in at least one index entry. Sets that meet are
then compared whole, in blocks, and links are followed to connected groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.common import (components, flat, gram_hashes, local_components, mixed, read_documents, stored, text_key,
                                 word_hashes)

SHINGLE = 5
PERCENT = 80
FREQUENT = 64           # sets sharing a token from which it is indexed in pairs
HOT_SHARE = 1 << 17     # a token above 1 / HOT_SHARE of all prefix tokens is dealt by set, not by token
BUCKET_TOKENS = 2_000_000
CELL_TOKENS = 4_000_000
CELL_SETS = 1024
FILTER_BITS = 23


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct five-word runs, of all words as one run if there are fewer."""
    words = word_hashes(text.lower().split())
    return np.unique(gram_hashes(words, min(SHINGLE, len(words)))) if len(words) else np.empty(0, np.uint64)


def set_id(tokens: np.ndarray) -> int:
    """Identity of a token set as a signed 64-bit number."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(tokens.tobytes())).astype(np.int64))


def _spare(size: int) -> int:
    return max(1, size // 10)


def prefix(tokens: np.ndarray) -> np.ndarray:
    """The smallest hashes of a set, of which every similar set shares at least ``shared_floor``."""
    size = len(tokens)
    needed = -(-size * PERCENT // 100)
    return tokens[:min(size, size - needed + _spare(size))]


def shared_floor(size: int) -> int:
    """Prefix tokens that a set of this size surely shares with any similar one."""
    return _spare(-(-size * PERCENT // 100))


def index_entries(size: int, tokens: np.ndarray, sharers: np.ndarray) -> np.ndarray:
    """Index entries of a set, given its prefix tokens that other sets have too.

    Two similar sets have ``floor`` of these tokens in common. In order of frequency, single tokens
    cover one token each. Frequent tokens fall into classes by hash, and pairs within a class cover all
    but one token of it. Once all but ``floor`` - 1 tokens are covered, similar sets share an entry.
    """
    floor = shared_floor(size)
    reach = len(tokens) - floor + 1
    if reach <= 0:
        return np.empty(0, np.uint64)
    tokens = tokens[np.lexsort((tokens, sharers))]
    rare = min(reach, int((sharers <= FREQUENT).sum()))
    entries = [mixed(tokens[:rare])]
    if rare < reach:
        if floor <= 2:  # the smallest sets cannot spare a token, so their frequent tokens stand alone as well
            entries.append(mixed(tokens[rare:reach]))
        if floor >= 2:
            classes = 1 << ((floor - 1).bit_length() - 1)
            # A similar set may be of half as many classes, so both numbers are indexed.
            entries += [_pairs(tokens[rare:], reach - rare, n) for n in {classes, max(1, classes // 2)}]
    return np.unique(np.concatenate(entries))


def _pairs(tokens: np.ndarray, reach: int, classes: int) -> np.ndarray:
    kind = mixed(tokens) & np.uint64(classes - 1)
    order = np.argsort(kind, kind="stable")
    place = np.empty(len(tokens), np.int64)  # how many tokens of the same class come before
    starts = np.searchsorted(kind[order], kind[order], "left")
    place[order] = np.arange(len(tokens)) - starts
    end = int(np.searchsorted(np.cumsum(place > 0), reach)) + 1
    kept, kind = tokens[:end], kind[:end]
    order = np.argsort(kind, kind="stable")
    kept, kind = kept[order], kind[order]
    pairs, step = [], 1
    while step < len(kept):
        same = kind[step:] == kind[:-step]
        if not same.any():
            break
        left, right = kept[:-step][same], kept[step:][same]
        pairs.append(mixed(np.minimum(left, right) + mixed(np.maximum(left, right) ^ np.uint64(classes))))
        step += 1
    return flat(pairs)


def _rows(columns: dict[str, tuple[object, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns.values()], list(columns))


def _bytes(array: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    return [part.tobytes() for part in np.split(array, cuts)]


def shingled(docs: DataFrame) -> DataFrame:
    """Stored sets of all documents: doc_id, key_a, key_b, n_shingles, set_id and, once a batch, frequent tokens."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, seen = [], [], {}
            for text in batch.column(3).to_pylist():
                tokens = shingle_set(text or b"")
                sizes.append(len(tokens))
                ids.append(set_id(tokens) if len(tokens) else None)
                if len(tokens):
                    seen[ids[-1]] = prefix(tokens)
            heads = [None] * len(ids)
            tokens, counts = np.unique(flat(seen.values()), return_counts=True)
            often = counts >= max(8, counts.sum() // (HOT_SHARE // 4))
            if often.any():
                heads[0] = tokens[often].tobytes()
            number = [None] * len(ids)
            if often.any():
                number[0] = counts[often].astype(np.int64).tobytes()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(heads, pa.binary()),
                 pa.array(number, pa.binary())], ["doc_id", "key_a", "key_b", "n_shingles", "set_id", "heads", "counts"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", *text_key("doc_id", "text"), F.col("text").cast("binary")).mapInArrow(
        scan, f"doc_id {id_type}, key_a long, key_b long, n_shingles long, set_id long, heads binary, counts binary"),
        "shingled")


def hot_tokens(sets: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens above a fixed share of all prefix tokens, with their counts. There are at most HOT_SHARE."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _rows({name: (flat((np.frombuffer(x, np.int64) for x in batch.column(i).to_pylist()), np.int64), pa.int64())
                         for i, name in enumerate(("token", "n"))})

    rows = sets.where("heads IS NOT NULL").select("heads", "counts").mapInArrow(unpack, "token long, n long").groupBy(
        "token").agg(F.sum("n").alias("n")).where(F.col("n") * HOT_SHARE >= max(total, 1)).orderBy("token").toArrow()
    tokens, counts = (rows.column(c).to_numpy() for c in ("token", "n"))
    order = np.argsort(tokens.view(np.uint64))
    return tokens.view(np.uint64)[order], counts[order]


def shared_tokens(docs: DataFrame, hot: tuple[np.ndarray, np.ndarray], buckets: int) -> DataFrame:
    """Prefix tokens that several sets have: set_id, token and sharers (how many sets).

    Tokens travel packed by bucket. A hot token is dealt by set instead, as its count is known already.
    """
    hot_ids, hot_counts = hot

    def place(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(hot_ids, tokens)
        at[at == len(hot_ids)] = 0
        return (hot_ids[at] == tokens if len(hot_ids) else np.zeros(len(tokens), bool)), at

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {}
            for text in batch.column(0).to_pylist():
                tokens = shingle_set(text or b"")
                if len(tokens):
                    seen[set_id(tokens)] = prefix(tokens)
            if not seen:
                continue
            tokens = flat(seen.values())
            owners = np.repeat(np.fromiter(seen, np.int64, len(seen)), [len(x) for x in seen.values()])
            is_hot, _ = place(tokens)
            bucket = (mixed(np.where(is_hot, owners.view(np.uint64), tokens)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            names, cuts = np.unique(bucket[order], return_index=True)
            yield _rows({"bucket": (names, pa.int64()), "tokens": (_bytes(tokens[order], cuts[1:]), pa.binary()),
                         "owners": (_bytes(owners[order], cuts[1:]), pa.binary())})

    def count(table: pa.Table) -> pa.Table:
        tokens, owners = (flat(np.frombuffer(x, t) for x in table.column(c).to_pylist())
                          for c, t in (("tokens", np.uint64), ("owners", np.int64)))
        order = np.lexsort((owners, tokens))
        tokens, owners = tokens[order], owners[order]
        new = np.ones(len(tokens), bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (owners[1:] != owners[:-1])
        tokens, owners = tokens[new], owners[new]
        _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        is_hot, at = place(tokens)
        sharers = np.where(is_hot, hot_counts[at] + FREQUENT, counts[inverse]) if len(hot_ids) else counts[inverse]
        keep = sharers > 1
        return pa.table({"set_id": owners[keep], "token": tokens[keep].view(np.int64), "sharers": sharers[keep]})

    return docs.select(F.col("text").cast("binary")).mapInArrow(send, "bucket long, tokens binary, owners binary").groupBy(
        "bucket").applyInArrow(count, "set_id long, token long, sharers long")


def indexed(shared: DataFrame, sizes: DataFrame) -> DataFrame:
    """Index entries (entry, set_id) of every set that shares enough prefix tokens to have a similar one."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, owners = [], []
            for owner, size, tokens, sharers in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = index_entries(size, np.array(tokens, np.int64).view(np.uint64), np.array(sharers))
                entries.append(found)
                owners.append(np.full(len(found), owner))
            yield _rows({"entry": (flat(entries).view(np.int64), pa.int64()), "set_id": (flat(owners, np.int64), pa.int64())})

    whole = shared.groupBy("set_id").agg(F.collect_list(F.struct("token", "sharers")).alias("t")).join(sizes, "set_id")
    return whole.where(F.size("t") >= F.greatest(F.lit(1), F.floor(F.col("n_shingles") * PERCENT / 1000))).select(
        "set_id", "n_shingles", "t.token", "t.sharers").mapInArrow(scan, "entry long, set_id long")


def meetings(entries: DataFrame) -> DataFrame:
    """Links (a, b) from every set to the smallest one of each index entry that it shares, each link once.

    ``frequent`` says whether they meet in an entry of more than FREQUENT sets.
    """
    lowest = entries.groupBy("entry").agg(F.min("set_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    return entries.join(lowest, "entry").groupBy(F.col("set_id").alias("a"), "b").agg((F.max("n") > FREQUENT).alias("frequent"))


def chunk_counts(families: DataFrame) -> DataFrame:
    """Into how many chunks each family is cut, so that two of them fit in memory, and the tokens sent for it."""
    chunks = F.ceil(F.greatest(F.sum("n_shingles") / CELL_TOKENS, F.count("*") / CELL_SETS)).cast("int")
    return families.groupBy("component").agg(chunks.alias("chunks"), (F.sum("n_shingles") * chunks).alias("sent"))


def _paired_chunks(families: DataFrame, counts: DataFrame) -> DataFrame:
    """Cells in which every two chunks of a family meet: node, cell."""
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    return families.join(counts, "component").withColumn("chunk", chunk).select(
        "node", "component", "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")).select(
        "node", F.xxhash64("component", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("cell"))


def _entry_cells(entries: DataFrame, members: DataFrame, links: DataFrame, sizes: DataFrame) -> DataFrame:
    """Cells of the sets ``members`` that share an index entry: node, cell. ``links`` are their ``meetings``.

    The sets of an entry are of one family, so the smallest of them tells whether the entry is needed.
    The few sets of a rare entry are a cell of their own. Sets that meet in frequent entries form families,
    which are cut into chunks. A rare entry within one such family needs no cell.
    """
    crowds = stored(components(links.where("frequent").select("a", "b")).join(sizes, "node"), "set-crowds")
    rare = entries.groupBy("entry").agg(F.min("set_id").alias("set_id"), F.count("*").alias("n")).where(
        F.col("n").between(2, FREQUENT)).join(members, "set_id", "left_semi")
    few = entries.join(rare, "entry", "left_semi").groupBy("entry").agg(
        F.sort_array(F.collect_list("set_id")).alias("sets")).select("sets").distinct()
    few = stored(few.select(F.xxhash64("sets").alias("cell"), F.explode("sets").alias("node")).join(
        crowds.select("node", "component"), "node", "left"), "rare-entries")
    apart = few.groupBy("cell").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                    F.count_if(F.col("component").isNull()).alias("free")).where("free > 0 OR low < high")
    return _paired_chunks(crowds, chunk_counts(crowds)).union(few.join(apart, "cell", "left_semi").select("node", "cell"))


def comparison_cells(entries: DataFrame, sizes: DataFrame) -> DataFrame:
    """Which sets to compare with each other: node, cell, key and n_shingles. Sets with a common index entry share a cell.

    Sets linked by common entries form a family, and a small family is one cell. A large family may be a chain
    of unrelated pages, each sharing some text with the next. It is cut into cells by index entry, or into
    chunks of which every two meet, whichever sends fewer tokens. So the copies of a set don't grow with its family.
    """
    sizes = sizes.withColumnRenamed("set_id", "node")
    links = stored(meetings(entries), "set-meetings")
    families = stored(components(links.select("a", "b")).join(sizes, "node"), "set-families")
    counts = stored(chunk_counts(families), "family-chunks")
    large = counts.where("chunks > 1")
    if large.isEmpty():
        cells = _paired_chunks(families, counts)
    else:
        members = families.join(large, "component", "left_semi").select(F.col("node").alias("set_id"))
        met = links.join(members.withColumnRenamed("set_id", "a"), "a", "left_semi")
        finer = stored(_entry_cells(entries, members, met, sizes).join(families, "node"), "entry-cells")
        chosen = stored(finer.groupBy("component").agg(F.sum("n_shingles").alias("finer")).join(large, "component").where(
            "finer < sent").select("component"), "finer-families")
        cells = _paired_chunks(families, counts.join(chosen, "component", "left_anti")).union(
            finer.join(chosen, "component", "left_semi").select("node", "cell"))
    return stored(cells.join(sizes, "node"), "set-cells")


def set_links(docs: DataFrame, cells: DataFrame) -> DataFrame:
    """Links (a, b) that connect the similar sets of each cell, after comparing whole sets.

    Each cell returns the links of a spanning forest only. Only one text of each set is read: a fixed-size
    filter finds it, and what passes the filter wrongly finds no cell.
    """
    low = (1 << FILTER_BITS) - 1
    words = cells.groupBy(F.shiftright(F.col("key").bitwiseAND(low), 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(key & 31 AS int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy().astype(np.uint32)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column(0).to_numpy() & low
            chosen = batch.column(1).filter(pa.array((bits[key >> 5] >> (key & 31).astype(np.uint32) & 1).astype(bool)))
            found = {set_id(tokens): tokens.tobytes() for tokens in map(shingle_set, filter(None, chosen.to_pylist()))}
            yield _rows({"node": (list(found), pa.int64()), "tokens": (list(found.values()), pa.binary())})

    total = cells.agg(F.sum("n_shingles")).first()[0] or 0  # a set counts once for each of its cells
    part = F.pmod(F.xxhash64("cell"), F.lit(max(1, ceil(total / (CELL_TOKENS // 4)))))
    sets = docs.select(text_key("doc_id", "text")[0], F.col("text").cast("binary")).mapInArrow(send, "node long, tokens binary")
    return sets.join(cells.select("node", "cell"), "node").withColumn("part", part).groupBy("part").applyInArrow(
        _compare, "a long, b long")


def _compare(table: pa.Table) -> pa.Table:
    cells: dict[int, dict[int, bytes]] = {}
    for cell, node, tokens in zip(*(table.column(c).to_pylist() for c in ("cell", "node", "tokens")), strict=True):
        cells.setdefault(cell, {})[node] = tokens
    left, right = [], []
    for found in cells.values():
        nodes = np.fromiter(found, np.int64, len(found))
        root = local_components(len(nodes), *similar([np.frombuffer(x, np.uint64) for x in found.values()]))
        linked = root != np.arange(len(nodes))
        left.append(nodes[linked])
        right.append(nodes[root[linked]])
    return pa.table({"a": flat(left, np.int64), "b": flat(right, np.int64)})


def _common_overlap(row: np.ndarray, column: np.ndarray, count: int) -> np.ndarray:
    overlap, columns = np.zeros((count, count), np.float32), int(column[-1]) + 1 if len(column) else 0
    width = max(256, 4_000_000 // count)
    for start in range(0, columns, width):
        low, high = np.searchsorted(column, [start, start + width])
        block = np.zeros((count, min(width, columns - start)), np.float32)
        block[row[low:high], column[low:high] - start] = 1
        overlap += block @ block.T
    return overlap


def similar(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of sets with the required similarity, from exact overlaps."""
    sizes = np.array([len(x) for x in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    kept = counts[column] > 1  # a token of one set adds to no overlap
    row, column = row[kept], (np.cumsum(counts > 1) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    # Tokens of many sets are multiplied as a matrix, the pairs of the others are counted one by one.
    count = len(sets)
    shared = np.bincount(column)
    common = shared >= max(4, count // 16)
    overlap = _common_overlap(row[common[column]], (np.cumsum(common) - 1)[column[common[column]]], count)
    row, column = row[~common[column]], column[~common[column]]
    for step in range(1, int(shared[~common].max(initial=1))):
        same = column[step:] == column[:-step]
        if not same.any():
            break
        pairs, times = np.unique(row[:-step][same] * count + row[step:][same], return_counts=True)
        overlap.reshape(-1)[pairs] += times
    union = sizes[:, None] + sizes[None, :] - overlap
    return np.nonzero(np.triu(100 * overlap >= PERCENT * union, 1))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group near duplicates: doc_id, key_a, key_b (the row's id and text), n_shingles and component_id.

    Two documents link when 100 times the shared shingles is at least 80 times all their shingles, over
    words in lower case (A to Z only). component_id is the smallest doc_id reachable by links. A null or
    empty text links with nothing and keeps its own id. One row per input row, repeated rows included.
    Identical sets are compared once, so large groups of copies cost no more than one of them.
    """
    rows = shingled(docs)
    sizes = stored(rows.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.first("n_shingles").alias("n_shingles"), F.min("key_a").alias("key")), "set-sizes")
    total = int((sizes.agg(F.sum("n_shingles")).first()[0] or 0) * 0.3)
    shared = shared_tokens(docs, hot_tokens(rows, total), max(1, ceil(total / BUCKET_TOKENS)))
    entries = stored(indexed(shared, sizes), "set-index")
    links = stored(set_links(docs, comparison_cells(entries, sizes)), "set-links")
    groups = components(links).withColumnRenamed("node", "set_id")

    grouped = rows.drop("heads", "counts").join(groups, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    lowest = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(lowest, "component", "left").select(
        "doc_id", "key_a", "key_b", "n_shingles", "component",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with its own columns.

    Documents without words are groups of their own, so only repeated rows of them go. Null ids come last.
    """
    groups = duplicate_groups(docs)
    chosen = groups.where("component IS NOT NULL").groupBy("component").agg(F.min(F.struct(
        F.col("doc_id").isNull(), "doc_id", "key_a", "key_b")).alias("kept")).select("kept.key_a", "kept.key_b")
    chosen = chosen.union(groups.where("component IS NULL").select("key_a", "key_b").distinct())
    keyed = docs.select(F.struct("*").alias("row"), *text_key("doc_id", "text"))
    return keyed.join(chosen, ["key_a", "key_b"], "left_semi").dropDuplicates(["key_a", "key_b"]).select("row.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents under ``root``."""
    return duplicate_groups(read_documents(spark, root)).select("doc_id", "n_shingles", "component_id")
