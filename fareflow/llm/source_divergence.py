"""Audit how far the word use of each source departs from the other sources of its language.

Terms are counted in blocks of text. Terms of up to eight bytes are packed into one 64-bit word and terms
of up to sixteen into two; they are radix-sorted and counted as runs. Longer terms are sorted as bytes on
their own. Spark adds up the counts, drops rare terms and compares the sources.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.common import read_documents, stored, text_bytes

# Terms are runs of ASCII letters and characters beyond ASCII. Everything else becomes a zero byte.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256))
LEAST_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
BLOCK_BYTES = 1 << 24
BUCKET_TERMS = 4096
BLOCK_SOURCES = 256


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """Stable order of keys made of 64-bit ``words``, least significant first, by passes over 16 bits."""
    order = np.arange(len(words[0]))
    for word in words:
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]  # a radix sort for 16-bit values
    return order


def count_terms(texts: list[bytes], groups: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Terms of ``texts`` with their groups, occurrences and documents, in parts. ``groups`` must not decrease."""
    data = b"\0".join(texts).translate(FOLD) + bytes(16)
    letters = np.frombuffer(data, np.uint8) > 0
    edges = np.flatnonzero(letters[1:] != letters[:-1]) + 1
    edges = np.append(0, edges) if letters[0] else edges
    start, size = edges[::2], edges[1::2] - edges[::2]
    # Terms and the gaps between them as one array over the same bytes: term k is item 2 k.
    pieces = pa.Array.from_buffers(pa.large_binary(), max(0, len(edges) - 1), [None, pa.py_buffer(edges), pa.py_buffer(data)])
    document = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), start, "right")
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # the eight bytes from every position

    for low, high in ((0, 8), (8, 16), (16, None)):
        picked = np.flatnonzero((size > low) & (size <= high if high else True))
        if not len(picked):
            continue
        at, length = start[picked], size[picked]
        if high:
            words = [eight[at + skip] for skip in range(0, high, 8)]
            words[-1] &= ~np.uint64(0) >> (np.uint64(8) * (high - length).astype(np.uint64))
            order = radix_order(words)
            changed = np.logical_or.reduce([word[order][1:] != word[order][:-1] for word in words])
        else:
            terms = [data[a:a + n] for a, n in zip(at.tolist(), length.tolist(), strict=True)]
            order = np.array(sorted(range(len(terms)), key=terms.__getitem__))
            changed = np.array([terms[a] != terms[b] for a, b in zip(order[1:], order[:-1], strict=True)], bool)
        owner = document[picked][order]
        new_run = np.append(True, changed | (groups[owner[1:]] != groups[owner[:-1]]))
        new_document = new_run | np.append(True, owner[1:] != owner[:-1])
        first = np.flatnonzero(new_run)
        counts, documents = np.diff(np.append(first, len(order))), np.add.reduceat(new_document.astype(np.int64), first)
        yield pieces.take(pa.array(2 * picked[order[first]])), groups[owner[first]], counts, documents


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True))
        texts = batch.column("text")
        rows = sorted(range(len(names)), key=names.__getitem__)
        while rows:
            taken, held = [], 0
            while rows and held < BLOCK_BYTES:
                taken.append(rows.pop())
                held += len(texts[taken[-1]].as_buffer())
            taken.reverse()
            known = sorted({names[r] for r in taken})
            number = {name: i for i, name in enumerate(known)}
            langs, sources = (pa.array(names, pa.string()) for names in zip(*known, strict=True))
            none = np.zeros(len(known), np.int64)  # groups without terms count too
            parts = count_terms([texts[r].as_py() for r in taken], np.array([number[names[r]] for r in taken]))
            for term, group, count, documents in chain([(pa.array([b""] * len(known)), np.arange(len(known)), none, none)], parts):
                group = pa.array(group)
                yield pa.RecordBatch.from_arrays(
                    [langs.take(group), sources.take(group), term.cast(pa.binary()), pa.array(count), pa.array(documents)],
                    ["lang", "source", "term", "count", "documents"])


def _share(count: Column, total: str) -> Column:
    """Smoothed share of a term in billionths, as a whole number and exact for any count."""
    part = F.lit(SCALE).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(20,0)")
    return 1 + F.call_function("div", part, (F.col(total) + SMOOTHING * F.col("terms")).cast("decimal(20,0)"))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def divergence(docs: DataFrame) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    A language keeps the terms found in at least 30 of its documents. Shares are smoothed and counted in
    billionths, with whole numbers throughout. Returns lang, source, part, item, value and rank (from 1 per
    source and part, larger values first, then by item):

    * part ``pair``: one row for every other source of the language, with the summed differences of the
      shares of all kept terms (0 if none is kept);
    * part ``term``: up to 50 terms that the source uses more than its language does, with the difference.

    Null texts, languages and sources count as empty. Sources without terms are compared like any other.
    Repeated rows count each time. An empty table gives an empty result.
    """
    counts = stored(docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
                                text_bytes().alias("text"))
                    .mapInArrow(_count_batches, "lang string, source string, term binary, count long, documents long")
                    .groupBy("lang", "source", F.col("term").cast("string").alias("term"))
                    .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")), "term-counts")
    terms = counts.where("term <> ''").groupBy("lang", "term").agg(
        F.sum("count").alias("everywhere"), F.sum("documents").alias("documents")).where(F.col("documents") >= LEAST_DOCUMENTS)
    terms = stored(terms.drop("documents"), "kept-terms")
    kept = stored(counts.drop("documents").join(terms, ["lang", "term"]), "kept-counts")

    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("everywhere").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = counts.where("term = ''").select("lang", "source").join(langs, "lang", "left").join(
        totals, ["lang", "source"], "left").na.fill(0, ["terms", "lang_total", "total"])
    sources = stored(sources.select(
        "*", (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("number"),
        F.when(F.col("terms") > 0, _share(F.lit(0), "total")).otherwise(0).alias("unused")), "sources")
    shares = stored(kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "number", "terms", "term", "unused", _share(F.col("count"), "total").alias("share"),
        _share(F.col("everywhere"), "lang_total").alias("usual")), "term-shares")

    apart = shares.where("share > usual").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    names = sources.select("lang", "number", "source", "unused", "terms")
    pairs = _pair_sums(shares, sources).join(names.withColumnRenamed("number", "a"), ["lang", "a"]).join(
        names.select("lang", F.col("number").alias("b"), F.col("source").alias("item"), F.col("unused").alias("other")), ["lang", "b"])
    pairs = pairs.withColumn("value", F.col("value") + (F.col("terms") - F.col("seen")) * F.abs(F.col("unused") - F.col("other")))
    both = pairs.select("lang", "source", "item", "value").union(pairs.select("lang", "item", "source", "value"))
    return _ranked(both, "pair").union(_ranked(apart, "term").where(F.col("rank") <= TOP_TERMS))


def _pair_sums(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """Summed share differences (lang, a, b, value) of source numbers a < b over the ``seen`` terms.

    Each task compares two blocks of sources over one bucket of terms. Terms that neither block uses are
    left out of ``seen``.
    """
    buckets = F.ceil(F.col("terms") / BUCKET_TERMS).cast("int")
    rows = shares.select("lang", "number", "term", "share", F.pmod(F.hash("term"), buckets).alias("bucket")).union(
        sources.select("lang", "number", F.lit(None), "unused", F.explode(F.sequence(F.lit(0), F.greatest(buckets, F.lit(1)) - 1))))
    blocks = sources.groupBy("lang").agg(F.floor(F.max("number") / BLOCK_SOURCES).cast("int").alias("last"))
    block = F.floor(F.col("number") / BLOCK_SOURCES).cast("int")
    cut = rows.join(blocks, "lang").select("*", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("other")).select(
        "lang", "bucket", F.least(block, "other").alias("i"), F.greatest(block, "other").alias("j"), "number", "term", "share")

    def compare(table: pa.Table) -> pa.Table:
        number, share = table.column("number").to_numpy(), table.column("share").to_numpy()
        coded = table.column("term").combine_chunks().dictionary_encode()
        known, column = coded.is_valid().to_numpy(zero_copy_only=False), coded.indices.fill_null(0).to_numpy()
        source = np.unique(number)
        row = np.searchsorted(source, number)
        unused = np.zeros(len(source), np.int64)
        unused[row[~known]] = share[~known]
        grid = np.repeat(unused[:, None], len(coded.dictionary), axis=1)
        grid[row[known], column[known]] = share[known]
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        first, second = (np.flatnonzero(source // BLOCK_SOURCES == block) for block in (i, j))
        a, b, value = [], [], []
        for one in first:
            others = second[second > one]
            a.append(np.repeat(source[one], len(others)))
            b.append(source[others])
            value.append(np.abs(grid[others] - grid[one]).sum(1))
        sums = {n: np.concatenate(part).astype(np.int64) for n, part in (("a", a), ("b", b), ("value", value))}
        return pa.table({"lang": pa.array([table.column("lang")[0].as_py()] * len(sums["a"]), pa.string()), **sums,
                         "seen": np.full(len(sums["a"]), grid.shape[1], np.int64)})

    return cut.groupBy("lang", "bucket", "i", "j").applyInArrow(
        compare, "lang string, a long, b long, value long, seen long").groupBy("lang", "a", "b").agg(
        F.sum("value").alias("value"), F.sum("seen").alias("seen"))


def document_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Divergence of the sources of all documents under ``root``."""
    return divergence(read_documents(spark, root))
