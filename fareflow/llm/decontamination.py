"""Find benchmark passages and parts of them in documents, also with small edits.

A passage is looked for as a whole and as overlapping parts, each with its own number of edits. One of m bytes that occurs with at most k edits still shares m + 1 - q(k + 1) of its q-grams with
the document, all within k diagonals of each other. Grams are counted in overlapping diagonal bands,
and only bands that reach this number are aligned. A replaced word costs at most its length and q - 1 grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from fareflow.llm.common import mixed, read_documents, text_bytes
from fareflow.sources.tables import read_table

Q = 8
EDIT_SHARE = 0.06
LEAST_BYTES = 32
WORD_BYTES = 16
PART_BYTES = (61, 49, 33)  # the lengths that keep the most grams for their edits
LEAST_PART, LONG_PART = 40, 80
PHRASE_BYTES = 24
COMMON_PHRASE = 4
STRIDE = 64
TABLE_BITS = 20
BLOCK_BYTES = 8 << 20
PIECE = 1 << 20

Match = tuple[int, int, int, int]


def part_size(size: int) -> int:
    """Bytes of a passage's parts. They start a quarter apart, so half a passage or 80 bytes hold a whole part."""
    return min(size, next((part for part in PART_BYTES if part <= 2 * size // 5), PART_BYTES[-1]))


def least_part(size: int) -> int:
    """Bytes of a passage that must stand in a text to count: half of it and 40, or 80 of a long one."""
    return min(LONG_PART, max(LEAST_PART, size // 2))


def normal(text: bytes) -> bytes:
    """ASCII letters in lower case and single spaces between words."""
    return b" ".join(text.lower().split())


def grams(text: bytes) -> np.ndarray:
    """Every run of eight bytes as one number, without copying the text."""
    return np.ndarray((max(0, len(text) - Q + 1),), "<u8", text, strides=(1,))


def slots(values: np.ndarray) -> np.ndarray:
    return (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


def edits_within(passage: bytes, region: bytes, most: int) -> tuple[int, int] | None:
    """Fewest edits, and the end in ``region``, of an occurrence of ``passage`` anywhere in it.

    None above ``most`` edits. The region is no wider than the band of diagonals under test.
    """
    at = region.find(passage)
    if at >= 0:
        return 0, at + len(passage)
    target = np.frombuffer(region, np.uint8)
    steps = np.arange(len(target) + 1)
    row = np.zeros(len(target) + 1, np.int64)
    for done, byte in enumerate(passage, 1):
        moved = np.minimum(row[:-1] + (target != byte), row[1:] + 1)
        # A gap in the passage costs one per byte: a running minimum of cost less position.
        row = np.minimum.accumulate(np.concatenate([[done], moved]) - steps) + steps
        if row.min() > most:
            return None
    return (int(row.min()), int(row.argmin())) if row.min() <= most else None


def common_wording(passages: list[bytes]) -> list[np.ndarray]:
    """For each passage, which of its bytes are wording that several different passages share.

    Phrases like "which of the following is true" open many questions and say nothing about one of them.
    """
    number = {text: i for i, text in enumerate(dict.fromkeys(passages))}
    values = [grams(text) for text in number]
    phrases = [mixed(v[:len(v) - 16] + mixed(v[8:len(v) - 8] + mixed(v[16:]))) if len(v) > 16 else v[:0] for v in values]
    held, texts = np.unique(np.concatenate([np.unique(p) for p in phrases]), return_counts=True)
    held, marks = held[texts >= COMMON_PHRASE], []
    for text, found in zip(number, phrases, strict=True):
        starts, steps = np.flatnonzero(np.isin(found, held)), np.zeros(len(text) + 1, np.int64)
        np.add.at(steps, starts, 1)
        np.add.at(steps, starts + PHRASE_BYTES, -1)
        marks.append(np.cumsum(steps)[:-1] > 0)
    return [marks[number[text]] for text in passages]


def same_start(one: bytes, other: bytes) -> int:
    """How many bytes two strings have in common from their start."""
    size = min(len(one), len(other))
    differ = np.flatnonzero(np.frombuffer(one, np.uint8, size) != np.frombuffer(other, np.uint8, size))
    return int(differ[0]) if len(differ) else size


@dataclass(frozen=True)
class PassageIndex:
    """The q-grams of a bounded block of benchmark passages."""

    ids: list
    passages: list[bytes]
    common: list[np.ndarray]
    share: float
    edits: np.ndarray
    whole: np.ndarray
    needed: np.ndarray
    table: np.ndarray
    grams: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray
    density: int

    def find(self, text: bytes) -> list[Match]:
        """(passage number, start, end, edits) of every place in a normalised text that holds a passage or parts of it."""
        found: set[Match] = set()
        for begin in range(0, max(1, len(text)), PIECE):  # pieces overlap by the longest region
            piece = text[begin:begin + PIECE + 2 * max(map(len, self.passages)) + STRIDE]
            for number, low, high, shared in self._bands(piece):
                at = begin + max(0, low)
                for size, end, edits in self._matches(number, piece[max(0, low):high], shared):
                    found.add((number, max(0, at + end - size), at + end, edits))
        places: dict[int, list[Match]] = {}
        for match in sorted(found, key=lambda m: (m[1] - m[2], m[3], m)):  # neighbouring bands find a place twice
            kept = places.setdefault(match[0], [])
            if all(match[2] <= start or end <= match[1] for _, start, end, _ in kept):
                kept.append(match)
        return sorted(match for kept in places.values() for match in kept)

    def _matches(self, number: int, region: bytes, shared: np.ndarray) -> list[tuple[int, int, int]]:
        """(size, end, edits) of the whole passage in ``region``, or else of each stretch of parts found there.

        ``shared`` holds the places in the passage of the q-grams that it shares with the region.
        """
        passage = self.passages[number]
        whole = len(shared) >= self.whole[number] and edits_within(passage, region, int(self.edits[number]))
        if whole and 2 * whole[0] <= np.count_nonzero(~self.common[number]):  # the edits leave its own wording
            return [(len(passage), whole[1], whole[0])]
        size = part_size(len(passage))
        most = int(size * self.share)
        shared = np.sort(shared)
        stretches: list[list[int]] = []
        for start in sorted({*range(0, len(passage) - size, size // 4), len(passage) - size}):
            first, last = np.searchsorted(shared, [start, start + size - Q + 1])
            if last - first >= size + 1 - Q * (most + 1) and edits_within(passage[start:start + size], region, most):
                if stretches and start <= stretches[-1][1]:
                    stretches[-1][1] = start + size
                else:
                    stretches.append([start, start + size])
        return [match for start, stop in stretches for match in self._part(number, region, start, stop)]

    def _part(self, number: int, region: bytes, start: int, stop: int) -> Iterator[tuple[int, int, int]]:
        """The stretch ``start`` to ``stop`` of a passage, with the equal bytes on both sides, if that is enough of it."""
        passage = self.passages[number]
        match = edits_within(passage[start:stop], region, stop - start)
        if match:
            edits, end = match
            after = same_start(passage[stop:], region[end:])
            begins = [max(0, end - (stop - start) + moved) for moved in range(-edits, edits + 1)]
            before = max(same_start(passage[:start][::-1], region[:begin][::-1]) for begin in begins)
            if np.count_nonzero(~self.common[number][start - before:stop + after]) >= least_part(len(passage)):
                yield before + stop - start + after, end + after, edits

    def _bands(self, text: bytes) -> Iterator[tuple[int, int, int, np.ndarray]]:
        values = grams(text)
        if not len(values):
            return
        hits = self.table[slots(values)]
        blocks = np.add.reduceat(hits, np.arange(0, len(hits), STRIDE), dtype=np.int64)
        pairs = blocks + np.append(blocks[1:], 0)  # holds any stretch of one stride
        dense = np.flatnonzero(pairs >= self.density)
        if not len(dense):
            return
        near = np.zeros(len(blocks) + 1, bool)
        near[dense] = near[dense + 1] = True
        wide = near.copy()  # the stretch may lie anywhere in a longer passage
        reach = -(-2 * max(map(len, self.passages)) // STRIDE)
        marks = np.cumsum(np.concatenate([np.zeros(reach + 1, np.int64), near, np.zeros(reach, np.int64)]))
        wide = (marks[2 * reach + 1:] - marks[:len(marks) - 2 * reach - 1])[:len(blocks)] > 0
        places = np.flatnonzero(hits & np.repeat(wide, STRIDE)[:len(hits)])
        first = np.searchsorted(self.grams, values[places], "left")
        count = np.searchsorted(self.grams, values[places], "right") - first
        places, entry = np.repeat(places, count), np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        owners, diagonals = self.owners[entry], places - self.offsets[entry]
        width = self.edits[owners] + 1
        band = diagonals // width
        # Bands are two widths wide and overlap by one, so k neighbouring diagonals share a band.
        lowest = band.min(initial=0) - 1
        span = int(band.max(initial=0) - lowest + 1)
        keys = owners * span + band - lowest
        keys, counts = np.unique(np.concatenate([keys, keys - 1]), return_counts=True)
        enough = counts >= self.needed[keys // span]
        for number, at in zip((keys[enough] // span).tolist(), (keys[enough] % span + lowest).tolist(), strict=True):
            step = int(self.edits[number]) + 1
            inside = (owners == number) & (band >= at) & (band <= at + 1)
            yield number, at * step - step, (at + 3) * step + len(self.passages[number]), self.offsets[entry[inside]]


def build_index(rows: list[tuple[object, bytes]], share: float = EDIT_SHARE) -> PassageIndex | None:
    """Index passages given as (id, normalised text); None if no passage is long enough."""
    rows = [(key, text) for key, text in rows if len(text) >= LEAST_BYTES]
    if not rows:
        return None
    sizes = np.array([len(text) for _, text in rows])
    few = np.minimum((sizes * share).astype(np.int64), (sizes - Q) // Q - 1).clip(0)
    word = np.minimum(WORD_BYTES, sizes // 4)
    edits = np.maximum(few, word)
    parts = np.array([part_size(size) for size in sizes.tolist()])
    part_edits = (parts * share).astype(np.int64)
    # Bytes in the text, and grams left, of a passage with few edits or a replaced word, and of a part.
    ways = [(sizes + few, sizes + 1 - Q * (few + 1)), (sizes + word, sizes + 2 - 2 * Q - word),
            (parts + part_edits, parts + 1 - Q * (part_edits + 1))]
    whole = np.minimum(ways[0][1], ways[1][1]).clip(1)
    needed = np.minimum(whole, ways[2][1])
    values = np.concatenate([grams(text) for _, text in rows])
    counts = sizes - Q + 1
    owners = np.repeat(np.arange(len(rows)), counts)
    offsets = np.arange(len(values)) - np.repeat(np.cumsum(counts) - counts, counts)
    order = np.argsort(values, kind="stable")
    table = np.zeros(1 << TABLE_BITS, bool)
    table[slots(values)] = True
    # A match touches so many blocks, cut into pairs, and one pair holds at least its part of the grams.
    density = min(int((-(-left // -(-(-(-(length + STRIDE) // STRIDE)) // 2))).min()) for length, left in ways)
    return PassageIndex([key for key, _ in rows], [text for _, text in rows], common_wording([text for _, text in rows]), share, edits, whole, needed,
                        table, values[order], owners[order], offsets[order], max(1, density))


def passage_indexes(benchmark: DataFrame, block: int = BLOCK_BYTES) -> Iterator[PassageIndex]:
    """Indexes over the benchmark in blocks of bounded size. Null and very short passages are left out."""
    rows, size = [], 0
    for row in benchmark.select("item_id", text_bytes().alias("text")).toLocalIterator():
        rows.append((row["item_id"], normal(bytes(row["text"]))))
        size += len(rows[-1][1])
        if size >= block:
            yield from filter(None, [build_index(rows)])
            rows, size = [], 0
    yield from filter(None, [build_index(rows)])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark passage found in ``docs``, whole or in part.

    A whole passage may have edits in up to 6 % of its bytes, or one replaced word. A part counts from half
    of the passage and 40 bytes, or from 80 bytes of a long one, with edits in up to 6 % of it. Phrases that
    four or more different passages share don't add to a part.
    Texts are compared in lower case and with single spaces. Returns one row per document, item and
    place: doc_id, item_id, start, end (bytes of the normalised text) and edits. A document without
    leaks has no row. Repeated rows give repeated matches, and an empty table on either side gives none. Null texts match nothing, and passages under 32 bytes are not looked for.
    The documents are read once per 8 MB of benchmark text.
    """
    id_type, item_type = (t.schema[c].dataType for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {id_type.simpleString()}, item_id {item_type.simpleString()}, start long, end long, edits int"

    def search(index: PassageIndex):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(i, *match) for i, text in enumerate(batch.column(1).to_pylist()) if text
                        for match in index.find(normal(text))]
                if rows:
                    at, items, starts, ends, edits = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at)), pa.array([index.ids[i] for i in items]),
                         pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(edits, pa.int32())],
                        ["doc_id", "item_id", "start", "end", "edits"])
        return docs.selectExpr("doc_id", "cast(text AS binary) AS text").mapInArrow(scan, schema)

    found = [search(index) for index in passage_indexes(benchmark)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of ``docs`` that hold no benchmark passage or part of one, with their own columns."""
    def clean(index: PassageIndex):
        @pandas_udf("boolean")
        def without(texts: pd.Series) -> pd.Series:
            return texts.map(lambda text: not index.find(normal(text))).astype(bool)
        return without

    for index in passage_indexes(benchmark):
        docs = docs.where(clean(index)(text_bytes()))
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Passages of the benchmark under ``root`` found in its documents."""
    return find_leaks(read_documents(spark, root), read_table(spark, root, "benchmark")).select(
        "doc_id", "item_id", "start", "end", F.col("edits"))
