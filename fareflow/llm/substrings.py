"""Remove passages of 35 or more words that occur anywhere else in the corpus.

Equal windows of 35 words have the same anchor, the eight-word run with the smallest hash inside them.
Stretches of windows around one anchor are therefore dealt by that anchor into shards. Stretches whose
anchor is unique are done, and so are equal stretches. The others go into a compressed FM-index per
shard, where backward search over a wavelet matrix finds how far each stretch matches elsewhere.

An anchor can be part of a passage that a large share of all documents holds, each time between other
words. Its stretches would overfill one task, so their windows are counted one by one, by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.common import flat, gram_hashes, mixed, read_documents, stored, text_bytes, word_hashes

WINDOW = 35
ANCHOR = 8
REACH = WINDOW - ANCHOR + 1  # anchor places in a window
BUCKET_TEXT = 16 << 20       # bytes of text per bucket of anchors
SHARD_WORDS = 1_500_000      # words in one FM-index
TASK_STRETCHES = 1_000_000   # stretches that one task takes
BASE = 0x9E3779B97F4A7C15


def run_hashes(hashes: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash of each run of ``length`` word hashes from ``first`` on."""
    power = np.full(len(hashes) + 1, BASE, np.uint64)
    inverse = np.full(len(hashes) + 1, pow(BASE, -1, 1 << 64), np.uint64)
    power[0] = inverse[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes) * np.cumprod(power)[:-1])])
    return mixed((sums[first + length] - sums[first]) * np.cumprod(inverse)[first] + length.astype(np.uint64))


def stretches(words: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: anchor hash, content hash, first window, number of windows."""
    count = len(words) - WINDOW + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0, np.int32)
    hashes = word_hashes(words)
    grams = gram_hashes(hashes, ANCHOR)
    place, width = np.arange(len(grams)), 1
    while width < REACH:  # leftmost smallest gram of ever longer runs
        step = min(width, REACH - width)
        left, right = place[:-step], place[step:]
        place, width = np.where(grams[right] < grams[left], right, left), width + step
    first = np.flatnonzero(np.diff(place, prepend=-1))
    size = np.diff(first, append=count)
    content = run_hashes(hashes, first, size + WINDOW - 1)
    return grams[place[first]], content, first.astype(np.int32), size.astype(np.int32)


class WordIndex:
    """FM-index of a word sequence: its Burrows-Wheeler transform in a wavelet matrix of packed bits.

    Suffixes are ordered by their first 64 words, which serves patterns up to that length.
    """

    def __init__(self, text: np.ndarray) -> None:
        rank, size = text.astype(np.int64), len(text)
        for step in (1, 2, 4, 8, 16, 32):
            later = np.zeros(size, np.int64)
            later[:-step] = rank[step:] + 1
            pair = rank << 32 | later
            order = np.argsort(pair)
            rank = np.empty(size, np.int64)
            rank[order] = np.cumsum(np.diff(pair[order], prepend=pair[order[0]]) != 0)
        sequence = text[order - 1]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (sequence >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]]).astype(np.int32)
            self.levels.append((bit, packed, before, size - int(ones.sum())))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])
        self.offset = self.starts[:-1] - self._walk(np.arange(len(self.starts) - 1), np.zeros(len(self.starts) - 1, np.int64))

    def _walk(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            block = place >> 6
            mask = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(packed[block] & mask)
            place = np.where(word >> bit & 1, zeros + ones, place - ones)
        return place

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the patterns with ``word`` put in front."""
        both = self._walk(np.concatenate([word, word]), np.concatenate([low, high])) + np.tile(self.offset[word], 2)
        return both[:len(word)], both[len(word):]


def matched_windows(index: WordIndex, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Matching statistics of stretches ``text[start:end]``: (stretch, first window, windows) found twice or more.

    Each stretch is read from the right. A match is followed left as far as it goes, which settles all windows
    inside it. The next search ends where the first unsettled window does.
    """
    which, right, left = np.arange(len(starts)), ends.copy(), ends - 1
    low, high = index.starts[text[left]], index.starts[text[left] + 1]
    found = []
    while len(which):
        more = left > starts[which]
        word = text[np.where(more, left - 1, left)]
        next_low, next_high = index.extend(word, low, high)
        more &= next_high - next_low > 1
        left, low, high = left - more, np.where(more, next_low, low), np.where(more, next_high, high)
        done = ~more
        if done.any():
            length = right[done] - left[done]
            hit = length >= WINDOW
            found.append(np.stack([which[done][hit], (left[done] - starts[which[done]])[hit], length[hit] - WINDOW + 1]))
            # After a match the window before it comes next, after a miss the one that ends a word earlier.
            right[done] = np.where(hit, left[done] + WINDOW - 1, right[done] - 1)
            left[done] = right[done] - 1
            low[done], high[done] = index.starts[text[left[done]]], index.starts[text[left[done]] + 1]
            open_ = right - starts[which] >= WINDOW
            which, right, left, low, high = (x[open_] for x in (which, right, left, low, high))
    return tuple(np.concatenate(found, axis=1)) if found else (np.empty(0, np.int64),) * 3


def _table(**columns) -> pa.Table:
    return pa.table({name: pa.array(values) for name, values in columns.items()})


PACKED = {"anchor": np.uint64, "content": np.uint64, "key": np.int64, "first": np.int32, "size": np.int32}


def _packed(docs: DataFrame, buckets: int) -> DataFrame:
    """The stretches of all texts, dealt into buckets by anchor and packed as one row per batch and bucket."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [stretches(text.split()) for text in batch.column(1).to_pylist()]
            if not parts:
                continue
            anchor, content, first, size = (np.concatenate(x) for x in zip(*parts, strict=True))
            key = np.repeat(batch.column(0).to_numpy(), [len(x[0]) for x in parts])
            bucket = (mixed(anchor) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            bucket, cuts, count = np.unique(bucket[order], return_index=True, return_counts=True)
            packed = [[x.tobytes() for x in np.split(array[order], cuts[1:])] for array in (anchor, content, key, first, size)]
            yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(count), *(pa.array(x[:len(bucket)], pa.binary()) for x in packed)],
                                             ["bucket", "stretches", *PACKED])

    return docs.mapInArrow(send, "bucket long, stretches long, " + ", ".join(f"{n} binary" for n in PACKED))


def _unpacked(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [flat((np.frombuffer(x, PACKED[n]) for x in table.column(n).to_pylist()), PACKED[n]) for n in names]


def _met(packed: DataFrame) -> DataFrame:
    """Stretches whose anchor occurs again: key (of the text), first, size, anchor and state.

    State 0: all windows are repeated. State 1: a copy of such a stretch for the index. State 2: the stretch
    occurs once and is to be looked up.
    """
    def meet(table: pa.Table) -> pa.Table:
        anchor, content, key, first, size = _unpacked(table, *PACKED)
        order = np.lexsort((content, anchor))
        anchor, content, key, first, size = (x[order] for x in (anchor, content, key, first, size))
        new_anchor = np.diff(anchor, prepend=~anchor[:1]) != 0
        new = new_anchor | (np.diff(content, prepend=~content[:1]) != 0)
        copies = np.bincount(np.cumsum(new) - 1)[np.cumsum(new) - 1]
        kinds = np.bincount(np.cumsum(new_anchor) - 1, weights=new)[np.cumsum(new_anchor) - 1]
        chosen = [np.flatnonzero(x) for x in (copies > 1, (copies > 1) & new & (kinds > 1), (copies == 1) & (kinds > 1))]
        rows = np.concatenate(chosen)
        return _table(key=key[rows], first=first[rows], size=size[rows], anchor=anchor[rows].view(np.int64),
                      state=np.repeat(np.arange(3, dtype=np.int32), [len(x) for x in chosen]))

    return packed.groupBy("bucket").applyInArrow(meet, "key long, first int, size int, anchor long, state int")


def _counted(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """Windows (key, first, size) of the asked stretches that occur twice or more among them.

    Every window is a row of its own, so Spark can spread one anchor, and even one window, over many tasks.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, windows = [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                firsts.append(np.concatenate([np.arange(s["first"], s["first"] + s["size"]) for s in spans]))
                windows.append(run_hashes(word_hashes(text.split()), firsts[-1], np.full(len(firsts[-1]), WINDOW)))
            key = np.repeat(batch.column(0).to_numpy(), [len(x) for x in firsts])
            yield pa.RecordBatch.from_arrays([pa.array(flat(windows).view(np.int64)), pa.array(key), pa.array(
                flat(firsts, np.int64).astype(np.int32))], ["window", "key", "first"])

    # Stored, so that Spark knows its size: when it is small, the texts need no shuffle.
    spans = stored(asked.groupBy("key").agg(F.collect_set(F.struct("first", "size")).alias("spans")), "spans")
    windows = stored(docs.join(spans, "key").select("key", "text", "spans").mapInArrow(
        cut, "window long, key long, first int"), "windows")
    repeated = stored(windows.groupBy("window").count().where("count > 1").select("window"), "repeated-windows")
    return windows.join(repeated, "window", "left_semi").select("key", "first", F.lit(1).alias("size"))


def _looked_up(docs: DataFrame, asked: DataFrame, shards: int) -> DataFrame:
    """Windows (key, first, size) of the asked stretches that the FM-index of their shard holds twice.

    A stretch with copies is needed once, so each task passes over texts that it has had before.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        had = set()
        for batch in batches:
            at, text = [], []
            for key, words, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key in had:
                    continue
                had.add(key)
                words = words.split()
                at += [(key, s["first"], s["state"], s["shard"]) for s in spans]
                text += [b" ".join(words[s["first"]:s["first"] + s["size"] + WINDOW - 1]) for s in spans]
            columns = [pa.array(x, t) for x, t in zip(list(zip(*at, strict=True)) or [[]] * 4, (pa.int64(), pa.int32(), pa.int32(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(text, pa.binary())], ["key", "first", "state", "shard", "words"])

    def search(table: pa.Table) -> pa.Table:
        numbers: dict[bytes, int] = {}
        text, ends = [], []
        for words in table.column("words").to_pylist():
            text += [numbers.setdefault(word, len(numbers) + 1) for word in words.split()]
            ends.append(len(text))
            text.append(0)
        text, ends = np.array(text, np.int64), np.array(ends)
        starts = np.concatenate([[0], ends[:-1] + 1])
        asks = np.flatnonzero(table.column("state").to_numpy() == 2)
        which, window, size = matched_windows(WordIndex(text), text, starts[asks], ends[asks])
        key, first = (table.column(c).to_numpy()[asks][which] for c in ("key", "first"))
        return _table(key=key, first=(first + window).astype(np.int32), size=size.astype(np.int32))

    spans = stored(asked.groupBy("key").agg(F.collect_list(F.struct(
        "first", "size", "state", F.pmod("anchor", F.lit(shards)).alias("shard"))).alias("spans")), "asked-spans")
    return docs.join(spans, "key").select("key", "text", "spans").mapInArrow(
        cut, "key long, first int, state int, shard long, words binary").groupBy("shard").applyInArrow(
        search, "key long, first int, size int")


def remove_repeats(docs: DataFrame, task_stretches: int = TASK_STRETCHES, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Texts without the words of any 35-word window that also starts anywhere else, in any document.

    Words are compared unchanged. Windows are judged on the input, so no copy stays. Returns one row per input
    row: doc_id, n_words, n_removed and kept (the words left, joined by one space, as UTF-8 bytes). Null and
    empty texts have no words. Texts under 35 words keep all. ``task_stretches`` and ``shard_words`` bound what
    one task holds and do not change the result.
    """
    texts = docs.select(F.xxhash64("text").alias("key"), text_bytes().alias("text"))
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packed = stored(_packed(texts, max(1, ceil(volume / BUCKET_TEXT))), "stretches")
    full = stored(packed.groupBy("bucket").agg(F.sum("stretches").alias("stretches")).where(
        F.col("stretches") > task_stretches).select("bucket"), "full-buckets")
    found = stored(_met(packed.join(full, "bucket", "left_anti")), "repeats")
    asked = found.where("state > 0")
    per_anchor = asked.groupBy("anchor").agg(F.sum(F.col("size") + WINDOW).alias("words"))
    common = stored(per_anchor.where(F.col("words") > shard_words).select("anchor"), "common-anchors")
    rare = asked.join(common, "anchor", "left_anti")
    words = rare.agg(F.sum(F.col("size") + WINDOW)).first()[0] or 0

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _unpacked(batch, "key", "first", "size")], ["key", "first", "size"])

    crowded = packed.join(full, "bucket", "left_semi").mapInArrow(unpack, "key long, first int, size int").union(
        asked.join(common, "anchor", "left_semi").select("key", "first", "size"))
    repeated = found.where("state = 0").select("key", "first", "size").union(
        _looked_up(texts, rare, max(1, ceil(words / shard_words)))).union(_counted(texts, crowded))
    # Stored, because Spark splits a much copied text over several tasks only in a join of plain tables.
    spans = stored(repeated.groupBy("key").agg(F.collect_set(F.struct("first", "size")).alias("spans")), "repeat-spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = text.split()
                total = len(words)
                if found:
                    edge = np.zeros(total + 1, np.int64)
                    np.add.at(edge, [s["first"] for s in found], 1)
                    np.add.at(edge, [s["first"] + s["size"] + WINDOW - 1 for s in found], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                rows.append((total, total - len(words), b" ".join(words)))
            columns = [pa.array(x, t) for x, t in zip(list(zip(*rows, strict=True)) or [[]] * 3,
                                                      (pa.int64(), pa.int64(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_removed", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("key"), text_bytes().alias("text")).join(
        spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, f"doc_id {id_type}, n_words long, n_removed long, kept binary")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document under ``root`` without repeated passages, as counts and a digest."""
    return remove_repeats(read_documents(spark, root)).select("doc_id", "n_words", "n_removed",
                                                              F.sha2("kept", 256).alias("kept_sha256"))
