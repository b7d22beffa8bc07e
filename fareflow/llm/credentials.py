"""Find credentials in text: known shapes, and random strings that a tokenizer cannot compress.

A tokenizer's vocabulary holds frequent letter runs, so ordinary words take few tokens. A random key
falls apart into tokens of one or two characters. Long strings with a low number of characters per
token are reported, also inside longer strings, unless they are digests or identifiers.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from fareflow.llm.common import read_documents

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "random")
LEAST_ASSIGN, LEAST_ACCESS, LEAST_HEX, LEAST_RANDOM = 6, 20, 24, 20

OPAQUE = re.compile(r"[A-Za-z0-9+/_=-]+")
# Hexadecimal digests of common lengths, UUIDs and plain numbers.
KNOWN = re.compile(
    r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9_/+=-]+)")
# The same inside a longer string, where they end at a character other than a letter or digit.
KNOWN_PART = re.compile(
    r"(?<![A-Za-z0-9])(?:(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{128}|[0-9a-f]{96}|[0-9a-f]{64}"
    r"|[0-9a-f]{56}|[0-9a-f]{40}|[0-9a-f]{32})|[0-9][0-9_/+=-]{7,})(?![A-Za-z0-9])")
MOST_CHARS_PER_TOKEN = 1.75
LONG_WORD = 6
MOST_WIDENED = 64
TOKEN_BLOCK = 1000

VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Span = tuple[int, int, int]


def read_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The tokenizer whose ranks lie in the tiktoken file ``vocabulary``."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_sizes(value: str, encoding: tiktoken.Encoding) -> list[int]:
    """Length of each token of an ASCII string. Long strings are encoded in blocks."""
    return [len(token) for i in range(0, len(value), TOKEN_BLOCK)
            for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(value[i:i + TOKEN_BLOCK]))]


def outside(start: int, end: int, taken: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of ``start`` to ``end``, long enough for a random string, that no span of ``taken`` touches."""
    for low, high in sorted(taken):
        if low < end and start < high:
            if low - start >= LEAST_RANDOM:
                yield start, low
            start = max(start, high)
    if end - start >= LEAST_RANDOM:
        yield start, end


def random_parts(value: str, encoding: tiktoken.Encoding) -> Iterator[tuple[int, int]]:
    """Stretches of ``value`` with few characters per token: all of it, or else the most random ones in it.

    Each token adds the limit less its length to a running sum. A stretch runs from where the sum starts to
    rise to its highest point, and ends once the sum has fallen back to nothing or by a long word from there.
    It then loses separators at its ends and gains the letters and digits around it, up to 64 on each side.
    """
    sizes = token_sizes(value, encoding)
    if len(value) <= MOST_CHARS_PER_TOKEN * len(sizes):
        yield 0, len(value)
        return
    at = start = end = done = 0
    total = best = 0.0
    for size in [*sizes, len(value) + LEAST_RANDOM]:  # the last one closes an open stretch
        total += MOST_CHARS_PER_TOKEN - size
        at += size
        if total > best:
            best, end = total, at
        elif total <= 0 or best - total > LONG_WORD:
            if end - start >= LEAST_RANDOM // 2:
                low, high = start, end
                while low < end and not value[low].isalnum():
                    low += 1
                while high > low and not value[high - 1].isalnum():
                    high -= 1
                while low > max(done, start - MOST_WIDENED) and value[low - 1].isalnum():
                    low -= 1
                while high < min(len(value), end + MOST_WIDENED) and value[high].isalnum():
                    high += 1
                if high - low >= LEAST_RANDOM and (end - start >= LEAST_RANDOM or high - low <=
                                                   MOST_CHARS_PER_TOKEN * len(token_sizes(value[low:high], encoding))):
                    yield low, high
                    done = high
            start = end = max(at, done)
            total = best = 0.0


def find_secrets(text: str, encoding: tiktoken.Encoding) -> list[Span]:
    """Spans (start, kind number, end) of all secrets in ``text``, by start and kind."""
    spans: list[Span] = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGN]
    opaque, at = [], 0
    for word in text.split():  # the other kinds hold no white space and are long
        if len(word) < LEAST_ACCESS:
            continue
        at = text.index(word, at)
        for kind, pattern, least in ((1, ACCESS, LEAST_ACCESS), (2, HEX, LEAST_HEX), (3, OPAQUE, LEAST_RANDOM)):
            found = [(at + m.start(), kind, at + m.end()) for m in pattern.finditer(word) if m.end() - m.start() >= least]
            if kind < 3:
                spans += found
            else:
                opaque += found
        at += len(word)
    base = [(start, end) for start, _, end in spans]
    for first, kind, last in opaque:
        for start, end in outside(first, last, base):
            if KNOWN.fullmatch(text, start, end):
                continue
            known = [m.span() for m in KNOWN_PART.finditer(text, start, end)]
            for low, high in outside(start, end, known):
                spans += [(low + i, kind, low + j) for i, j in random_parts(text[low:high], encoding)]
    return sorted(spans)


def _spell(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Secrets in every whole text of ``docs``; a null text is an empty one.

    ``vocabulary`` is the path of a tiktoken rank file that every executor can open. Returns doc_id,
    the number of assigned, access-key and hexadecimal secrets, base_sha256 over the spans of these
    three kinds, and ``spans`` with those of random strings as well. One row per input row; spans
    count code points, end exclusive.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = read_encoding(vocabulary)
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                spans = find_secrets((text or b"").decode("utf-8", "replace"), encoding)
                base = [s for s in spans if s[1] < 3]
                rows.append((*(sum(s[1] == kind for s in base) for kind in range(3)),
                             hashlib.sha256(_spell(base).encode()).hexdigest(), _spell(spans)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.selectExpr("doc_id", "cast(text AS binary) AS text").mapInArrow(
        scan, f"doc_id {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents under ``root``, with the vocabulary in the ``TOKENIZER_DIR`` folder."""
    return scan_secrets(read_documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
