"""Source divergence against exact sums over whole vocabularies."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from fareflow.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, count int, number string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms_of(text: str | None) -> list[str]:
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def expected_rows(rows: list[tuple]) -> Counter:
    used, spread = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        used[lang or "", source or ""].update(terms_of(text))
        spread[lang or ""].update(set(terms_of(text)))
    out: Counter = Counter()
    for lang, documents in spread.items():
        kept = [t for t, n in documents.items() if n >= 30]
        counts = {source: c for (of, source), c in used.items() if of == lang}

        def shares(count: Counter, kept: list[str] = kept) -> list[int]:
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return [1 + 10 ** 9 * (count[t] + 5) // total for t in kept]

        usual = shares(sum(counts.values(), Counter()))
        for source, count in counts.items():
            own = shares(count)
            pairs = [(sum(abs(a - b) for a, b in zip(own, shares(c), strict=True)), s) for s, c in counts.items() if s != source]
            terms = [(p - q, t) for t, p, q in zip(kept, own, usual, strict=True) if count[t] and p > q]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                for rank, (value, item) in enumerate(found if part == "pair" else found[:50], 1):
                    out[lang, source, part, item, value, rank] += 1
    return out


def test_divergence_matches_exact_sums(spark, monkeypatch):
    rng = random.Random(5)
    # Made-up words of one to forty bytes, some beyond ASCII, around the packing limits of 8 and 16 bytes.
    words = [w for n in (1, 7, 8, 9, 15, 16, 17, 40) for w in ("a" * n, "a" * (n - 1) + "B", "é" * (n // 2), "zq" * n)] + ["日本", "x" * 3000]
    rows = []
    for i in range(700):
        source = "hot" if i % 3 == 0 else f"s{rng.randrange(6)}"
        text = "".join(rng.choice(words[:20 + i % 14]) + rng.choice(" \n-1_[`{") for _ in range(rng.randrange(60)))
        rows.append((i, text, rng.choice(["en", "de", ""]), source, "x", i, None))
    rows += [(None, None, None, None, None, None, None), (800, "12 34", "fr", "only", None, 1, None), (801, "rare", "fr", "other", None, 1, None),
             (802, "", "en", "silent", None, 1, None), rows[1], rows[1]]
    monkeypatch.setattr(source_divergence, "BLOCK_BYTES", 4000)  # several blocks, buckets and pairs of source blocks
    monkeypatch.setattr(source_divergence, "BUCKET_TERMS", 7)
    monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", 3)
    got = source_divergence.divergence(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert Counter(map(tuple, got.collect())) == expected_rows(rows)


def test_no_documents(spark):
    assert source_divergence.divergence(spark.createDataFrame([], SCHEMA)).count() == 0
