"""Exact copies against grouping in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from fareflow.llm import exact_duplicates

# Made-up texts; the extra columns share names with columns that the operator uses itself.
SCHEMA = "doc_id long, text string, digest string, row int, keep_id string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    texts = ["common", "", "a b", "a  b", "A b", "é", "long " * 9000, *(f"text {i}" for i in range(40))]
    found = [(i, "common" if i % 3 == 0 else rng.choice(texts), None, i, "x") for i in range(300)]
    return [*found, (400, None, None, None, None), (None, "common", None, 1, None), (None, "only unknown", None, 1, None),
            (None, "only unknown", None, 2, None), found[5], found[5], (-7, "é", None, 1, None)]


@pytest.mark.parametrize("largest", [True, False])
def test_copies_match_grouped_texts(spark, rows, largest, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "RUN_ROWS", 50)  # several runs a task and several ranges of digests
    docs = spark.createDataFrame(rows, SCHEMA).repartition(20)
    groups = defaultdict(list)
    for row in rows:
        groups[row[1] or ""].append(row[0])
    expected = Counter()
    for text, ids in groups.items():
        keep = (max if largest else min)((i for i in ids if i is not None), default=None)
        for place, doc_id in enumerate(sorted(ids, key=lambda i: i != keep)):
            expected[doc_id, keep, len(ids), place == 0, hashlib.sha256(text.encode()).hexdigest()] += 1
    got = exact_duplicates.copy_groups(docs, largest)
    assert Counter(map(tuple, got.collect())) == expected
    kept = exact_duplicates.copy_groups(docs, largest, with_document=True).where("kept").select("document.*")
    assert kept.columns == docs.columns
    assert Counter(r["text"] or "" for r in kept.collect()) == Counter(groups.keys())


def test_no_documents(spark):
    assert exact_duplicates.copy_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_first_bytes_do_not_merge():
    entries = np.zeros(4, exact_duplicates.ENTRY)
    entries["digest"] = [[1, 2, 3, 4], [1, 2, 3, 5], [1, 2, 3, 4], [1, 9, 3, 4]]
    entries["id"], entries["row"], entries["size"] = [5, 6, 7, 8], range(4), 1
    merged = exact_duplicates.merge_runs(entries, largest=True)
    assert Counter(zip(merged["id"].tolist(), merged["size"].tolist(), strict=True)) == Counter([(7, 2), (6, 1), (8, 1)])
