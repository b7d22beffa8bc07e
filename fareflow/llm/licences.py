"""Find licence notices and licence texts in documents by comparing them with templates.

Single lines, blocks of consecutive lines and sentences are compared with short notices and with the
sentences of whole licences, by the Dice coefficient of their sets of word bigrams. A match needs sets
of similar size and at least one of a template's longest bigrams, so few of them are compared in full.
All steps are built-in column functions.
"""

from __future__ import annotations

from functools import cache
from math import ceil
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.common import read_documents, stored

LEAST_DICE = 0.8
BLOCK_LINES = 4
LEAST_SENTENCE = 10  # bigrams of a licence text's sentence that is telling on its own
BREAK, MARK = "\ue000", "\ue001"

# Licence identifier and the wording of its usual short notices.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright to this work."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("reserved", "All rights reserved."),
    ("reserved", "Copyright. All rights reserved."),
)


def normal_words(text: Column) -> Column:
    """Lower-case words of a text, with everything but letters and digits as a separator."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def bigrams(words: Column) -> Column:
    """The set of pairs of neighbouring words."""
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(pairs)


@cache
def licence_texts() -> tuple[tuple[str, str], ...]:
    """Identifier and wording of the standard licences."""
    return tuple((path.stem, path.read_text("utf-8")) for path in sorted(Path(__file__).with_name("licence_texts").glob("*.txt")))


def text_lines(text: Column) -> Column:
    return F.split(F.translate(text, BREAK + MARK, "  "), "\n")


def sentences(lines: Column) -> Column:
    """Sentences of a text given as lines: structs of the first line's number, the last one's and the wording.

    A sentence runs over line ends up to a stop or a line without words. Each break carries the number
    of the line that follows it.
    """
    def broken(line: Column, i: Column) -> Column:
        def starts(at: Column) -> Column:
            return F.concat(F.lit("$1" + BREAK), at.cast("string"), F.lit(MARK))
        ended = F.regexp_replace(line, F.lit(r"""(^[^\p{L}\p{N}]*|[.!?:;]["')]*\s*)$"""), starts(i + 1))
        return F.regexp_replace(ended, F.lit(r"""([.!?:;]["')]*)\s+"""), starts(i))

    parts = F.split(F.concat(F.lit("0" + MARK), F.array_join(F.transform(lines, broken), "\n")), BREAK)

    def numbered(part: Column) -> Column:
        first, words = F.substring_index(part, MARK, 1).cast("int"), F.rtrim(F.substring_index(part, MARK, -1))
        return F.struct(first.alias("first"), (first + F.length(words) - F.length(F.replace(words, F.lit("\n")))).alias("last"),
                        words.alias("words"))
    return F.transform(parts, numbered)


def blocks(lines: Column, near: Column, size: int) -> Column:
    """Every run of ``size`` lines with a line marked in ``near``, in the form of ``sentences``."""
    starts = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: (i + size <= F.size(lines)) & F.exists(
        F.slice(near, i + 1, size), lambda x: x))
    return F.transform(starts, lambda i: F.struct(
        i.alias("first"), (i + size - 1).alias("last"), F.array_join(F.slice(lines, i + 1, size), "\n").alias("words")))


def read_templates(spark: SparkSession, notices: tuple[tuple[str, str], ...],
                   texts: tuple[tuple[str, str], ...]) -> list[tuple[str, list[str]]]:
    """Licence and bigrams of each notice and of each longer sentence of the texts."""
    def table(rows: tuple[tuple[str, str], ...]) -> DataFrame:
        return spark.createDataFrame(pa.table({"licence": pa.array([r[0] for r in rows], pa.string()),
                                               "text": pa.array([r[1] for r in rows], pa.string())}))
    short = table(notices).select("licence", bigrams(normal_words(F.col("text"))).alias("pairs"))
    long = table(texts).select("licence", F.explode(sentences(text_lines(F.col("text")))).alias("s")).select(
        "licence", bigrams(normal_words(F.col("s.words"))).alias("pairs")).where(F.size("pairs") >= LEAST_SENTENCE)
    return [(r["licence"], r["pairs"]) for r in short.unionAll(long).distinct().collect()]


def one_of(value: str, texts: set[str]) -> str:
    """SQL for whether ``value`` is one of ``texts``, which consist of letters, digits and spaces."""
    return f"{value} IN (" + ", ".join(f"'{text}'" for text in sorted(texts)) + ")"


def holds_pair(words: str, pairs: set[str]) -> str:
    """SQL for whether one of ``pairs`` stands in an array of words. Only words that start a pair are joined to the next."""
    return (f"exists(zip_with({words}, slice({words}, 2, size({words})), (a, b) -> {one_of('a', {pair.split(' ')[0] for pair in pairs})}"
            f" AND {one_of("concat_ws(' ', a, b)", pairs)}), x -> x)")


def once(column: Column) -> Column:
    """``column`` from a one-row generator, so that later steps read its value and don't work it out again."""
    return F.explode(F.array(column))


def find_licences(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  least: float = LEAST_DICE, texts: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """Lines of ``docs`` where wording with a Dice coefficient of at least ``least`` to a template starts.

    Templates are short notices and the sentences of ``texts``, by default the standard licences. Returns
    doc_id, line_no (from 0), licence and dice: for every line the best template, and for equal
    coefficients the first licence by name. Wording that holds a better match on fewer lines is left out.
    The whole text is compared. Null and empty texts match nothing. Repeated rows give repeated matches.
    """
    known = read_templates(docs.sparkSession, templates, licence_texts() if texts is None else texts)
    index = {name: [] for name in ("key", "low", "high", "licence", "template_pairs")}
    for licence, pairs in known:
        # 2 * shared / (a + b) reaches the limit only if a / b lies between limit / (2 - limit) and its inverse,
        # and then at least this part of the template is shared. So one of the others and one more is, too.
        low, high = ceil(len(pairs) * least / (2 - least) - 1e-9), int(len(pairs) * (2 - least) / least + 1e-9)
        for key in sorted(pairs, key=lambda pair: (-len(pair), pair))[:len(pairs) - low + 1]:
            for name, value in zip(index, (key, low, high, licence, pairs), strict=True):
                index[name].append(value)
    keys = set(index["key"])
    types = {"key": pa.string(), "low": pa.int32(), "high": pa.int32(), "licence": pa.string(), "template_pairs": pa.list_(pa.string())}
    table = docs.sparkSession.createDataFrame(pa.table({name: pa.array(values, types[name]) for name, values in index.items()}))

    hopeful = docs.select("doc_id", "text", once(normal_words(F.col("text"))).alias("words")).where(holds_pair("words", keys))
    lines = hopeful.select("doc_id", F.monotonically_increasing_id().alias("row"), once(text_lines(F.col("text"))).alias("lines"))
    lines = lines.select("*", once(F.transform("lines", lambda line: F.array_join(normal_words(line), " "))).alias("plain"))
    # Wording can match only where a key starts. Its second word may be the first one of a later line of the block.
    next_word = "substring_index(ltrim(array_join(slice(plain, i + 2, {}), ' ')), ' ', 1)".format(BLOCK_LINES - 1)
    lines = lines.select("doc_id", "row", "lines", once(F.expr(
        f"transform(plain, (line, i) -> split(concat_ws(' ', line, {next_word}), ' '))")).alias("reach"))
    lines = lines.select("doc_id", "row", "lines", once(F.expr(f"transform(reach, words -> {holds_pair('words', keys)})")).alias("near"))
    telling = F.filter(sentences(F.col("lines")), lambda s: F.exists(F.slice("near", s["first"] + 1, s["last"] - s["first"] + 1), lambda x: x))
    wording = F.concat(telling, *(blocks(F.col("lines"), F.col("near"), size) for size in range(1, BLOCK_LINES + 1)))
    pairs = lines.select("doc_id", "row", F.explode(wording).alias("w")).select(
        "doc_id", "row", "w.first", "w.last", once(bigrams(normal_words(F.col("w.words")))).alias("pairs"))
    # The templates are a fixed list, so this broadcast does not grow with the documents.
    found = pairs.select("*", F.explode(F.expr(f"filter(pairs, pair -> {one_of('pair', keys)})")).alias("key")).join(F.broadcast(table), "key")
    found = found.where(F.size("pairs").between(F.col("low"), F.col("high")))
    shared = F.size(F.array_intersect("pairs", "template_pairs"))
    best = found.select("doc_id", "row", "first", "last", "licence", once(
        -2 * shared / (F.size("pairs") + F.size("template_pairs"))).alias("minus_dice")).where(F.col("minus_dice") <= -least)
    matches = stored(best.distinct(), "licence-matches")
    # Wording goes if a match at least as good starts on one of its lines and takes fewer lines.
    inner = matches.select("row", F.col("first").alias("line"), F.col("last").alias("end"), F.col("minus_dice").alias("inner"))
    wider = matches.where("last > first").select("row", "first", "last", "minus_dice", F.explode(F.sequence("first", "last")).alias("line"))
    beaten = wider.join(inner, ["row", "line"]).where("end <= last AND end - line < last - first AND inner <= minus_dice")
    clear = matches.join(beaten.select("row", "first", "last", "minus_dice").distinct(), ["row", "first", "last", "minus_dice"], "left_anti")
    return clear.groupBy("row", "doc_id", F.col("first").alias("line_no")).agg(
        F.min(F.struct("minus_dice", "licence")).alias("best")).select(
        "doc_id", "line_no", "best.licence", (-F.col("best.minus_dice")).alias("dice"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents under ``root``."""
    return find_licences(read_documents(spark, root))
