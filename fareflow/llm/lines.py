"""Remove lines that repeat earlier text, found by windows of three consecutive lines.

A single repeated line may be chance, three in a row are copied text. Every window of three lines
is hashed, the first occurrence of each window stays, and the lines covered by later ones go. All
steps are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.common import read_documents, stored, text_key

WINDOW = 3
KEY = ["key_a", "key_b"]


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Take repeated three-line windows out of every text of ``docs``, all but the first occurrence.

    Occurrences are ordered by doc_id (nulls first), then text hash, then position. Of rows with the
    same id and text one counts as first. Returns one row per input row: doc_id, n_lines, n_removed and
    text, the kept lines joined by line feeds. Texts under three lines keep all; null stays null, with
    no lines. Lines are compared as they are, cut at line feeds.
    """
    hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    rows = docs.where("text IS NOT NULL").select("doc_id", *text_key("doc_id", "text"),
                                                 F.explode(F.array(hashes)).alias("lines")).where(F.size("lines") >= WINDOW)
    windows = F.transform(F.sequence(F.lit(0), F.size("lines") - WINDOW), lambda i: F.struct(
        *(f(*(F.col("lines")[i + k] for k in range(WINDOW))).alias(n) for f, n in ((F.xxhash64, "w"), (F.hash, "v")))))
    places = stored(rows.select("doc_id", *KEY, F.posexplode(windows).alias("place", "window"))
                    .select("doc_id", *KEY, "place", "window.*"), "line-windows")
    at = F.struct("doc_id", *KEY, "place")
    # Stored, because Spark splits a hot window over several tasks only in a join of plain tables.
    repeated = stored(places.groupBy("w", "v").agg(F.min(at).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
                      "repeated-windows")
    later = places.join(repeated, ["w", "v"]).where(~at.eqNullSafe(F.col("first"))).groupBy(*KEY).agg(
        F.collect_set("place").alias("places"))

    # Rows with the same id and text share their places: the first keeps what is new, the others nothing.
    copy = F.row_number().over(Window.partitionBy(*KEY).orderBy(*KEY))
    texts = docs.select("doc_id", "text", *text_key("doc_id", "text")).join(later, KEY, "left").withColumn("copy", copy)
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(
        1 + F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))))
    cut = F.col("places").isNotNull() | ((F.col("copy") > 1) & (F.col("n_lines") >= WINDOW))
    texts = texts.withColumn("n_lines", n_lines).select(  # only texts that lose lines are cut into lines
        "doc_id", "text", "n_lines", F.when(F.col("copy") > 1, F.sequence(F.lit(0), F.greatest(
            F.col("n_lines") - WINDOW, F.lit(0)))).otherwise(F.array_sort("places")).alias("places"),
        F.explode(F.array(F.when(cut, F.split("text", "\n")))).alias("lines"))
    # What stays lies before, between and after the covered stretches.
    gaps = F.zip_with(F.concat(F.array(F.lit(0)), F.transform("places", lambda p: p + WINDOW)),
                      F.concat("places", F.array(F.size("lines"))),
                      lambda start, end: F.struct(start.alias("start"), (end - start).alias("size")))
    kept = F.flatten(F.transform(F.filter(gaps, lambda g: g["size"] > 0),
                                 lambda g: F.slice("lines", g["start"] + 1, g["size"])))
    texts = texts.select("doc_id", "text", "n_lines", F.explode(F.array(F.when(F.col("lines").isNotNull(), kept))).alias("kept"))
    return texts.select(
        "doc_id", "n_lines", F.when(F.col("kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("kept")).alias("n_removed"),
        F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias("text"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents under ``root`` without the lines that repeat earlier ones."""
    return remove_repeated_lines(read_documents(spark, root))
