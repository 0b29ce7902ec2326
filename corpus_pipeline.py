"""From a folder of raw documents to packed training sequences.

``run`` applies the stages in order; each works on all that its predecessor
kept.  A stage takes ``(spark, docs, folder)`` and returns the columns of the
documents, except the last, which returns the pieces of the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention_lake.llm import bottomk, packing, recompression, toxicity, winnowing
from retention_lake.llm.jobs import held_out
from retention_lake.llm.tables import add_from, maybe_in, saved, without


def keyed(docs: DataFrame) -> DataFrame:
    """Add ``__row``, which names a document by its id and text, as ids can be null or repeated.

    Only equal rows share it, and what depends on the text alone holds for all of them.
    """
    return docs.withColumn("__row", F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")))


def numbered(docs: DataFrame) -> DataFrame:
    """Add ``__row``, a number of its own for every document, to tell equal rows apart.

    It is written before use, so that each reader sees the same numbers.
    """
    return saved(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")


def by_row(rows: DataFrame) -> DataFrame:
    """Documents with ``__row`` in place of the id."""
    return rows.select(F.col("__row").alias("doc_id"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score 0.5 or more for toxicity."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    rows = keyed(docs)
    scores = toxicity.toxicity(by_row(rows), toxicity.fit(docs, labels))
    return without(rows, "__row", saved(scores.where("score >= 0.5").select("doc_id"), "toxic")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % or more of its five-word shingles.

    It is the one with the smallest id; documents without an id come last.
    """
    rows = numbered(docs)
    groups = bottomk.near_duplicates(by_row(rows), percent=80, width=5).where("not kept")
    copies = saved(groups.select(F.col("doc_id").alias("__row"), F.col("component_id").alias("group")), "copies")
    members = copies.union(copies.select("group", "group").distinct())
    ids = rows.select("__row", F.col("doc_id").cast("long").alias("id"))
    known = maybe_in(ids, F.col("__row"), members.select("__row")).join(members, "__row")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "__row"))
    stay = known.groupBy("group").agg(first.alias("first")).select("first.__row")
    return without(rows, "__row", saved(members.select("__row").join(stay, "__row", "left_anti"), "dropped")).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once; documents stay, if need be without text."""
    rows = keyed(docs)
    cut = recompression.without_repeats(by_row(rows), width=35).where("n_removed > 0")
    cut = saved(cut.select(F.col("doc_id").alias("__row"), F.col("text").alias("__text")), "cut")
    changed = add_from(rows, "__row", cut.dropDuplicates(["__row"]))
    texts = {"text": F.coalesce("__text", "text")}
    if "n_chars" in docs.columns:
        texts["n_chars"] = F.when(F.col("__text").isNull(), F.col("n_chars")).otherwise(
            F.length("__text")).cast(docs.schema["n_chars"].dataType)
    return changed.withColumns(texts).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter one."""
    rows = keyed(docs)
    found = winnowing.contaminated(by_row(rows), spark.read.parquet(f"{folder}/benchmark.parquet"), width=10)
    return without(rows, "__row", saved(found.where("n_hit > 0").select("doc_id"), "leaks")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), length=2048)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near-duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeats),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("pack sequences", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; what each one returns is written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "stage")
    return docs
