"""Jobs over a folder of corpus tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bottomk, bytepairs, caps, grading, hashtree, interactions, maintext, packing, recompression, toxicity, variants, warc, winnowing


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85 % or more, and the one of each to keep."""
    return bottomk.near_duplicates(_table(spark, folder, "documents"), percent=85, width=5)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats, in runs of 35 words, anywhere in the corpus, and a digest of what is left."""
    left = recompression.without_repeats(_table(spark, folder, "documents"), width=35)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain ten consecutive words of a benchmark item, and which items."""
    found = winnowing.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), width=10)
    names = F.array_join("items", ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 2048 tokens: which piece of which document lies where."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.packed_documents(_table(spark, folder, "documents"), ranks, length=2048)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard from 0 to 39 for every document, its place there, and where it would be with one more shard."""
    placed = hashtree.sharded(_table(spark, folder, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def held_out() -> Column:
    """A fixed fifth of the documents, never used for fitting."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a network fitted on the labels outside the held-out fifth."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit(docs, _table(spark, folder, "labels").where(~held_out()))
    scored = toxicity.toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web archives of all pages, equal pages stored once, as read back from the files."""
    records = warc.archived(_table(spark, folder, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page as plain text."""
    pages = _table(spark, folder, "pages")
    texts = maintext.extracted(pages, maintext.learn_weights(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, and how many others each is that close to."""
    return caps.near_vectors(_table(spark, folder, "embeddings"), least=0.95)


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Quality grade of every document: 0 for junk, 1 for sound but toxic text, 2 for sound text; kept from grade 1 on.

    The model is fitted on the labels outside the held-out fifth.
    """
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    model = grading.fit(docs, labels.where(~held_out()).withColumn("grade", grade), levels=3)
    found = grading.graded(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "expected_grade", F.col("reaches")[0].alias("p_sound"),
                        F.col("reaches")[1].alias("p_best"), (F.col("reaches")[0] >= 0.5).alias("kept"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove at each step of every order, per source, and each one's share of all removals."""
    return interactions.filter_interactions(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    back = bytepairs.decoded(bytepairs.encoded(_table(spark, folder, "documents"), ranks), ranks)
    return back.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of five letters or more that occur three times or more, each with the common word that it is a variant of."""
    return variants.variants(variants.word_counts(_table(spark, folder, "documents"), shortest=5, slip_every=97).where("n >= 3"))
