"""Runnable jobs over the corpus tables: each takes a SparkSession and a folder of tables and returns a DataFrame.

The folder holds ``documents.parquet`` (doc_id, text, lang), ``labels.parquet``
(doc_id, quality, toxic), ``benchmark.parquet`` (item_id, text) and
``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestframe.llm.decontaminate import leaks
from nestframe.llm.exact_dedup import copies
from nestframe.llm.filter_audit import failures, interactions
from nestframe.llm.language import identify, train
from nestframe.llm.line_dedup import drop_repeated_lines
from nestframe.llm.nearest import nearest
from nestframe.llm.ngram_join import shingle_groups
from nestframe.llm.packing import pack, token_pieces
from nestframe.llm.personal_data import KINDS, find_personal_data
from nestframe.llm.quality import judged
from nestframe.llm.resampling import resample
from nestframe.llm.sharding import place

SHARDS = [f"shard-{k:04}" for k in range(1024)]
VOCABULARY = "byte_bpe_50k.json"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that people have labelled as good and not as toxic."""
    return spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1 and not toxic <=> 1").select("doc_id")


def vocabulary_file(folder: str | None = None) -> str:
    """The tokenizer's vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other embeddings of every embedding whose id is divisible by 100."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(rows, rows.filter("vec_id % 100 = 0"), "vec_id", "embedding")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is accepted."""
    return judged(documents(spark, folder), trusted_documents(spark, folder))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses as repeats, and the digest of the text that stays."""
    kept = drop_repeated_lines(documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document under links between texts that share 85 % of their four-word shingles."""
    return shingle_groups(documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item and how much of it they cover."""
    return leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document."""
    return place(documents(spark, folder).select("doc_id"), F.col("doc_id"), SHARDS)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    found = find_personal_data(documents(spark, folder))
    return found.select("doc_id", *map(count, KINDS), F.sha2(written("certain"), 256).alias("base_sha256"), written("spans").alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of the documents and tested on the rest."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify(docs, train(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where each piece of each tokenized document goes when all are packed into sequences of 1,024 tokens."""
    pieces = token_pieces(documents(spark, folder), vocabulary_file(tokenizer_folder))
    return pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How close each document's words are to the benchmark's, and the rank of the tenth that is drawn."""
    drawn = resample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from each source, at every place in every order."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = failures(documents(spark, folder)).join(labels, "doc_id", "left")
    return interactions(rows.select("part", "fails", F.expr("quality = 1").alias("good"), F.expr("toxic = 1").alias("toxic")))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with equal texts, and the digest of the text."""
    found = copies(documents(spark, folder))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
