"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept, decides over all of
them and returns what is left; the last returns the packed token sequences.
Documents without an id can't be named by a decision and therefore stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestframe.llm.decontaminate import leaks
from nestframe.llm.jobs import documents, trusted_documents, vocabulary_file
from nestframe.llm.line_dedup import drop_repeated_lines
from nestframe.llm.ngram_join import shingle_groups
from nestframe.llm.packing import pack, token_pieces
from nestframe.llm.quality import judged
from nestframe.operators.relate import bounded_broadcast
from nestframe.session import Steps


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids of ``dropped``; up to a million ids go to all tasks, so that no text is moved."""
    ids = Steps(docs.sparkSession, "dropped").write(dropped.select("doc_id"), "ids")
    return docs.join(bounded_broadcast(ids), "doc_id", "left_anti").select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language."""
    verdicts = judged(docs, trusted_documents(spark, sf_dir))
    return without(docs, verdicts.filter("not accepted"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each repeated line in one document only; documents that lose all their text go."""
    kept = drop_repeated_lines(docs).filter("n_dropped = 0 or length(trim(text)) > 0")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    groups = shingle_groups(docs, size=5, percent=80)
    return without(docs, groups.filter("doc_id != component_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item."""
    return without(docs, leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, each piece with its sequence and its place there."""
    return pack(token_pieces(docs, vocabulary_file()))


STAGES = [
    ("quality", keep_good_text),
    ("line_dedup", drop_shared_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    steps = Steps(spark, "corpus")
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = steps.write(stage(spark, docs, sf_dir), name)
    return docs
