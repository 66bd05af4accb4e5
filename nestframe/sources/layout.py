"""Physical layouts that let readers skip data, in place of database indexes.

* ``partitioned_collection`` splits a collection into one folder per value of
  a column; a filter on that column reads only the matching folders.
* ``array_key_table`` writes ``(key, _id)`` pairs for the elements of a
  document array, range-partitioned and sorted by key, so Parquet min/max
  statistics let a lookup of one key read a small part of the table; Bloom
  filters do the same for lookups of ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


FOLDER = "folder_key"


def _folder_key(value: Column) -> Column:
    """A folder name for each value; Spark's own would mix up the empty text and null."""
    return F.coalesce(F.concat(F.lit("is "), value.cast("string")), F.lit("null"))


def partitioned_collection(df: DataFrame, path: str, column: str, overwrite: bool = False) -> None:
    """Write ``df`` under ``path`` split into one folder per value of ``column`` (null its own folder)."""
    keyed = df.withColumn(FOLDER, _folder_key(F.col(column)))
    keyed.write.mode("overwrite" if overwrite else "errorifexists").partitionBy(FOLDER).parquet(path)


def read_partition(spark: SparkSession, path: str, schema: T.StructType, column: str, value) -> DataFrame:
    """The rows of one ``column`` value; only that value's folder is listed and read."""
    kind = schema[column].dataType
    keyed = spark.read.schema(T.StructType([*schema.fields, T.StructField(FOLDER, T.StringType())])).parquet(path)
    return keyed.filter(F.col(FOLDER) == _folder_key(F.lit(value).cast(kind))).drop(FOLDER)


def array_key_table(
    docs: DataFrame, array_field: str, key: str = "key", id_column: str = "_id"
) -> DataFrame:
    """``key, _id``: one row per element of each document's array field (``a.b`` paths allowed)."""
    return docs.select(F.explode(array_field).alias(key), F.col(id_column).alias("_id"))


def write_key_table(pairs: DataFrame, path: str, key: str = "key", partitions: int | None = None) -> None:
    """Write pairs clustered by ``key``: range-partitioned on (key, _id) and sorted within files.

    Ranging on the id as well splits one very common key over several files
    instead of one oversized file. The ids lie scattered over all files, where
    minimum and maximum exclude nothing; each row group has a Bloom filter of
    them, so a lookup of a few ids skips most groups too.
    """
    n = partitions or pairs.sparkSession.sparkContext.defaultParallelism
    clustered = pairs.repartitionByRange(n, key, "_id").sortWithinPartitions(key, "_id")
    filters = {"parquet.bloom.filter.enabled#_id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
    clustered.write.mode("errorifexists").options(**filters).parquet(path)
