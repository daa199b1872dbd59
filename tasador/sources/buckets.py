"""Tables that are rewritten bucket by bucket.

Rows are dealt into buckets by a hash of their key.  A load writes only the
buckets that it touches, into a folder of its own, and becomes visible when its
last file, the list of these buckets, is written.  Untouched buckets keep their
files, and a load that fails leaves the table as it was.  One load runs at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.sources.tables import scan_or_empty

LOADS = T.StructType([T.StructField("seq", T.LongType()), T.StructField("bucket", T.IntegerType()), T.StructField("folder", T.StringType())])


def bucket_of(*key: str, buckets: int = 64) -> Column:
    """Bucket of a key.  A table keeps its number of buckets for life; plan for a gigabyte or less in each."""
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def buckets_in(rows: DataFrame) -> list[int]:
    """The buckets that rows belong to, at most as many as the table has."""
    return [r.bucket for r in rows.select("bucket").distinct().collect()]


def read_buckets(spark: SparkSession, table: str, schema: T.StructType, wanted: Collection[int] | None = None) -> DataFrame:
    """The current rows of the table, or of the wanted buckets; a table not written yet is empty."""
    latest = scan_or_empty(spark, f"{table}/loads", LOADS).groupBy("bucket").agg(F.max_by(F.struct("folder"), "seq").alias("load"))
    paths = [f"{table}/{r.load.folder}/bucket={r.bucket}" for r in latest.collect() if r.load.folder and (wanted is None or r.bucket in wanted)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def replace_buckets(spark: SparkSession, table: str, rows: DataFrame, touched: Collection[int]) -> None:
    """Replace the touched buckets by ``rows``, which have a column ``bucket`` and lie in these buckets only."""
    folder = uuid.uuid4().hex
    rows.repartition("bucket").write.partitionBy("bucket").parquet(f"{table}/{folder}")
    filled = set(buckets_in(spark.read.schema("bucket int").parquet(f"{table}/{folder}")))
    seq = (scan_or_empty(spark, f"{table}/loads", LOADS).agg(F.max("seq")).first()[0] or 0) + 1
    listed = [(seq, bucket, folder if bucket in filled else None) for bucket in sorted(touched)]
    spark.createDataFrame(listed, LOADS).coalesce(1).write.mode("append").parquet(f"{table}/loads")
