"""Table scans and layer writes.

Every scan declares its schema, so nothing is inferred at read time and a
column that drifts type fails loudly instead of silently widening.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tasador import schemas
from tasador.session import new_output_dir


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the advert tables (``<base_dir>/<name>.parquet``)."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def scan_or_empty(spark: SparkSession, path: str, schema: T.StructType,
                  fmt: str = "parquet") -> DataFrame:
    """A state table that does not exist yet reads as empty.

    Only a missing path gives the empty table; any other read error is raised.
    """
    try:
        df = spark.read.schema(schema).format(fmt).load(path)
        df.limit(0).collect()  # resolve the path now, not at the first action
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


NA_VALUES = ("", "NA", "N/A", "nan")


def scan_csv(spark: SparkSession, path: str, schema: T.StructType,
             na_values=NA_VALUES, line_breaks: bool = True) -> DataFrame:
    """Read a headed UTF-8 CSV (quoted newlines, doubled quotes, optional BOM).

    Cells equal to one of ``na_values`` read as NULL in string columns.  A file
    whose cells may hold line breaks is read by one task; without
    ``line_breaks`` large files are split.
    """
    df = (spark.read.schema(schema)
          .option("header", True).option("multiLine", line_breaks)
          .option("escape", '"').option("encoding", "UTF-8")
          .csv(path))
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c.isin(list(na_values)), F.lit(None)).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_layer(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    """Write a layer to ``path`` (which must be a new folder) and return it."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.format(fmt).save(path)
    return path


CSV_ROWS = 200_000


def export_csv(spark: SparkSession, df: DataFrame, layer: str) -> DataFrame:
    """Write ``df`` as CSV files that spreadsheets open correctly, and return it as read back.

    Every file is UTF-8 with a byte-order mark and a header.  White space, quotes
    and line breaks survive.  Files stay below 200,000 rows, as each is read back
    by one task.  NULL and empty texts both come back
    as NULL.  Fails when another number of rows comes back.
    """
    path = new_output_dir(spark, layer)
    first, *others = df.columns
    (df.withColumnRenamed(first, "\ufeff" + first).write.mode("errorifexists")  # the header starts the file, so this is its byte-order mark
     .option("header", True).option("escape", '"').option("encoding", "UTF-8").option("maxRecordsPerFile", CSV_ROWS)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    back = scan_csv(spark, path, df.schema)
    written, read = df.count(), back.count()
    if written != read:
        raise ValueError(f"{layer}: {written} rows were written and {read} read back")
    return back


def write_snapshot(spark: SparkSession, df: DataFrame, layer: str,
                   run_id: str | None = None) -> DataFrame:
    """Write ``df`` as a new snapshot of ``layer`` in the shared folder and read it back.

    Reading the written files back cuts the lineage, so later stages and
    retries start from stored data instead of recomputing the whole plan.
    """
    path = new_output_dir(spark, layer, run_id)
    write_layer(df, path)
    return spark.read.schema(df.schema).parquet(path)
