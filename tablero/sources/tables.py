"""Reading the landed sheet tables.

Each raw table is one Parquet dataset per name under a base folder. Readers
select only the columns a job needs, so the scan's ReadSchema stays narrow and
filters on landing columns reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablero.session import run_dir

# Landing columns every raw table carries.
LANDING_COLUMNS = ["row_id", "entity", "row_idx", "loaded_at"]

# Raw tables of the five programs, as the sheet exports arrive.
RAW_TABLES = [
    "territory_reports",
    "recycling_purchases",
    "oil_trips",
    "oil_trip_clients",
    "soap_logs",
    "school_close",
    "muni_trainings",
    "muni_assistance",
    "muni_casework",
    "reforest_close",
    "reforest_kpis",
]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """One raw table; ``columns`` prunes the scan when given."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def landed_once(df: DataFrame, most: int = 1_000_000) -> DataFrame:
    """One row per ``row_id``, for logs whose rows are sometimes landed again under their old id.

    Such rows are few. The ids alone are counted first and the repeated ones
    written as a list, so that only their rows are shuffled and all others pass
    straight through. A list of more than ``most`` ids is too long to send to
    every task; then all rows are shuffled by id.
    """
    path = run_dir(df.sparkSession, "landed_twice")
    df.groupBy("row_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(F.col("row_id").alias("_again")).write.parquet(path)
    again = df.sparkSession.read.parquet(path)
    if again.count() > most:
        return df.dropDuplicates(["row_id"])
    repeated = F.col("row_id").eqNullSafe(F.col("_again"))
    return df.join(F.broadcast(again), repeated, "left_anti").unionByName(
        df.join(F.broadcast(again), repeated, "left_semi").dropDuplicates(["row_id"]))


def sheet_columns(df: DataFrame) -> list[str]:
    """Columns that came from the sheet itself (all but the landing ones)."""
    return [c for c in df.columns if c not in LANDING_COLUMNS]


def prefixed(df: DataFrame, prefix: str) -> list[str]:
    """Checkbox columns found by prefix, in column order."""
    return [c for c in df.columns if c.startswith(prefix)]


def scan_raw_csv(spark: SparkSession, path: str, required: bool = True, multiline: bool = False) -> DataFrame:
    """A raw sheet export in CSV: every column text, header names trimmed, and
    missing cells as ''. Quotes inside cells are doubled, as spreadsheets
    write them. A missing file is an empty table unless ``required``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        if required:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], T.StructType([]))
    df = (spark.read.option("header", True).option("escape", '"').option("inferSchema", False)
          .option("multiLine", multiline).csv(path))
    df = df.toDF(*[c.strip() for c in df.columns])
    return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])
