"""Sinks: published tables and JSON documents.

Every job that publishes writes Parquet (or JSON lines for nested snapshots)
with overwrite semantics, then hands back a DataFrame read from what was
written, so callers see exactly what readers of the published table will see
and the lineage of the job is cut at the sink.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Overwrite ``path`` with ``df``; returns the path."""
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def write_many(jobs: list[tuple[DataFrame, str, list[str] | None]], parallel: int = 4) -> list[str]:
    """Write independent tables concurrently.

    Each output of a multi-table job is its own Spark job; submitting them
    from a few threads lets the scheduler overlap their stages instead of
    running small jobs one after another."""
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(lambda j: write_table(j[0], j[1], j[2]), jobs))


def publish(spark: SparkSession, df: DataFrame, paths: list[str], partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to every path (for example a processed and a public folder)
    and read the first copy back."""
    first = None
    for p in paths:
        write_table(df if first is None else spark.read.parquet(first), p, partition_by)
        first = first or p
    return spark.read.parquet(first)


def json_safe(c: Column, dtype: T.DataType, places: int = 6) -> Column:
    """A column made safe for JSON, however deeply it is nested.

    NaN and infinities become null, doubles round to ``places`` decimals, and
    timestamps are written as ISO text. Structs, arrays and map values are
    rebuilt only where they hold such a type; null ones stay null.
    """
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        bad = F.isnan(c) | (c == float("inf")) | (c == float("-inf"))
        return F.when(bad, F.lit(None).cast("double")).otherwise(F.bround(c, places))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    if isinstance(dtype, T.StructType):
        fields = [json_safe(c.getField(f.name), f.dataType, places).alias(f.name) for f in dtype.fields]
        return F.when(c.isNotNull(), F.struct(*fields)) if fields else c
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: json_safe(x, dtype.elementType, places))
    if isinstance(dtype, T.MapType):
        return F.transform_values(c, lambda _, v: json_safe(v, dtype.valueType, places))
    return c


def _json_rows(df: DataFrame) -> DataFrame:
    return df.select(*[json_safe(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def publish_json(df: DataFrame, path: str) -> str:
    """Write one JSON document per row, keeping null fields."""
    _json_rows(df).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return path


def publish_documents(df: DataFrame, path: str) -> DataFrame:
    """``publish_json``, read back with the schema that was written, so that no rows still give all columns."""
    return df.sparkSession.read.schema(_json_rows(df).schema).json(publish_json(df, path))
