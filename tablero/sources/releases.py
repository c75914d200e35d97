"""Publishing many tables as one release, and reading them back by registry.

A release is written in two steps: first all tables, each in a new folder, then
one line in the list of releases. Readers take the newest line, so they see
either all of the old tables or all of the new ones, and a run that stops half
way leaves the old ones as they are. One publisher writes at a time.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RELEASES = "number long, folder string, tables array<string>, published_at timestamp"
_BROKEN = "_broken_line"


@dataclass(frozen=True)
class Dataset:
    """A published table: the program it belongs to, its columns, and whether every release must have it."""
    program: str
    schema: str
    required: bool = True


def _newest(spark: SparkSession, root: str):
    """The newest line of the list of releases; none before the first."""
    try:
        lines = spark.read.schema(_RELEASES).json(f"{root}/releases")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return lines.where("number is not null").orderBy(F.desc("number")).first()


def release(spark: SparkSession, tables: dict[str, DataFrame], registry: dict[str, Dataset], root: str, parallel: int = 4) -> int:
    """Write ``tables`` and then switch readers to them; returns the release's number.

    A table that the registry doesn't know, or that lacks one of its columns,
    stops the run before anything is written, as does a missing required one.
    """
    missing = [name for name, d in registry.items() if d.required and name not in tables]
    unknown = [name for name in tables if name not in registry]
    if missing or unknown:
        raise ValueError(f"missing tables: {missing}, unregistered tables: {unknown}")
    folder = f"{root}/tables/{uuid.uuid4().hex}"
    rows = {name: df.select(*_columns(spark, registry[name])) for name, df in tables.items()}
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(lambda item: item[1].write.option("ignoreNullFields", "false").json(f"{folder}/{item[0]}"), rows.items()))
    last = _newest(spark, root)
    number = last.number + 1 if last else 1
    line = spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(folder).alias("folder"),
                                 F.array(*map(F.lit, tables)).cast("array<string>").alias("tables"), F.current_timestamp().alias("published_at"))
    line.coalesce(1).write.mode("append").json(f"{root}/releases")
    return number


def _columns(spark: SparkSession, dataset: Dataset) -> list:
    return [F.col(f.name).cast(f.dataType) for f in spark.createDataFrame([], dataset.schema).schema.fields]


def read_release(spark: SparkSession, registry: dict[str, Dataset], root: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """All registered tables of the newest release, and the lines that could not be read (``dataset``, ``line``).

    A line that is no document of the declared columns is set aside; all others
    are kept. An optional table that the release doesn't have is empty, with its columns.
    """
    last = _newest(spark, root)
    tables, broken = {}, spark.createDataFrame([], "dataset string, line string")
    for name, dataset in registry.items():
        if last is None or name not in last.tables:
            if dataset.required:
                raise FileNotFoundError(f"no release under {root} has the table {name}")
            tables[name] = spark.createDataFrame([], dataset.schema)
            continue
        row = F.from_json("value", f"{dataset.schema}, {_BROKEN} string", {"columnNameOfCorruptRecord": _BROKEN})
        lines = spark.read.text(f"{last.folder}/{name}").where("trim(value) != ''").select(row.alias("row")).select("row.*")
        tables[name] = lines.where(F.col(_BROKEN).isNull()).drop(_BROKEN)
        broken = broken.unionByName(lines.where(F.col(_BROKEN).isNotNull()).select(F.lit(name).alias("dataset"), F.col(_BROKEN).alias("line")))
    return tables, broken
