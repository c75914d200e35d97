"""Keeping the monthly collection table current as trip rows keep landing.

Trip rows arrive in loaded_at order, and about one in thirty arrives months
after its trip, restating an old month. A Structured Streaming query reads
the landing folder; each micro-batch (``foreachBatch``):

1. types the batch's trips and appends the valid, dated ones to a landed
   table, partitioned by month and batch id (a replay rewrites the same
   partitions);
2. takes the (entity, month) pairs the batch touches;
3. recomputes those months from every landed trip so far;
4. writes a new version of the monthly table: the previous version without
   the touched months, plus the recomputed ones.

Each step is a function of the batch id and the data of earlier batches, so
a batch replayed after a crash rewrites exactly what it wrote before. The
checkpoint records progress; readers take the newest complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.plans.oil import monthly_collection, type_trips
from tablero.streaming.files import read_files

MONTHLY_COLUMNS = ["entity", "period", "valid_rows", "trip_codes", "municipalities", "properties", "oil_liters",
                   "water_liters", "any_trip"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete_versions(spark: SparkSession, target: str) -> list[int]:
    """Versions of the monthly table whose write committed, oldest first."""
    root, fs = _fs(spark, target)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def current_table(spark: SparkSession, target: str) -> DataFrame | None:
    versions = complete_versions(spark, target)
    return spark.read.parquet(f"{target}/version={versions[-1]}") if versions else None


def merge_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Fold one micro-batch of raw trip rows into the monthly table."""
    spark = batch.sparkSession
    landed = f"{target}/_landed"
    trips = type_trips(batch).filter(F.col("valid") & F.col("period").isNotNull())
    # Partitioned by month, so recomputing touched months prunes to their
    # partitions (dynamic partition pruning on the semi-join below).
    (trips.drop("loaded_at").withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("period", "batch_id").parquet(landed))
    touched = spark.read.parquet(landed).filter(F.col("batch_id") == batch_id).select("entity", "period").distinct()
    history = spark.read.parquet(landed).filter(F.col("batch_id") <= batch_id)
    recomputed = monthly_collection(history.join(touched, ["entity", "period"], "left_semi")).select(*MONTHLY_COLUMNS)
    earlier = [v for v in complete_versions(spark, target) if v < batch_id]
    if earlier:
        kept = spark.read.parquet(f"{target}/version={earlier[-1]}").join(touched, ["entity", "period"], "left_anti")
        new = kept.select(*MONTHLY_COLUMNS).unionByName(recomputed)
    else:
        new = recomputed
    new.write.mode("overwrite").parquet(f"{target}/version={batch_id}")


def upsert_monthly_collection(spark: SparkSession, folder: str, target: str, checkpoint: str,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Process every trip file now in ``folder`` and return the current
    monthly table. Calling again with the same checkpoint resumes.

    Each micro-batch reads the touched months again from all landed trips, so
    all files make one batch unless ``files_per_trigger`` limits it."""
    stream = read_files(spark, folder, files_per_trigger)
    q = (stream.writeStream.foreachBatch(lambda df, bid: merge_batch(df, bid, target))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    current = current_table(spark, target)
    if current is None:
        raise RuntimeError(f"no monthly table was written under {target}")
    return current.select(*MONTHLY_COLUMNS)
