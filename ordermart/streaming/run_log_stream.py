"""The audit log kept up to date from a stream of run events.

A streaming aggregation per RunID keeps the earliest start and the winning
finish in Spark's state store; with ``update`` output each micro-batch emits
the complete current row of every run it touched. The sink appends just those
rows, and readers take the newest row of each run.  Minimum and ``max_by`` ignore exact repeats and
arrival order, so late or repeated events need no special handling.  State
holds one row per run.  The checkpoint makes a restart resume without losing
or double-counting events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart import schemas
from ordermart.operators.audit import finish_columns, run_log_aggregates
from ordermart.sources.warehouse import Warehouse

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("RunID", T.LongType()),
        T.StructField("EventTime", T.TimestampType()),
        T.StructField("Status", T.StringType()),
        T.StructField("Message", T.StringType()),
    ]
)

LOG_TABLE = schemas.ETL_RUN_CHANGE.name


def merge_batch(wh: Warehouse, batch: DataFrame, batch_id: int, query: str = "runs") -> None:
    """Append the complete current rows of the runs in ``batch``, unless that batch was already committed."""
    name = f"{query}-{batch_id}"
    if not wh.has_batch(name):
        changed = finish_columns(batch).withColumn("Batch", F.lit(batch_id))
        wh.commit([(LOG_TABLE, "append", wh.stage(LOG_TABLE, changed))], batch=name)


def read_log(wh: Warehouse) -> DataFrame:
    """One row per run: the one that its latest batch left."""
    row = F.struct(*schemas.ETL_RUN.names)
    return wh.read(LOG_TABLE).groupBy("RunID").agg(F.max_by(row, "Batch").alias("last")).select("last.*")


def start_run_log_stream(
    spark: SparkSession,
    source: str,
    wh: Warehouse,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    glob: str | None = None,
):
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    events = reader.parquet(source)
    agg = events.groupBy("RunID").agg(*run_log_aggregates())
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: merge_batch(wh, df, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()

