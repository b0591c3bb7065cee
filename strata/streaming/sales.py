"""Streaming jobs over raw order lines.

All jobs take a source (a folder of Parquet files, or a glob naming them),
a sink folder and a checkpoint folder.  ``run`` drives a query with the
available-now trigger, which consumes everything present and stops;
restarting with the same checkpoint resumes where the last committed batch
ended, so lines are neither lost nor repeated.
No watermark is set: late lines update their own dates and nothing is
dropped.  The state of the aggregates is one row per order date or per
reason, which grows with the calendar, not with the line count.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans import gold, quarantine
from strata.plans.silver import silver_sales
from strata.sources.schemas import raw_schema


def table_glob(folder: str, table: str) -> str:
    """A glob naming exactly ``<folder>/<table>.parquet``, file or folder.

    File stream sources need a folder or a glob; the bracket keeps the
    pattern from matching anything else.
    """
    return f"{folder.rstrip('/')}/{table}.parque[t]"


def read_sales_stream(spark: SparkSession, source: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw order lines as a stream under their declared schema, oldest files first.

    A batch takes all files that have arrived, so a backlog is read in parallel,
    unless ``max_files_per_trigger`` bounds it.
    """
    reader = spark.readStream.schema(raw_schema("crm_sales_details")).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def start_silver_sales(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Clean each line as the silver model does and append it to a Parquet table."""
    return (
        silver_sales(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )


def start_fact_sales(
    stream: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, sink: str, checkpoint: str
) -> StreamingQuery:
    """Look up surrogate keys in fixed dimension snapshots and append fact rows.

    Unmatched lines keep NULL keys; repeated dimension keys multiply lines,
    as in the batch fact.
    """
    return (
        gold.fact_sales(silver_sales(stream), dim_customer, dim_product)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )


def _upsert_batches(sink: str):
    """foreachBatch writer: the batch's updated groups go to ``batch_id=<id>``, replaced on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")

    return write


def latest_groups(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Current value of every group written by an update-mode aggregate.

    Each group's row from the highest batch id wins; the partial aggregate
    keeps only one row per group per task before the shuffle.
    """
    written = spark.read.parquet(sink)
    values = [c for c in written.columns if c not in keys and c != "batch_id"]
    latest = written.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("__v")
    )
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def start_daily_revenue(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Maintain lines, revenue and units per order date; only changed dates are written."""
    daily = (
        silver_sales(stream)
        .groupBy(F.col("sls_order_dt").alias("order_date"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.coalesce(F.sum(F.col("sls_sales").cast("bigint")), F.lit(0)).cast("bigint").alias("revenue"),
            F.coalesce(F.sum(F.col("sls_quantity").cast("bigint")), F.lit(0)).cast("bigint").alias("units"),
        )
    )
    return (
        daily.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_batches(sink))
        .trigger(availableNow=True)
        .start()
    )


def daily_revenue_table(spark: SparkSession, sink: str) -> DataFrame:
    return latest_groups(spark, sink, ["order_date"]).select("order_date", "lines", "revenue", "units")


def start_quarantine_counts(
    stream: DataFrame, customers: DataFrame, products: DataFrame, sink: str, checkpoint: str
) -> StreamingQuery:
    """Maintain the number of lines carrying each quarantine reason."""
    tagged = quarantine.tag_reasons(silver_sales(stream), customers, products)
    counts = (
        tagged.filter(F.col("reasons").isNotNull())
        .select(F.explode(F.split("reasons", ",")).alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )
    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_batches(sink))
        .trigger(availableNow=True)
        .start()
    )


def quarantine_count_table(spark: SparkSession, sink: str) -> DataFrame:
    """Counts per reason, every reason listed (0 when no line carries it)."""
    reasons = spark.createDataFrame([(r,) for r in quarantine.REASONS], "reason string")
    try:
        counted = latest_groups(spark, sink, ["reason"])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # No micro-batch ran, so nothing was written.
        counted = spark.createDataFrame([], "reason string, n bigint")
    joined = reasons.join(counted, "reason", "left")
    return joined.select("reason", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
