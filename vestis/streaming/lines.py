"""Structured Streaming over the purchase-line feed.

The feed re-sends some lines (same ``line_id``, every column equal) and may
deliver lines out of ``ingested_at`` order.  Every job here:

* reads the feed as a file stream with the declared schema (NaN -> null);
* drops re-sent lines with a streaming ``dropDuplicates`` on ``line_id``.  By
  default the deduplication state keeps every line id seen, so no line is ever
  lost however it is ordered.  When the feed is known to arrive in
  ``ingested_at`` order, ``delay`` bounds that state instead: the
  watermark runs on arrival time and ``dropDuplicatesWithinWatermark`` forgets
  a line id once the watermark has passed it (a copy arriving later is then
  late and skipped too);
* never filters on ``order_date``: lines for old purchase days are applied
  whenever they arrive;
* keeps its progress in a checkpoint folder, so a stopped job restarts where
  it left off.

Sinks are exactly-once: the clean line table is a file sink; aggregates are
written per micro-batch into a ``batch_id=<n>`` folder that a replayed batch
overwrites, and readers combine those folders.  For large feeds use the
RocksDB state store provider, since the deduplication state grows with the
number of distinct lines unless it is bounded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vestis.sources.readers import conform
from vestis.sources.schemas import PURCHASE_LINES

ARRIVAL = "_arrival"
LINE_COLUMNS = PURCHASE_LINES.names
DEFAULT_DEDUP_DELAY: str | None = None


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the purchase-line files under ``source`` (a folder, or one file)."""
    reader = spark.readStream.schema(PURCHASE_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = source[len("file:"):] if source.startswith("file:") else source
    if os.path.isfile(local):
        reader = reader.option("pathGlobFilter", os.path.basename(local))
        source = os.path.dirname(source.rstrip("/"))
    return conform(reader.parquet(source), "purchase_lines")


def unique_lines(stream: DataFrame, delay: str | None = DEFAULT_DEDUP_DELAY) -> DataFrame:
    """Lines with a customer, each ``line_id`` once (see the module notes)."""
    known = stream.where(F.col("customer_id").isNotNull())
    if delay is None:
        return known.dropDuplicates(["line_id"])
    return (known.withColumn(ARRIVAL, F.col("ingested_at").cast("timestamp"))
            .withWatermark(ARRIVAL, delay)
            .dropDuplicatesWithinWatermark(["line_id"])
            .drop(ARRIVAL))


def quarantined_lines(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("customer_id").isNull())


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def start_line_ingest(spark: SparkSession, source: str, out_dir: str, available_now: bool = True,
                      interval: str | None = None, max_files_per_trigger: int | None = None,
                      delay: str | None = DEFAULT_DEDUP_DELAY) -> list[StreamingQuery]:
    """Start the clean-line and quarantine streams into ``out_dir/lines`` and
    ``out_dir/quarantine`` (checkpoints under ``out_dir/_checkpoints``)."""
    stream = line_stream(spark, source, max_files_per_trigger)
    clean = unique_lines(stream, delay).select(*LINE_COLUMNS)
    q1 = _trigger(clean.writeStream.format("parquet").outputMode("append")
                  .option("path", f"{out_dir}/lines")
                  .option("checkpointLocation", f"{out_dir}/_checkpoints/lines"), available_now, interval).start()
    q2 = _trigger(quarantined_lines(stream).writeStream.format("parquet").outputMode("append")
                  .option("path", f"{out_dir}/quarantine")
                  .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine"),
                  available_now, interval).start()
    return [q1, q2]


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def _net():
    return F.col("revenue") * (F.lit(1.0) - F.coalesce(F.col("discount_rate"), F.lit(0.0)))


def start_customer_totals(spark: SparkSession, source: str, out_dir: str, available_now: bool = True,
                          interval: str | None = None, max_files_per_trigger: int | None = None,
                          delay: str | None = DEFAULT_DEDUP_DELAY) -> StreamingQuery:
    """Running per-customer totals as a stateful streaming aggregation.  Each
    micro-batch writes the customers whose totals changed to
    ``out_dir/customer_totals/batch_id=<n>``; :func:`read_customer_totals`
    takes each customer's latest row."""
    lines = unique_lines(line_stream(spark, source, max_files_per_trigger), delay)
    totals = lines.groupBy("customer_id").agg(
        F.count("line_id").alias("lines"),
        F.sum("revenue").alias("gross_revenue"),
        F.sum(_net()).alias("net_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    writer = (totals.writeStream.outputMode("update")
              .foreachBatch(_batch_writer(f"{out_dir}/customer_totals"))
              .option("checkpointLocation", f"{out_dir}/_checkpoints/customer_totals"))
    return _trigger(writer, available_now, interval).start()


def read_customer_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    log = spark.read.parquet(f"{out_dir}/customer_totals")
    latest = log.groupBy("customer_id").agg(
        F.max_by(F.struct("lines", "gross_revenue", "net_revenue", "first_order_date", "last_order_date"),
                 "batch_id").alias("t"))
    return latest.select(
        "customer_id", F.col("t.lines").cast("long").alias("lines"),
        F.coalesce("t.gross_revenue", F.lit(0.0)).alias("gross_revenue"),
        F.coalesce("t.net_revenue", F.lit(0.0)).alias("net_revenue"),
        F.col("t.first_order_date").alias("first_order_date"),
        F.col("t.last_order_date").alias("last_order_date"))


def start_daily_revenue(spark: SparkSession, source: str, out_dir: str, available_now: bool = True,
                        interval: str | None = None, max_files_per_trigger: int | None = None,
                        delay: str | None = DEFAULT_DEDUP_DELAY) -> StreamingQuery:
    """Daily revenue by channel.  Each micro-batch writes its own partial
    aggregate per (order day, channel, customer) to
    ``out_dir/daily_deltas/batch_id=<n>``; no aggregate state is kept, so a
    line for any past day, however late, is simply added by the reader."""
    lines = unique_lines(line_stream(spark, source, max_files_per_trigger), delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        delta = (batch.groupBy(F.to_date("order_date").alias("order_day"), "channel", "customer_id")
                 .agg(F.count("line_id").alias("lines"), F.sum("revenue").alias("gross_revenue"),
                      F.sum(_net()).alias("net_revenue")))
        delta.write.mode("overwrite").parquet(f"{out_dir}/daily_deltas/batch_id={batch_id}")

    writer = (lines.writeStream.outputMode("append").foreachBatch(write)
              .option("checkpointLocation", f"{out_dir}/_checkpoints/daily_revenue"))
    return _trigger(writer, available_now, interval).start()


def read_daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    deltas = spark.read.parquet(f"{out_dir}/daily_deltas")
    per_buyer = deltas.groupBy("order_day", "channel", "customer_id").agg(
        F.sum("lines").alias("lines"), F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("net_revenue").alias("net_revenue"))
    return per_buyer.groupBy("order_day", "channel").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.coalesce(F.sum("gross_revenue"), F.lit(0.0)).alias("gross_revenue"),
        F.coalesce(F.sum("net_revenue"), F.lit(0.0)).alias("net_revenue"),
        F.count(F.lit(1)).cast("long").alias("buyers"))


def await_all(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
