"""Streams whose results do not depend on how their input was cut.

Run files repeat lines: one transaction may arrive in several runs and batches,
and the earliest run's row is the one that counts. These streams therefore keep,
for every id, the row that counts so far. When a batch brings an id's earlier
row, the change is recorded as the new row and the one that it takes back, and
every total is a sum of such changes. Totals are kept per run where lateness
depends on the run. All of it lies in committed batch folders (see
:mod:`sinks`), so a stop or a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.columns import cust_type, parse_date_text
from storeline.operators.inventory import final_stock
from storeline.operators.lines import pick_one
from storeline.sources.tables import POSITION
from storeline.streaming import sinks

RUN = "struct<run_time string, run_id string>"
FIELDS = "struct<day date, cust_type string, value double, product_id long, quantity long>"
LINES = f"transaction_id long, run {RUN}, line {FIELDS}, old_run {RUN}, old_line {FIELDS}"
DAYS = "run_time string, day date, cust_type string, revenue double, lines long"
RUNS = "run_time string, last_day date"
CLOSED = "day date, cust_type string, revenue double, lines long"


def stream_lines(tx_stream: DataFrame) -> DataFrame:
    """Streamed transaction rows with parsed dates and their stored position."""
    return tx_stream.select(
        "transaction_id", F.struct("run_time", "run_id").alias("run"), F.struct(
            parse_date_text("date_purchased").alias("day"), cust_type("cust_type").alias("cust_type"),
            (F.col("unit_price") * F.col("quantity")).alias("value"), "product_id",
            F.col("quantity").cast("long").alias("quantity")).alias("line"),
        F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")).alias(POSITION))


def count_lines(batch: DataFrame, target: str, batch_id: int) -> DataFrame:
    """Record which rows of a batch count from now on, and return the changes:
    ``sign`` 1 for rows that count, -1 for rows that no longer do.

    Of an id's rows the earliest run's counts, of that run's the one stored
    first. Ids rise from run to run, so of earlier batches only files whose range
    of ids meets this batch's are read.
    """
    spark = batch.sparkSession
    own = pick_one(batch, ["transaction_id"], [F.col("run")])
    low, high = batch.agg(F.min("transaction_id"), F.max("transaction_id")).first()
    seen = sinks.read_committed(spark, target, LINES, before=batch_id)
    if low is not None:
        seen = seen.where(F.col("transaction_id").between(low, high))
    counts = seen.groupBy("transaction_id").agg(F.min_by(F.struct("run", "line"), "run").alias("old"))
    changed = own.join(counts, "transaction_id", "left").where("old is null or run < old.run").select(
        "transaction_id", "run", "line", F.col("old.run").alias("old_run"), F.col("old.line").alias("old_line"))
    sinks.write_batch(changed, target, batch_id)
    written = spark.read.schema(LINES).parquet(f"{target}/batch={batch_id}")
    return written.select("run", "line", F.lit(1).alias("sign")).unionByName(
        written.where("old_run is not null").select(F.col("old_run").alias("run"), F.col("old_line").alias("line"),
                                                    F.lit(-1).alias("sign")))


def daily_totals(days: DataFrame, runs: DataFrame, lateness: int | None) -> DataFrame:
    """Per day and customer type the revenue and lines on time, and late lines.

    A run's lines are late when they are dated more than ``lateness`` days
    before the latest date that any earlier run brought.
    """
    if lateness is None:
        late, dated = F.lit(False), days
    else:
        earlier = Window.orderBy("run_time").rowsBetween(Window.unboundedPreceding, -1)  # one row a run date
        frontier = runs.select("run_time", F.max("last_day").over(earlier).alias("frontier"))
        dated = days.join(frontier, "run_time", "left")
        late = F.coalesce(F.col("day") < F.date_sub("frontier", lateness), F.lit(False))
    return dated.groupBy("day", "cust_type").agg(
        F.coalesce(F.sum(F.when(~late, F.col("revenue"))), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(F.when(~late, F.col("lines"))), F.lit(0)).alias("lines"),
        F.coalesce(F.sum(F.when(late, F.col("lines"))), F.lit(0)).alias("late_lines")).where("lines + late_lines > 0")


def closing_day(runs: DataFrame | None, lateness: int | None):
    """The first day that lines of the newest run, or later ones, can still be on time for."""
    if runs is None or lateness is None:
        return None
    newest = runs.agg(F.max("run_time")).first()[0]
    return runs.where(F.col("run_time") < newest).agg(F.date_sub(F.max("last_day"), lateness)).first()[0]


def daily_sales(tx_stream: DataFrame, target: str, checkpoint: str, lateness: int | None = None) -> dict:
    """Daily sales by customer type from streamed run files.

    A day is published, once and for good, when no line of the runs to come can
    be on time for it: its revenue and lines are then final. Without a bound no
    day closes while the stream goes on. :func:`finished_days` gives all days
    once the input has ended, with the lines that came too late.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        changes = count_lines(df, f"{target}/lines", batch_id).where("line.day is not null").select(
            "run.run_time", "line.day", "line.cust_type",
            (F.coalesce("line.value", F.lit(0.0)) * F.col("sign")).alias("revenue"), F.col("sign").cast("long").alias("lines"))
        days = sinks.latest_committed(spark, f"{target}/days", DAYS, before=batch_id)
        days = changes if days is None else days.unionByName(changes)
        days = days.groupBy("run_time", "day", "cust_type").agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))
        sinks.write_batch(days.where("lines <> 0"), f"{target}/days", batch_id)
        before = sinks.latest_committed(spark, f"{target}/runs", RUNS, before=batch_id)
        runs = df.select("run.run_time", F.col("line.day").alias("last_day"))
        runs = (runs if before is None else before.unionByName(runs)).groupBy("run_time").agg(F.max("last_day").alias("last_day"))
        sinks.write_batch(runs, f"{target}/runs", batch_id)
        if lateness is not None:
            days, runs = (sinks.latest_committed(spark, f"{target}/{name}", schema, before=batch_id + 1)
                          for name, schema in (("days", DAYS), ("runs", RUNS)))
            start, end = closing_day(before, lateness), closing_day(runs, lateness)
            closed = daily_totals(days, runs, lateness).where(F.col("day") < F.lit(end))
            closed = closed if start is None else closed.where(F.col("day") >= F.lit(start))
            sinks.write_batch(closed.where("lines > 0").select("day", "cust_type", "revenue", "lines"), f"{target}/closed", batch_id)

    return sinks.run_available(stream_lines(tx_stream).writeStream.foreachBatch(batch), checkpoint)


def closed_days(spark, target: str) -> DataFrame:
    """The days published so far, each once."""
    return sinks.read_committed(spark, f"{target}/closed", CLOSED)


def finished_days(spark, target: str, lateness: int | None = None) -> DataFrame:
    """All days of a stream whose input has ended."""
    days, runs = (sinks.latest_committed(spark, f"{target}/{name}", schema) for name, schema in (("days", DAYS), ("runs", RUNS)))
    if days is None:
        days, runs = spark.createDataFrame([], DAYS), spark.createDataFrame([], RUNS)
    return daily_totals(days, runs, lateness)


# ------------------------------------------------------------------ stock

ORDERS = "order_id long"
MOVES = "product_id long, day date, sold long, received long, rows long"
LEVELS = "product_id long, closing long, batch long"


def stock_levels(tx_stream: DataFrame, orders_stream: DataFrame, opening: DataFrame, target: str, checkpoint: str) -> dict:
    """Closing stock of every product from streamed sales and restock arrivals.

    A batch adds its changes to the products' daily movements. The stock of the
    products that moved is then computed again from all their days in order,
    sales before receipts and never below zero, so a late movement reaches every
    day after it. :func:`current_levels` reads the newest stock of each product.
    """
    arrivals = orders_stream.where("order_id is not null").select("order_id", F.struct(
        F.col("arrives_on").alias("day"), "product_id", F.col("quantity").cast("long").alias("quantity")).alias("arrival"))
    both = stream_lines(tx_stream).unionByName(arrivals, allowMissingColumns=True)

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        none = F.lit(0).cast("long")
        amount = F.coalesce("line.quantity", none)
        sold = count_lines(df.where("run is not null"), f"{target}/lines", batch_id).where("line.day is not null").select(
            "line.product_id", "line.day", (amount * F.col("sign")).alias("sold"), none.alias("received"), F.col("sign").cast("long").alias("rows"))
        seen = sinks.read_committed(spark, f"{target}/orders", ORDERS, before=batch_id)
        new = df.where("order_id is not null").dropDuplicates(["order_id"]).join(seen, "order_id", "left_anti")
        received = new.where("arrival.day is not null").select(
            "arrival.product_id", "arrival.day", none.alias("sold"), F.coalesce("arrival.quantity", none).alias("received"),
            F.lit(1).cast("long").alias("rows"))
        moves = sold.unionByName(received).groupBy("product_id", "day").agg(
            *[F.sum(c).alias(c) for c in ("sold", "received", "rows")])
        sinks.write_batch(moves, f"{target}/moves", batch_id)
        sinks.write_batch(new.select("order_id"), f"{target}/orders", batch_id)
        every = sinks.read_committed(spark, f"{target}/moves", MOVES, before=batch_id + 1)
        moved = spark.read.schema(MOVES).parquet(f"{target}/moves/batch={batch_id}").select("product_id").distinct()
        levels = final_stock(every.join(moved, "product_id", "left_semi"), opening)
        sinks.write_batch(levels.withColumn("batch", F.lit(batch_id).cast("long")), f"{target}/levels", batch_id)

    return sinks.run_available(both.writeStream.foreachBatch(batch), checkpoint)


def current_levels(opening: DataFrame, target: str) -> DataFrame:
    """The stock of every product as of the last day with a movement."""
    spark = opening.sparkSession
    levels = sinks.read_committed(spark, f"{target}/levels", LEVELS).groupBy("product_id").agg(F.max_by("closing", "batch").alias("closing"))
    moves = sinks.read_committed(spark, f"{target}/moves", MOVES)
    last = moves.groupBy("day").agg(F.sum("rows").alias("rows")).where("rows > 0").agg(F.max("day").alias("last_day"))
    closing = F.coalesce("closing", "opening").cast("long")
    return opening.join(levels, "product_id", "left").join(F.broadcast(last)).select(  # one row
        "product_id", "last_day", closing.alias("closing"), (closing == 0).alias("stockout"))
