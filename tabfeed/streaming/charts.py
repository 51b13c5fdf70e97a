"""Weekly charts of the most reviewed apps, corrected whenever late messages arrive.

Two logs are kept. One has each app's newest listing per week; newer ones replace older ones in
whatever order they come, so a batch only adds its own. The other has the finished chart of every
week that a batch touched. Both are merged from time to time, so reading them stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, StructType

from tabfeed.functions.times import utc_week_start
from tabfeed.streaming.sinks import latest_per_key, log_batch, merge_log, read_log

APP_WEEK = StructType().add("week_start", "date").add("app", "string").add("newest", StructType().add(
    "less_time", "long").add("less_reviews", "double").add("category", "string"))
WEEK_CHART = StructType().add("week_start", "date").add("chart", ArrayType(StructType().add(
    "category", "string").add("position", "integer").add("app", "string").add("reviews", "double")))


def newest_listings(log: DataFrame) -> DataFrame:
    """Each app's newest listing per week; of several, most reviews count, then the lowest category."""
    return log.groupBy("week_start", "app").agg(F.min("newest").alias("newest"))


def charts_of(newest: DataFrame, top: int) -> DataFrame:
    """One row per week with the first ``top`` apps of every category by reviews, ties by name."""
    apps = newest.select("week_start", "newest.category", "app", (-F.col("newest.less_reviews")).alias("reviews"))
    order = Window.partitionBy("week_start", "category").orderBy(F.desc("reviews"), "app")
    ranked = apps.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
    return ranked.groupBy("week_start").agg(
        F.collect_list(F.struct("category", "position", "app", "reviews")).alias("chart"))


def weekly_charts_sink(listings: DataFrame, path: str, checkpoint: str, top: int = 10,
                       merge_every: int = 20) -> DataStreamWriter:
    """Keep the charts of a stream of cleaned listings with ``timestamp`` under ``path``.

    Each batch updates the charts of the weeks it has listings of. A batch done again after a failure
    changes nothing.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, apps, charts = batch.sparkSession, f"{path}/apps", f"{path}/charts"
        own = batch.select(utc_week_start("timestamp").alias("week_start"), "app", F.struct(
            (-F.unix_micros("timestamp")).alias("less_time"), (-F.col("reviews")).alias("less_reviews"),
            "category").alias("newest"))
        log_batch(newest_listings(own), apps, batch_id)
        log = read_log(spark, apps, APP_WEEK)
        weeks = log.where(F.col("batch_id") == batch_id).select("week_start").distinct()
        touched = newest_listings(log.join(F.broadcast(weeks), "week_start", "left_semi"))
        log_batch(charts_of(touched, top), charts, batch_id)
        if (batch_id + 1) % merge_every == 0:
            merge_log(newest_listings(log).withColumn("batch_id", F.lit(batch_id).cast("long")), apps, batch_id)
            merge_log(latest_per_key(read_log(spark, charts, WEEK_CHART), ["week_start"]), charts, batch_id)

    return listings.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)


def read_charts(spark: SparkSession, path: str) -> DataFrame:
    """Current charts: ``week_start``, ``category``, ``position``, ``app``, ``reviews`` and
    ``previous_position``, the app's place in that category's chart of the week before."""
    weeks = latest_per_key(read_log(spark, f"{path}/charts", WEEK_CHART), ["week_start"])
    charts = weeks.select("week_start", F.inline("chart"))
    before = charts.select(F.date_add("week_start", 7).alias("week_start"), "category", "app",
                           F.col("position").alias("previous_position"))
    return charts.join(before, ["week_start", "category", "app"], "left").select(
        "week_start", "category", "position", "app", "reviews", "previous_position")
