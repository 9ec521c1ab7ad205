"""Publishing marts without rows that fail a declared data check.

Failures that one row shows by itself are counted while the marts are
computed, and the rows that fail go to a quarantine table with their reasons.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake import DEFAULT_RUN_TS, storage
from chanlake.operators import marts, quality, staging
from chanlake.plans.loads import CALENDAR, Warehouse, open_warehouse
from chanlake.session import new_run_id

HELD_BACK = ("model", "message_id", "image_path", "detected_object_class", "failed_checks")


def publish_checked(wh: Warehouse, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build the marts and publish their sound rows; returns the rows held back.

    A detection is also held back when its message is.  Writes the four marts,
    ``held_back`` (with the failed checks of each row) and ``check_results``
    (failures per declared check over all rows built).  View counts are staged
    leniently.  Facts are written to the checkpoint folder once, before they
    are divided.
    """
    failures = quality.RowFailures()
    stg = staging.stg_messages(failures.watch(wh.read("raw_messages"), "raw_messages"), views=staging.LENIENT).checkpoint()
    images = failures.watch(wh.read("raw_images"), "raw_images").checkpoint()

    def checked(df: DataFrame, model: str) -> DataFrame:
        return failures.watch(df, model).withColumn("failed_checks", quality.failed_checks(model))

    messages = checked(marts.fct_messages(stg, staging.stg_images(images), run_ts), "fct_messages").checkpoint()
    held = messages.where(F.size("failed_checks") > 0)
    reason = F.when(F.col("_held"), F.array(F.lit("relationships.message_id"))).otherwise(F.array().cast("array<string>"))
    detections = (checked(marts.fct_image_detections(wh.read("detections"), messages, run_ts), "fct_image_detections")
                  .join(held.select("message_id", F.lit(True).alias("_held")).distinct(), "message_id", "left")
                  .withColumn("failed_checks", F.array_sort(F.concat("failed_checks", reason))).drop("_held").checkpoint())
    built = {"dim_channels": failures.watch(marts.dim_channels(stg), "dim_channels").checkpoint(),
             "dim_dates": failures.watch(marts.dim_dates(wh.spark, *CALENDAR), "dim_dates").checkpoint(),
             "fct_messages": messages, "fct_image_detections": detections}

    run = new_run_id("checked")
    for name, df in built.items():
        sound = df.where(F.size("failed_checks") == 0).drop("failed_checks") if "failed_checks" in df.columns else df
        storage.write_snapshot(sound, wh.path(name), run)
    compared = quality.key_checks(built | {"raw_messages": wh.read("raw_messages"), "raw_images": images})
    results = wh.spark.createDataFrame(failures.rows(), "test STRING, model STRING, column_name STRING, failures BIGINT")
    for part in compared:
        results = results.unionByName(part)
    storage.write_snapshot(results, wh.path("check_results"), run)
    rows = (held.select(F.lit("fct_messages").alias("model"), "message_id", "failed_checks")
            .unionByName(detections.where(F.size("failed_checks") > 0)
                         .select(F.lit("fct_image_detections").alias("model"), "message_id", "image_path",
                                 "detected_object_class", "failed_checks"), allowMissingColumns=True))
    return wh.spark.read.parquet(storage.write_snapshot(rows.select(*HELD_BACK), wh.path("held_back"), run))


def publish_checked_marts(spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Publish marts of the stored raw tables without the rows that fail a declared check; the rows held back."""
    return publish_checked(open_warehouse(spark, folder, "checked-marts"), run_ts)
