"""Reading the warehouse's input tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chanlake import schemas

DECLARED = {
    "message_files": schemas.FILE_LISTING,
    "image_files": schemas.IMAGE_LISTING,
    "stored_messages": schemas.RAW_MESSAGES,
    "stored_images": schemas.RAW_IMAGES,
    "detection_log": schemas.DETECTIONS,
    "channel_feed": schemas.FEED,
    "tracked_channels": schemas.TRACKED_CHANNELS,
    "detector_classes": schemas.DETECTOR_CLASSES,
    "report_requests": schemas.REPORT_REQUESTS,
}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it arrives in fewer partitions.

    A small table stored as a single row group reads as one task; on large
    inputs, which already split into many partitions, this changes nothing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


# Tables whose rows are heavy to process (documents, image bytes).
SPREAD = ("message_files", "image_files", "channel_feed", "stored_messages")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared columns, in declared order."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = DECLARED.get(name)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return spread(df) if name in SPREAD else df
