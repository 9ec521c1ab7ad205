"""Table folders on the cluster file system.

Append-only tables are Parquet folders with one ``load_id=<load>.<attempt>``
folder per write; readers take committed folders only, so an attempt that was
cut short is never seen and never in the way.  What a load adds is decided by
key against the committed rows, so a repeated or replayed load adds what is
missing and nothing else.  Fully rebuilt tables are written as numbered
``snapshot=`` folders and read back from the highest committed number, so a
rebuild never deletes the table it replaces while readers use it.
"""

from __future__ import annotations

import math
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chanlake.operators.joins import broadcast_if_small

LOAD_COLUMN = "load_id"
SNAPSHOT_PREFIX = "snapshot="


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible sub-folders of ``path`` (none when it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p)
                  if s.isDirectory() and not s.getPath().getName().startswith(("_", ".")))


def committed(spark: SparkSession, table: str, column: str = LOAD_COLUMN) -> list[str]:
    """Values of the partition folders ``column=<value>`` of a table whose write was committed."""
    fs, pattern = _fs(spark, f"{table}/{column}=*/_SUCCESS")
    return sorted(found.getPath().getParent().getName().partition("=")[2] for found in fs.globStatus(pattern) or [])


def write_once(df: DataFrame, path: str, skip_empty: bool = False,
               partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> bool:
    """Write ``df`` to ``path`` unless a committed write is already there.

    Nothing is ever deleted: when an earlier attempt left data files without a
    commit marker, the new attempt goes to a folder beside it whose name sorts
    right after.  Returns whether anything was written.
    """
    spark = df.sparkSession
    parent, _, name = path.rpartition("/")
    attempts = [found for found in child_names(spark, parent) if found == name or found.startswith(f"{name}.")]
    if any(exists(spark, f"{parent}/{found}/_SUCCESS") for found in attempts):
        return False
    if skip_empty and df.isEmpty():
        return False
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{path}.{len(attempts):04d}" if attempts else path)
    return True


def append_load(df: DataFrame, table: str, load_id: str, skip_empty: bool = True) -> str | None:
    """Add ``df`` to an append-only table as a new attempt of ``load_id``.

    Returns the id of the attempt, or None when ``skip_empty`` and there are no
    rows.  ``df`` should be materialised (checkpointed or freshly read): it may
    be evaluated twice.
    """
    if skip_empty and df.isEmpty():
        return None
    attempt = f"{load_id}.{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(f"{table}/{LOAD_COLUMN}={attempt}")
    return attempt


def read_loads(spark: SparkSession, table: str, schema: StructType, only: list[str] | None = None,
               with_load_id: bool = False) -> DataFrame:
    """Committed rows of an append-only table with its declared columns.

    ``only`` keeps the attempts it lists.  A table without any reads as empty.
    """
    full = StructType(list(schema.fields) + [StructField(LOAD_COLUMN, StringType())])
    loads = committed(spark, table) if only is None else only
    df = (spark.read.schema(full).option("basePath", table).parquet(*(f"{table}/{LOAD_COLUMN}={load}" for load in loads))
          if loads else spark.createDataFrame([], full))
    return df.select(*(f.name for f in schema.fields), *([LOAD_COLUMN] if with_load_id else []))


LANDING_COLUMN = "landing"
# Bytes of one partition folder that one task writes.
BYTES_PER_TASK = 256 * 1024 * 1024
# Partition folders that one task writes; creating a file takes longer than filling a small one.
FOLDERS_PER_TASK = 200


def deal_for_writing(df: DataFrame, partition: tuple[str, ...], name: str, content: str,
                     most_bytes: int = BYTES_PER_TASK) -> DataFrame:
    """``df`` dealt by its ``partition`` columns, so each folder gets few files and no task a very large folder.

    One task writes a whole folder of the first column where it can, since
    making and moving folders takes longer than filling small ones.  The
    folders in one with more than ``FOLDERS_PER_TASK`` are dealt to several
    tasks, and so are, by their ``name``, the rows of a folder with more than
    ``most_bytes`` of ``content``.  The number of tasks follows the folders and
    bytes to write.  Sizes are summed up first, so pass materialised rows.
    """
    first, rest = partition[0], partition[1:]
    size = F.sum(F.octet_length(content))
    folders = df.groupBy(*partition).agg(size.alias("_bytes"), F.ceil(size / most_bytes).alias("_tasks"))
    large = folders.where("_tasks > 1").select(*partition, "_tasks")
    wide = (folders.groupBy(first).agg(F.ceil(F.count("*") / FOLDERS_PER_TASK).alias("_slices")).where("_slices > 1"))
    count, total = folders.agg(F.count("*"), F.sum("_bytes")).first()
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(count, cores), math.ceil(count / FOLDERS_PER_TASK), math.ceil((total or 0) / most_bytes))
    task = F.pmod(F.xxhash64(name), F.coalesce("_tasks", F.lit(1)))
    part = F.pmod(F.xxhash64(*rest), F.coalesce("_slices", F.lit(1))) if rest else F.lit(0)
    return (df.join(broadcast_if_small(large), list(partition), "left").join(broadcast_if_small(wide), first, "left")
            .withColumn("_task", task).withColumn("_slice", part)
            .repartition(tasks, first, "_slice", "_task").select(*df.columns))


def newest_landing(df: DataFrame, root: str, partition: tuple[str, ...]) -> DataFrame:
    """Rows of the newest committed landing holding each partition of a versioned lake.

    A lake written as ``landing=<id>/<partition columns>/...`` keeps every
    landing; a partition landed again is replaced for readers by the newer
    landing, and nothing is deleted.  Landing ids sort in time order.
    """
    landings = committed(df.sparkSession, root, LANDING_COLUMN)
    df = df.where(F.col(LANDING_COLUMN).isin(landings))
    if len(landings) == 1:  # nothing to choose from, so the files are opened only once
        return df
    latest = df.groupBy(*partition).agg(F.max(LANDING_COLUMN).alias(LANDING_COLUMN))
    return df.join(latest, [*partition, LANDING_COLUMN], "left_semi")


def write_snapshot(df: DataFrame, table: str, label: str) -> str:
    """Write a full new version of a rebuilt table, numbered after all others; returns its folder."""
    numbers = [int(found.group(1)) for name in child_names(df.sparkSession, table)
               if (found := re.match(rf"{SNAPSHOT_PREFIX}(\d+)", name))]
    path = f"{table}/{SNAPSHOT_PREFIX}{max(numbers, default=-1) + 1:010d}-{label}"
    df.write.mode("errorifexists").parquet(path)
    return path


def snapshots(spark: SparkSession, table: str) -> list[str]:
    """Folders of all committed snapshots of a rebuilt table, oldest first."""
    return [f"{table}/{name}" for name in child_names(spark, table) if name.startswith(SNAPSHOT_PREFIX)
            and exists(spark, f"{table}/{name}/_SUCCESS")]


def latest_snapshot(spark: SparkSession, table: str) -> str | None:
    return next(reversed(snapshots(spark, table)), None)


def read_snapshot(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame:
    """The newest committed snapshot of a rebuilt table."""
    path = latest_snapshot(spark, table)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no snapshot of {table}")
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
