"""The message lake: one JSON document per file at ``<date>/<channel>/<id>.json``.

Every scan takes a *file listing* DataFrame with ``path`` (relative to the
lake root), ``modified`` and ``content`` columns.  ``read_listing`` builds
one from files on the cluster file system; ``read_converted`` builds one from
the line-delimited layout that ``convert_layout`` writes, so every later
step is the same for both layouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake import storage
from chanlake.functions.json import parse_object


def _decoded_relative(path_col, root: str):
    # _metadata.file_path is a URL; decode it (keeping '+') and strip the root.
    decoded = F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"^.*?" + _root_tail(root) + "/", "")


def _root_tail(root: str) -> str:
    import re
    return re.escape(root.rstrip("/").split(":", 1)[-1].lstrip("/"))


def read_listing(spark: SparkSession, root: str) -> DataFrame:
    """List the lake's ``*/*/*.json`` files with their whole text as content.

    Spark's file sources skip names starting with '_' or '.', so run
    manifests (``_scrape_metadata.json``) are not listed.  They carry no
    message id and would be rejected anyway; only the audit's ``no_id``
    count differs from a listing table that includes them.
    """
    df = spark.read.text(f"{root.rstrip('/')}/*/*/*.json", wholetext=True)
    return df.select(
        _decoded_relative(F.col("_metadata.file_path"), root).alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("value").alias("content"))


def is_document_path(path) -> F.Column:
    """True for a path exactly two folders deep whose file name ends in '.json'."""
    parts = F.split(path, "/")
    return ((F.size(parts) == 3) & (F.get(parts, 0) != "") & (F.get(parts, 1) != "")
            & (F.get(parts, 2) != "") & F.get(parts, 2).endswith(".json"))


def scan(listing: DataFrame) -> DataFrame:
    """Documents of the lake: files exactly two folders deep whose name ends in '.json'.

    Columns: path, lake_date (first folder, as written), channel_username
    (second folder, as written), file_name, document (the content unchanged),
    plus ``modified`` when the listing has it.  Run manifests are documents
    too; deeper or shallower paths and other endings are left out.
    """
    parts = F.split(F.col("path"), "/")
    extra = ["modified"] if "modified" in listing.columns else []
    return listing.where(is_document_path(F.col("path"))).select(
        "path",
        F.get(parts, 0).alias("lake_date"),
        F.get(parts, 1).alias("channel_username"),
        F.get(parts, 2).alias("file_name"),
        F.col("content").alias("document"),
        *extra)


def converted_records(scanned: DataFrame) -> DataFrame:
    """Documents that parse as a JSON object, as one-line JSON (last repeated key wins)."""
    doc = parse_object(F.col("document"))
    return (scanned.select(F.col("path").alias("source_path"), "lake_date",
                           F.col("channel_username").alias("channel"),
                           F.to_json(doc).alias("document"))
            .where(F.col("document").isNotNull()))


def convert_layout(records: DataFrame, root: str, landing_id: str | None = None) -> str:
    """Write records as JSON Lines partitioned by lake_date and channel, as one landing.

    Each call writes a new ``landing=<id>`` folder under ``root`` (one file
    per date and channel, several for a very large one); readers take each date-and-channel partition from
    the newest landing that holds it, so the partitions present in
    ``records`` replace earlier versions while other partitions stay as
    they are, and nothing is deleted.  Returns the landing id.
    """
    from chanlake.session import new_run_id
    landing_id = landing_id or new_run_id("landing")
    storage.write_once(storage.deal_for_writing(records, ("lake_date", "channel"), "source_path", "document"),
                       f"{root.rstrip('/')}/{storage.LANDING_COLUMN}={landing_id}",
                       fmt="json", partition_by=("lake_date", "channel"))
    return landing_id


def read_converted(spark: SparkSession, root: str) -> DataFrame:
    """A file listing over the converted layout, equal to the original lake's."""
    df = (spark.read.schema("source_path STRING, document STRING, landing STRING, lake_date STRING, "
                            "channel STRING")
          .option("basePath", root).json(root)
          .select("*", F.col("_metadata.file_modification_time").alias("modified")))
    current = storage.newest_landing(df, root, ("lake_date", "channel"))
    return current.select(F.col("source_path").alias("path"), "modified", F.col("document").alias("content"))
