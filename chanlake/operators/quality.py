"""Data-quality checks over the raw tables and marts.

Each check returns offending rows and passes when there are none.  The
suite computes all not-null and expression rules of one table in a single
aggregate pass, and each uniqueness and relationship rule with one grouped
or anti-joined pass; grouping is pre-aggregated map-side, so a hot value
cannot gather its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from chanlake.functions.sql import with_views
from chanlake.operators.marts import DETECTION_VIEWS, MART_VIEWS, Marts

# The declared rules: (model, column) pairs.
UNIQUE_RULES = [
    ("raw_messages", "message_id"), ("raw_images", "image_path"),
    ("dim_channels", "channel_sk"), ("dim_channels", "channel_username"),
    ("dim_dates", "date_pk"), ("dim_dates", "date_id"), ("fct_messages", "message_id"),
]
NOT_NULL_RULES = [
    ("raw_messages", "message_id"), ("raw_images", "message_id"), ("raw_images", "image_path"),
    ("dim_channels", "channel_sk"), ("dim_channels", "channel_username"),
    ("dim_dates", "date_pk"), ("dim_dates", "date_id"),
    ("fct_messages", "message_id"), ("fct_messages", "channel_fk"), ("fct_messages", "date_fk"),
    ("fct_messages", "message_views"), ("fct_messages", "num_images_attached"),
    ("fct_image_detections", "message_id"), ("fct_image_detections", "image_path"),
    ("fct_image_detections", "detected_object_class"), ("fct_image_detections", "confidence_score"),
]
RELATIONSHIP_RULES = [
    ("fct_messages", "channel_fk", "dim_channels", "channel_sk"),
    ("fct_messages", "date_fk", "dim_dates", "date_pk"),
    ("fct_image_detections", "message_id", "fct_messages", "message_id"),
]
EXPRESSION_RULES = [
    ("fct_messages", "message_views", "message_views >= 0"),
    ("fct_messages", "num_images_attached", "num_images_attached >= 0"),
]
IMAGE_CONSISTENCY = ("fct_messages", "has_image_attachment")


def _as_text(c) -> F.Column:
    # Dates render as yyyy-MM-dd, everything else as its string cast.
    return F.col(c).cast("string")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring more than once, with their number of rows."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.where(F.col(column).isNull())


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null key has no parent row."""
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-null child keys with no parent, with ``child_rows`` per key.

    Child rows are counted per key first (combined map-side), so a key
    carried by a third of the child's rows costs one row in the anti join.
    """
    keys = (child.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent.select(F.col(field).alias("_parent_key")).distinct()
    return keys.join(parents, F.col(column) == F.col("_parent_key"), "left_anti")


def check_expression(df: DataFrame, expression: str) -> DataFrame:
    """Rows where the predicate is false; null passes."""
    return df.where(~F.coalesce(F.expr(expression), F.lit(True)))


def check_image_consistency(fct: DataFrame) -> DataFrame:
    """Ids of messages flagged as photo posts with no image row."""
    return (fct.where(F.col("has_image_attachment") & (F.col("num_images_attached") == 0))
            .select("message_id"))


def tables_of(marts: Marts, raw_messages: DataFrame, raw_images: DataFrame) -> dict[str, DataFrame]:
    return {"raw_messages": raw_messages, "raw_images": raw_images,
            "dim_channels": marts.dim_channels, "dim_dates": marts.dim_dates,
            "fct_messages": marts.fct_messages, "fct_image_detections": marts.fct_image_detections}


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """model, column_name, value (as text), occurrences for every duplicated value.

    The key values of all rules are stacked into (model, column, value) rows
    and counted with one shuffle; text is a faithful key for the id, name
    and date columns checked.
    """
    parts = []
    for model in dict.fromkeys(m for m, _ in UNIQUE_RULES):
        cols = [c for m, c in UNIQUE_RULES if m == model]
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _as_text(c).alias("value"))
                                      for c in cols]))
        parts.append(tables[model].select(stacked.alias("_k")).select(
            F.lit(model).alias("model"), "_k.column_name", "_k.value"))
    keys = _union(parts).where(F.col("value").isNotNull())
    counts = keys.groupBy("model", "column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") > 1)


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """model, column_name, null_rows for every not-null rule with nulls."""
    return not_null_counts(tables).where(F.col("null_rows") > 0)


def not_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """model, column_name, null_rows for every not-null rule; one pass per table."""
    parts = []
    for model in dict.fromkeys(m for m, _ in NOT_NULL_RULES):
        cols = [c for m, c in NOT_NULL_RULES if m == model]
        counts = tables[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                               F.col(c).cast("bigint").alias("null_rows"))
                                      for c in cols]))
        parts.append(counts.select(stacked.alias("_r")).select(
            F.lit(model).alias("model"), "_r.column_name", "_r.null_rows"))
    return _union(parts)


def relationship_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """model, column_name, value, child_rows per distinct orphan key."""
    parts = []
    for child, column, parent, field in RELATIONSHIP_RULES:
        orphans = orphan_keys(tables[child].select(column), column, tables[parent], field)
        parts.append(orphans.select(
            F.lit(child).alias("model"), F.lit(column).alias("column_name"),
            _as_text(column).alias("value"), "child_rows"))
    return _union(parts)


def expression_violations(fct: DataFrame) -> DataFrame:
    """message_id and the violated rule for facts with negative views or image counts."""
    parts = [check_expression(fct, expr).select("message_id", F.lit(expr).alias("rule"))
             for _, _, expr in EXPRESSION_RULES]
    return _union(parts)


def row_checks(model: str) -> dict[tuple[str, str], Column]:
    """By test and column, the condition under which a row of ``model`` fails a check that needs no other row."""
    failing = {("not_null", column): F.col(column).isNull() for name, column in NOT_NULL_RULES if name == model}
    failing |= {("expression", column): ~F.coalesce(F.expr(rule), F.lit(True))
                for name, column, rule in EXPRESSION_RULES if name == model}
    if model == IMAGE_CONSISTENCY[0]:
        failing["image_consistency", IMAGE_CONSISTENCY[1]] = F.col("has_image_attachment") & (F.col("num_images_attached") == 0)
    return failing


def failed_checks(model: str) -> Column:
    """The row checks that a row of ``model`` fails, as sorted 'test.column' names."""
    names = [F.when(failing, F.lit(".".join(check))) for check, failing in row_checks(model).items()]
    return F.array_sort(F.array_compact(F.array(*names)))


class RowFailures:
    """Counts the failures of row checks while tables are computed for another purpose, without a pass of their own."""

    def __init__(self):
        self.counts: dict[str, Observation] = {}

    def watch(self, df: DataFrame, model: str) -> DataFrame:
        """``df`` unchanged; whoever runs it first also counts the failures of ``model``'s row checks."""
        self.counts[model] = Observation()
        return df.observe(self.counts[model], *(F.count_if(failing).alias(".".join(check))
                                                for check, failing in row_checks(model).items()))

    def rows(self) -> list[tuple[str, str, str, int]]:
        """(test, model, column_name, failures) of all watched tables, once they have been computed."""
        return [(check.split(".")[0], model, check.split(".")[1], failures)
                for model, counts in self.counts.items() for check, failures in counts.get.items()]


def key_checks(tables: dict[str, DataFrame]) -> list[DataFrame]:
    """test, model, column_name, failures of the checks that compare rows: uniqueness and relationships."""
    rules = tables["raw_messages"].sparkSession.createDataFrame(
        [(m, c) for m, c in UNIQUE_RULES], "model STRING, column_name STRING")
    duplicated = unique_violations(tables).groupBy("model", "column_name").agg(
        F.count(F.lit(1)).alias("failures"))
    unique = [rules.join(F.broadcast(duplicated), ["model", "column_name"], "left").select(
        F.lit("unique").alias("test"), "model", "column_name",
        F.coalesce("failures", F.lit(0)).alias("failures"))]
    return unique + [orphan_keys(tables[ch].select(c), c, tables[p], f)
                     .agg(F.coalesce(F.sum("child_rows"), F.lit(0)).alias("failures"))
                     .select(F.lit("relationships").alias("test"), F.lit(ch).alias("model"),
                             F.lit(c).alias("column_name"), "failures")
                     for ch, c, p, f in RELATIONSHIP_RULES]


def run_suite(tables: dict[str, DataFrame]) -> DataFrame:
    """test, model, column_name, failures for all 29 declared checks."""
    not_null = not_null_counts(tables).select(F.lit("not_null").alias("test"), "model", "column_name",
                                              F.col("null_rows").alias("failures"))
    fct = tables["fct_messages"]
    row_rules = fct.agg(
        *[F.count_if(~F.coalesce(F.expr(e), F.lit(True))).alias(c) for _, c, e in EXPRESSION_RULES],
        F.count_if(F.col("has_image_attachment") & (F.col("num_images_attached") == 0)).alias("_consistency"))
    expressions = row_rules.select(F.explode(F.array(
        *[F.struct(F.lit("expression").alias("test"), F.lit(m).alias("model"),
                   F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("failures"))
          for m, c, _ in EXPRESSION_RULES],
        F.struct(F.lit("image_consistency").alias("test"), F.lit(IMAGE_CONSISTENCY[0]).alias("model"),
                 F.lit(IMAGE_CONSISTENCY[1]).alias("column_name"),
                 F.col("_consistency").cast("bigint").alias("failures")))).alias("_r")).select("_r.*")
    return _union([*key_checks(tables), not_null, expressions]).select(
        "test", "model", "column_name", F.col("failures").cast("bigint"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



# Reference SQL (DuckDB) over the stored raw tables, for tests of the checks.
CHECK_EXPRESSIONS_SQL = with_views("""
SELECT message_id, 'message_views >= 0' AS rule FROM fct_messages WHERE message_views < 0
UNION ALL
SELECT message_id, 'num_images_attached >= 0' AS rule FROM fct_messages WHERE num_images_attached < 0
""", *MART_VIEWS)

CHECK_UNIQUE_KEYS_SQL = with_views("""
SELECT model, column_name, value, count(*) AS occurrences FROM (
    SELECT 'raw_messages' AS model, 'message_id' AS column_name, CAST(message_id AS VARCHAR) AS value FROM stored_messages
    UNION ALL SELECT 'raw_images', 'image_path', image_path FROM stored_images
    UNION ALL SELECT 'dim_channels', 'channel_sk', channel_sk FROM dim_channels
    UNION ALL SELECT 'dim_channels', 'channel_username', channel_username FROM dim_channels
    UNION ALL SELECT 'fct_messages', 'message_id', CAST(message_id AS VARCHAR) FROM fct_messages)
WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
""", *MART_VIEWS)

CHECK_RELATIONSHIPS_SQL = with_views("""
SELECT 'fct_messages' AS model, 'channel_fk' AS column_name, channel_fk AS value, count(*) AS child_rows
FROM fct_messages WHERE channel_fk IS NOT NULL AND channel_fk NOT IN (SELECT channel_sk FROM dim_channels)
GROUP BY channel_fk
UNION ALL
SELECT 'fct_messages', 'date_fk', CAST(date_fk AS VARCHAR), count(*)
FROM fct_messages WHERE date_fk IS NOT NULL AND date_fk NOT IN (SELECT date_pk FROM calendar) GROUP BY date_fk
UNION ALL
SELECT 'fct_image_detections', 'message_id', CAST(message_id AS VARCHAR), count(*)
FROM fct_image_detections WHERE message_id IS NOT NULL AND message_id NOT IN (SELECT message_id FROM fct_messages)
GROUP BY message_id
""", *DETECTION_VIEWS)
