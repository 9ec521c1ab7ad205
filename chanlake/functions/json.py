"""JSON documents as Spark VARIANT values.

A document is parsed once with ``try_parse_json``; fields are read from the
variant without re-parsing.  With ``spark.sql.variant.allowDuplicateKeys``
on, a repeated key keeps its last value, as a Python loader would.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The next number of a JSON text, after whole strings and anything else that is no number.
NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'

LAST_KEY_WINS_CONF = "spark.sql.variant.allowDuplicateKeys"


def use_last_key_wins(spark: SparkSession) -> None:
    """Parse documents with repeated keys, keeping the last value."""
    spark.conf.set(LAST_KEY_WINS_CONF, "true")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_object(text) -> Column:
    """The document as a variant when it is a JSON object, else null.

    The text must be one object and nothing else: it is parsed as the only
    element of an array, so anything that follows the object makes it invalid.
    """
    t = _col(text)
    only = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    return F.when(t.rlike(r"^[ \t\n\r]*[{]") & F.try_variant_get(only, "$[1]", "variant").isNull(),
                  F.try_variant_get(only, "$[0]", "variant"))


def compact_json(text) -> Column:
    """A JSON object's text with sorted keys and no spaces, null when it is not one object."""
    return F.to_json(parse_object(text))


def field(doc, key: str) -> Column:
    """The variant value of a top-level key (null when missing)."""
    return F.try_variant_get(_col(doc), f"$.{key}", "variant")


def field_text(doc, key: str) -> Column:
    """A top-level key read as text.

    Strings give themselves, numbers and booleans their JSON spelling,
    objects and arrays their JSON text; a missing key or JSON null gives null.
    """
    return F.try_variant_get(_col(doc), f"$.{key}", "string")


def field_as_spelled(text, doc, key: str) -> Column:
    """``field_text`` with numbers as the document's ``text`` spells them, such as 1.50 or 1e3.

    A parsed number only keeps its value.  Where one has a fraction or an
    exponent, the text is parsed once more with its numbers in quotes; whole
    numbers have one spelling.
    """
    spelled = field_text(F.try_parse_json(F.regexp_replace(_col(text), NUMBER, '$1"$2"')), key)
    return (F.when(type_name(field(doc, key)).rlike("^(DECIMAL|DOUBLE|FLOAT)"), spelled)
            .otherwise(field_text(doc, key)))


def type_name(value) -> Column:
    """Spark's name for the variant's type (``STRING``, ``BIGINT``, ``OBJECT<...>``...)."""
    return F.schema_of_variant(_col(value))


def json_type(value) -> Column:
    """One of string, number, boolean, null, object, array (null when missing)."""
    t = type_name(value)
    return (F.when(_col(value).isNull(), F.lit(None).cast("string"))
            .when(t == "STRING", "string")
            .when(t == "BOOLEAN", "boolean")
            .when(t == "VOID", "null")
            .when(t.startswith("OBJECT"), "object")
            .when(t.startswith("ARRAY"), "array")
            .otherwise("number"))


def json_value_text(value) -> Column:
    """The value as text: a string itself, anything else its JSON text, null for null."""
    v = _col(value)
    t = type_name(v)
    return (F.when(t == "VOID", F.lit(None).cast("string"))
            .when(t == "STRING", v.try_cast("string"))
            .otherwise(F.to_json(v)))


def is_truthy(value, t: Column | None = None) -> Column:
    """Python truthiness of a JSON value: missing, null, false, 0, '', [] and {} are falsy.

    ``t`` is the value's ``type_name`` when already computed.
    """
    v = _col(value)
    t = type_name(v) if t is None else t
    return (F.when(v.isNull() | (t == "VOID"), F.lit(False))
            .when(t == "BOOLEAN", v.try_cast("boolean"))
            .when(t == "STRING", F.length(v.try_cast("string")) > 0)
            .when(t.startswith("ARRAY"), F.size(v.try_cast("array<variant>")) > 0)
            .when(t.startswith("OBJECT"), F.size(v.try_cast("map<string,variant>")) > 0)
            .otherwise(F.coalesce(v.try_cast("double") != 0, F.lit(True))))


def is_json_integer(value, t: Column | None = None) -> Column:
    """True for a JSON number written without fraction or exponent."""
    t = type_name(_col(value)) if t is None else t
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | t.rlike(r"^DECIMAL\(\d+,0\)$")
