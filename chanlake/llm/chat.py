"""Chat formatting: conversations of typed content parts as one training text each.

A message is a list of parts: text, or an attachment (image, audio, document)
that stands as a placeholder in the formatted text and counts for the tokens
it will expand to; other kinds share the placeholder ``<|attachment|>``.  Marks separate turns; any control string inside a text is
escaped so that it cannot pass for a mark, and can be read back.  Everything
runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
# Control strings of common chat templates: an opening character and what follows it.
_CONTROL = r"(\||/?s>|/?INST\]|<SYS>>|</SYS>>)"
# Tokens that an attachment expands to, if its part does not say.
PART_TOKENS = {"image": 576, "audio": 750, "document": 1024}
PART = "struct<kind: string, text: string, reference: string, tokens: int>"


def escape(text: Column) -> Column:
    """Add a backslash after the first character of each control string, escaped ones included."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def text_parts(text: Column) -> Column:
    """A plain text as the parts of a message."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("reference"), F.lit(None).cast("int").alias("tokens")))


def _visit(part: Column) -> Column:
    """What a part contributes to the text: its escaped text, or the placeholder of its kind."""
    kind = F.when(part["kind"].isin(*PART_TOKENS), part["kind"]).otherwise("attachment")
    return F.when(part["kind"] == "text", escape(part["text"])).otherwise(F.concat(F.lit("<|"), kind, F.lit("|>")))


def _join_texts(parts: Column) -> Column:
    """Parts with neighbouring texts as one, so that a control string cannot be put together from several."""
    empty = F.array().cast("array<struct<kind: string, text: string>>")

    def add(joined: Column, part: Column) -> Column:
        last, text = F.get(joined, F.size(joined) - 1), F.coalesce(part["text"], F.lit(""))
        continues = (part["kind"] == "text") & (last["kind"] == "text")
        longer = F.struct(part["kind"].alias("kind"), F.concat(last["text"], text).alias("text"))
        return (F.when(continues, F.concat(F.slice(joined, F.lit(1), F.greatest(F.size(joined) - 1, F.lit(0))), F.array(longer)))
                .otherwise(F.concat(joined, F.array(F.struct(part["kind"].alias("kind"), text.alias("text"))))))

    return F.aggregate(parts, empty, add)


def format_chats(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 parts: str = "parts") -> DataFrame:
    """One row per conversation: its formatted text, what the loss covers, and its attachments in order.

    ``parts`` holds each message's parts (see ``PART``).  Returns the
    conversation id, ``formatted``, ``loss_spans`` (start and length, in code
    points, of what assistants say), ``attachments`` (kind, reference and
    tokens, in the order of their placeholders) and ``attachment_tokens``.
    Messages go by turn (nulls first), then by role and content; repeated rows
    are repeated turns.  A missing role is an empty one, missing parts are an
    empty message, and each message without a conversation id is a
    conversation of its own, equal ones together.
    """
    message = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                       F.coalesce(F.col(parts).cast(f"array<{PART}>"), F.array().cast(f"array<{PART}>")).alias("parts"))
    alone = F.when(F.col(conversation).isNull(), F.xxhash64(message)).alias("_alone")
    grouped = (messages.groupBy(F.col(conversation), alone)
               .agg(F.array_sort(F.collect_list(message)).alias("messages")))

    def lay_out(item: Column) -> Column:
        return F.struct(F.concat(F.lit(TURN), escape(item["role"]), F.lit(BODY)).alias("head"),
                        F.array_join(F.transform(_join_texts(item["parts"]), _visit), "").alias("body"),
                        (item["role"] == "assistant").alias("learned"))

    def place(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["head"])
        return F.struct(
            (start + F.length(item["body"]) + len(END)).alias("at"),
            F.when(item["learned"], F.concat(state["spans"], F.array(F.struct(
                start.alias("start"), F.length(item["body"]).alias("length"))))).otherwise(state["spans"]).alias("spans"))

    empty = F.expr("cast(array() as array<struct<start: int, length: int>>)")
    attached = F.filter(F.flatten(F.col("messages.parts")), lambda part: ~part["kind"].eqNullSafe("text"))
    sizes = F.create_map(*(F.lit(item) for pair in PART_TOKENS.items() for item in pair))
    return (grouped.withColumn("laid", F.transform("messages", lay_out))
            .withColumn("formatted", F.array_join(F.transform("laid", lambda item: F.concat(
                item["head"], item["body"], F.lit(END))), ""))
            .withColumn("loss_spans", F.aggregate("laid", F.struct(F.lit(0).alias("at"), empty.alias("spans")), place)["spans"])
            .withColumn("attachments", F.transform(attached, lambda part: F.struct(
                part["kind"].alias("kind"), part["reference"].alias("reference"),
                F.coalesce(part["tokens"], sizes[part["kind"]], F.lit(0)).alias("tokens"))))
            .withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("bigint"),
                                                         lambda total, part: total + part["tokens"]))
            .select(conversation, "formatted", "loss_spans", "attachments", "attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """Role and text of each turn, read back from a formatted conversation of text parts."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>", -1), lambda turn, place: place > 0)
    return F.transform(turns, lambda turn: F.struct(
        unescape(F.substring_index(turn, BODY, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(turn, BODY, -1), END, 1)).alias("text")))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, unescaped."""
    return F.array_join(F.transform(spans, lambda span: unescape(
        F.substr(formatted, span["start"] + 1, span["length"]))), "")
