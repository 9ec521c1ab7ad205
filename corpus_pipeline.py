"""A training corpus from raw documents: five stages, each over all that the one before it kept.

``run(spark, folder)`` applies ``STAGES`` to the ``documents`` table of a
folder.  Each stage is written to the checkpoint folder and read back, so a
lost executor costs at most the stage it was working on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm import decontamination, language, packing, secrets, simhash, tokens
from chanlake.llm.jobs import read_table
from chanlake.session import new_work_dir

MAIN_LANGUAGE = 0.5  # least share of letters in a document's main language
PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 2


def _carry(docs: DataFrame) -> DataFrame:
    """The text beside one column with the whole row, so that no column name can clash with a result."""
    return docs.select("text", F.struct(*(name for name in docs.columns if name != "text")).alias("_row"))


def _unpack(rows: DataFrame, columns: list[str], changed: dict[str, Column] | None = None) -> DataFrame:
    own = {name: F.col(name) if name == "text" else F.col("_row")[name] for name in columns}
    return rows.select(*((changed or {}).get(name, column).alias(name) for name, column in own.items()))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with one main language, which is written to ``lang`` where that is missing.

    Documents without letters go, and so do those in which no language has
    ``MAIN_LANGUAGE`` of the letters: text that can't be given to one language.
    """
    found = language.identify(_carry(docs), language.fit(docs)).where(
        (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MAIN_LANGUAGE))
    named = {"lang": F.coalesce(F.col("_row")["lang"], F.col("lang_pred"))} if "lang" in docs.columns else {}
    return _unpack(found, docs.columns, named)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = decontamination.find_benchmark_passages(_carry(docs), read_table(spark, folder, "benchmark"))
    return _unpack(found.where(F.size("hit_spans") == 0), docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark; ``n_chars`` follows the text."""
    found = secrets.find_secrets(_carry(docs), secrets.train(secrets.training_samples(docs)))
    clean = _unpack(found.withColumn("text", secrets.redact(F.col("text"), F.col("secrets"))), docs.columns)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of all documents, as one row per piece with its token ids."""
    return packing.pack_documents(docs, tokens.tokenizer_path(PACKING_TOKENIZER), END_ID)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed sequences of the ``documents`` table after all stages."""
    docs = read_table(spark, folder, "documents")
    work = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
