"""Corpus jobs over a folder of tables: each runs one operator and reports digests of its output.

``(spark, folder)`` functions over ``documents`` (doc_id, text, lang, source,
n_chars), ``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn,
role, text).  The digests make runs comparable without moving the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm import (alignment, chat, decontamination, language, licenses, packing, search, secrets, simhash,
                          substring_dedup, tokens, url_rules)
from chanlake.session import new_work_dir

# Crawled sites that are known to be wanted or not; the longest rule that fits decides.
SITE_RULES = [url_rules.Rule("||net/"), url_rules.Rule("||example.net/en/", "allow"),
              url_rules.Rule("||example.com/de/"), url_rules.Rule("||org/fr/", "allow")]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def substring_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words per document, words removed as repeats of earlier passages, and a digest of the rest."""
    kept = substring_dedup.remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def decontamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words per document that repeat a benchmark passage, and the items concerned."""
    found = decontamination.find_benchmark_passages(read_table(spark, folder, "documents"),
                                                    read_table(spark, folder, "benchmark"))
    n_hit = decontamination.hit_words()
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def simhash_report(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among its near-duplicates."""
    linked = simhash.near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
    return linked.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a third of them is held out of the training to measure accuracy."""
    docs = (read_table(spark, folder, "documents")
            .withColumn("held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1))
    model = language.fit(docs.where(~F.col("held_out")))
    return (language.identify(docs.select("doc_id", "held_out", "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))


def token_count_report(spark: SparkSession, folder: str, tokenizer: str | None = None,
                       limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens."""
    path = tokenizer or tokens.tokenizer_path("byte_bpe_50k.json")
    counted = tokens.count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), path)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def packing_report(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Pieces of packed training sequences, with a checksum of the token ids of each."""
    path = tokenizer or tokens.tokenizer_path("word_bpe_49k.json")
    packed = packing.pack_documents(read_table(spark, folder, "documents"), path, end_id)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: known formats by kind, and strings that look random."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train(secrets.training_samples(docs)))

    def times(kind: str) -> Column:
        return F.size(F.filter("known_secrets", lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", times("assign"), times("access"), times("hex"),
                        F.sha2(secrets.span_list("known_secrets"), 256).alias("base_sha256"),
                        secrets.span_list("secrets").alias("spans"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of each document: places of fixed phrases, and labels by all rules."""
    found = licenses.find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.array_sort(F.array_distinct("phrases.label"))
    trust = F.when(F.size("phrases") > 0, 0.9).otherwise(0.0)
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.word").cast("bigint").alias("first_word"),
        F.array_max("phrases.word").cast("bigint").alias("last_word"), F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("notices.label"))), ",").alias("labels"),
        F.greatest(trust, F.coalesce(F.array_max("notices.trust"), F.lit(0.0))).alias("score"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back from the formatted text, and digest turns and learned text."""
    chats = chat.format_chats(conversations.withColumn("parts", chat.text_parts(F.col("text"))))
    turns = chat.read_turns(F.col("formatted"))
    learned = chat.learned_text(F.col("formatted"), F.col("loss_spans"))
    said = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return (chats.select("conv_id", "formatted", turns.alias("turns"), learned.alias("learned"))
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars")))


def similar_documents(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The documents most like each document whose id is divisible by 20, by BM25 over all documents."""
    docs = read_table(spark, folder, "documents")
    asked = docs.where(F.col("doc_id") % 20 == 0).select(F.col("doc_id").alias("query_id"), "text")
    return search.search(docs, asked, k).withColumn("query_id", F.col("query_id").cast("bigint"))


def alignment_report(spark: SparkSession, folder: str, first: str | None = None,
                     second: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how usual its pairs of linked tokens are.

    The aligned tokens are written once to the work folder: all of them are
    counted before any document can be weighed.
    """
    aligned = alignment.align_tokens(read_table(spark, folder, "documents").select("doc_id", "text"),
                                     first or tokens.tokenizer_path("byte_bpe_50k.json"),
                                     second or tokens.tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    path = new_work_dir(spark, "alignment")
    (aligned.select("doc_id", "n_a", "n_b", F.size("links").cast("bigint").alias("n_groups"),
                    digest.alias("groups_sha256"), "links")
     .write.option("compression", "zstd").parquet(path))
    stored = spark.read.parquet(path)
    weighed = alignment.weigh_links(stored, alignment.count_links(stored))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of each page's URL by the rules for known sites, then by those for pages without prose."""
    judged = url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"),
                                  SITE_RULES + url_rules.COMMON_RULES)
    site = F.when(F.col("rule").isin([rule.pattern for rule in SITE_RULES]), F.ltrim("rule", F.lit("|")))
    return judged.select("page_id", "host", "path", site.alias("rule"), "verdict")
