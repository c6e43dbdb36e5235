"""One job per corpus operator: each takes the session and the folder of tables and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kakeibo.llm import (
    content_sort, html_blocks, language, licences, middle_filling, mixing, ngram_join, packing, personal_data, projections,
    ranked_search, zip_archive,
)
from kakeibo.session import scratch_dir

#: The tokenizer file within the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "byte_bpe_50k.json"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language from its text, its declared language and its source's habits."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    found = language.identify_language(docs, declared=F.col("lang"), host=F.col("source"))
    return found.select("doc_id", "language", "language_confidence", "language_accepted")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each web page's language from its visible text, the language of its markup and its address."""
    pages = table(spark, tables_dir, "pages").select(
        "page_id",
        F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ").alias("text"),
        F.nullif(F.regexp_extract("html", r"""(?i)<html[^>]*\blang=["']?([a-z]+)""", 1), F.lit("")).alias("declared"),
        F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1).alias("host"),
    )
    found = language.identify_language(pages, declared=F.col("declared"), host=F.nullif("host", F.lit("")))
    return found.select("page_id", "declared", "language", "language_confidence", "language_accepted")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose texts are equal but for white space, and the one of each group that stays."""
    docs = content_sort.mark_copies(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share three quarters of their five-word shingles, by group."""
    return ngram_join.similar_groups(table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents repeated or left out so that small sources weigh more, in random order."""
    return mixing.mix_sources(table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens: where each piece of each document lies."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_path())


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as packaged web archives and read their records back."""
    packages = zip_archive.write_archives(table(spark, tables_dir, "pages"), scratch_dir(spark, "web-archives"))
    found = zip_archive.read_archives(packages, with_payload=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more to others, by group."""
    return projections.similar_vectors(table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    return html_blocks.main_text(table(spark, tables_dir, "pages"))


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.find_personal_data(table(spark, tables_dir, "documents"))


def filled_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half of the documents with a part of each moved to its end, for learning to fill in a middle."""
    made = middle_filling.fill_in_middle(table(spark, tables_dir, "documents"))
    return middle_filling.with_digests(made)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of each document: how many, where, which licences, and how strict they are."""
    found = licences.licence_notices(table(spark, tables_dir, "documents"))
    base = F.filter("notices", lambda notice: notice["base"])
    words = F.transform(base, lambda notice: notice["word"])

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda notice: notice["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"), F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.col("strictness").alias("score"))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return ranked_search.ranked_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
