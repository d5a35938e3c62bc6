"""One function of ``(spark, path)`` per operator, over the tables under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm import (
    chunked_bpe,
    decontaminate,
    html_text,
    language,
    licenses,
    near_copies,
    packed_ids,
    phrases,
    quality,
    token_counts,
    toxicity,
)
from fundlens.plans.storage import new_folder

TOKEN_LIMIT = 512
# The id that ends each document in packed files.
END_ID = 2


def table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(path, f"{name}.parquet"))


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Tokens of every document, whether it exceeds 512, and how much of it fits in 512."""
    docs = table(spark, path, "documents")
    steps = token_counts.prefix_steps(F.col("text"), vocabulary_file())
    found = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.fit(steps, TOKEN_LIMIT).alias("fit"),
    )
    return found.select(
        "doc_id", "n_bytes", "fit.n_tokens",
        (F.col("fit.n_tokens") > TOKEN_LIMIT).alias("over_limit"), "fit.n_chars_fit",
    )


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.extract(table(spark, path, "pages"))


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """The language of every document, from a model fitted to four fifths of them."""
    docs = table(spark, path, "documents")
    return language.identify(docs, language.fit_documents(docs))


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Every document that contains a benchmark passage, with the passage."""
    return decontaminate.leaked_passages(
        table(spark, path, "documents"), table(spark, path, "benchmark")
    )


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.judge(table(spark, path, "documents"))


def license_notices(spark: SparkSession, path: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licenses.scan(table(spark, path, "documents"))


def document_copies(spark: SparkSession, path: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    found = near_copies.near_copies(table(spark, path, "documents"))
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """How likely every document is toxic, from a model fitted to four fifths of the labels."""
    docs = table(spark, path, "documents")
    return toxicity.rate(docs, toxicity.fit_documents(docs, table(spark, path, "labels")))


def encode_documents(docs: DataFrame) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    ids = docs.select("doc_id", chunked_bpe.encode(F.col("text"), vocabulary_file()).alias("ids"))
    decoded = chunked_bpe.decode(F.col("ids"), vocabulary_file())
    return ids.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded.cast("binary"), 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return encode_documents(table(spark, path, "documents"))


def document_phrases(spark: SparkSession, path: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return phrases.collocations(table(spark, path, "documents"))


def packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Token ids of every document, written to packed files and read back from them."""
    folder = new_folder(spark, "token-ids")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed_ids.write_ids(table(spark, path, "documents"), folder, vocabulary, END_ID)
    return packed_ids.read_ids(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
