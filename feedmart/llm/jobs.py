"""The text operators over a folder of tables: one (spark, folder) function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import contamination, conversations, encoding, fingerprints, line_dedup, near_duplicates, page_text, repeats, simhash, token_counts, toxicity
from feedmart.sources.tables import read_table


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and compare it with an edited copy and with the next document."""
    return fingerprints.neighbour_likeness(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, by a model fitted on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train(docs, toxicity.label_grades(read_table(spark, folder, "labels")))
    scored = toxicity.score(docs.select("doc_id", "text"), model).drop("text")
    return scored.withColumn("toxic", F.col("toxicity") >= 0.5)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and byte-pair tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.token_counts(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are alike at 0.85 or more."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)


def documents_with_close_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits or fewer."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), words=3, radius=2)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere too."""
    left = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return left.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a test item, with the share of the item's shingles they hold."""
    return contamination.contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def main_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, by a model fitted on the pages that mark it."""
    pages = read_table(spark, folder, "pages")
    return page_text.page_texts(pages, page_text.train(pages))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as chat training text, once for each participant."""
    return conversations.perspective_messages(read_table(spark, folder, "conversations"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, and digests of the ids and of the decoded text, of every document."""
    encoded = encoding.encode(read_table(spark, folder, "documents"))
    decoded = encoding.decode(encoded.withColumn("ids_sha256", F.sha2("ids", 256)))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def documents_without_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that near-duplicate an earlier one."""
    docs = read_table(spark, folder, "documents")
    return line_dedup.remove_duplicate_lines(docs.select("doc_id", "text"))
