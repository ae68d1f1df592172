"""Cleaning of a document collection for training language models, stage by stage.

``STAGES`` lists the stages in order. Each takes (spark, docs, folder) and
returns a DataFrame; the next one reads what it has stored. All but the last
keep the columns of ``documents``. ``folder`` also holds the labels and test
items that some stages need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import contamination, encoding, line_dedup, near_duplicates, toxicity
from feedmart.llm.scratch import Scratch
from feedmart.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely free of toxic language than not."""
    labelled = read_table(spark, folder, "documents")
    model = toxicity.train(labelled, toxicity.label_grades(read_table(spark, folder, "labels")))
    return toxicity.score(docs, model).where("toxicity < 0.5").select(*docs.columns)


def drop_duplicate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that near-duplicate an earlier one; n_chars follows the text."""
    cleaned = line_dedup.remove_duplicate_lines(docs)
    if "n_chars" in docs.columns:
        size = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_removed") > 0, size).otherwise(F.col("n_chars")))
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id."""
    groups = near_duplicates.near_duplicates(docs, words=5, percent=80)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no test item."""
    held = contamination.contained_items(docs, read_table(spark, folder, "benchmark"))
    return docs.join(held.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, as little-endian unsigned 32-bit integers, with their number."""
    return encoding.encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_duplicate_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``, storing each result for the next stage."""
    scratch = Scratch(spark, "pipeline")
    docs, last = read_table(spark, folder, "documents"), ""
    for number, (name, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, folder), f"{number} {name}".replace(" ", "-"))
        scratch.drop(last)
        last = f"{number} {name}".replace(" ", "-")
    return docs
