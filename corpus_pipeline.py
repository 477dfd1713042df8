"""Prepares a corpus for training: drops poor and toxic documents and near duplicates, hides personal
data, and packs what is left into sequences.

Each stage takes (spark, documents so far, folder of tables) and gets what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuemart.llm.packing import ByteTokenizer, pack
from venuemart.llm.pii import fit_spans, personal_data
from venuemart.llm.quality import fit_quality, quality_score
from venuemart.llm.queries import BYTE_TOKENIZER, table, tokenizer_file
from venuemart.llm.shared import stored
from venuemart.llm.similarity import one_of_each_class
from venuemart.llm.toxicity import fit_toxicity, toxicity_score


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that are good with a probability of at least 0.7."""
    model = fit_quality(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= 0.7)


def civil_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that are toxic with a probability below one half."""
    model = fit_toxicity(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return one_of_each_class(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts the kind of each piece of personal data in its place; ``n_chars`` follows the text."""
    found = docs.select(F.struct("*").alias("doc"), personal_data(F.col("text"), fit_spans(docs)).alias("found"))
    text = F.col("found.redacted")
    new = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return found.select(*(new.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of each document in sequences of 2048 tokens."""
    return pack(docs, ByteTokenizer.from_file(tokenizer_file(BYTE_TOKENIZER)))


STAGES = [
    ("quality", good_documents),
    ("toxicity", civil_documents),
    ("near duplicates", different_documents),
    ("personal data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
