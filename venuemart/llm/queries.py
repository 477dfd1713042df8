"""Ready-made runs of the corpus operators: ``(spark, folder of tables)`` to a DataFrame.

The folder holds the tables ``documents``, ``labels`` and ``embeddings``. Tokenizer files are read
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuemart.llm.exact_search import exact_top_k
from venuemart.llm.language import fit_language, language
from venuemart.llm.manifest import folded, leaf, manifest
from venuemart.llm.near_search import nearest
from venuemart.llm.packing import ByteTokenizer, pack
from venuemart.llm.pieces import Vocabulary, piece_count
from venuemart.llm.pii import KINDS, fit_spans, personal_data
from venuemart.llm.quality import fit_quality, quality_score
from venuemart.llm.repeats import without_repeats
from venuemart.llm.resampling import resampled
from venuemart.llm.samples import id_remainder
from venuemart.llm.sentencepieces import decode, encode
from venuemart.llm.similarity import near_duplicates
from venuemart.llm.toxicity import fit_toxicity, toxicity_score

BYTE_TOKENIZER, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(modulus: int, remainder: int) -> Column:
    """Whether a document is kept from training; one without an id is, too."""
    return F.coalesce(id_remainder("doc_id", modulus) == remainder, F.lit(True))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives the text back."""
    docs = table(spark, folder, "documents")
    vocabulary = Vocabulary.from_file(tokenizer_file(PIECE_MODEL))
    pieces = encode(docs, vocabulary)
    return pieces.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.md5(decode("pieces", vocabulary)).alias("decoded_md5"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels of documents outside the held-out fifth."""
    docs, held_out = table(spark, folder, "documents"), _held_out(5, 0)
    model = fit_toxicity(docs.where(~held_out), table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from documents outside the held-out third."""
    docs, held_out = table(spark, folder, "documents"), _held_out(3, 1)
    found = language(F.col("text"), fit_language(docs.where(~held_out))).alias("found")
    return docs.select("doc_id", held_out.alias("held_out"), found).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of unigram pieces of every document."""
    vocabulary = Vocabulary.from_file(tokenizer_file(PIECE_MODEL))
    return table(spark, folder, "documents").select("doc_id", piece_count(F.col("text"), vocabulary).alias("n_tokens"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest neighbours of every 20th vector."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(table(spark, folder, "documents")).select("doc_id", "class_id", "links", "class_key")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    return pack(table(spark, folder, "documents"), ByteTokenizer.from_file(tokenizer_file(BYTE_TOKENIZER)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labels of documents outside the held-out fourth."""
    docs, held_out = table(spark, folder, "documents"), _held_out(4, 2)
    model = fit_quality(docs.where(~held_out), table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def best_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest inner products of every 50th vector, in whole numbers."""
    vectors = table(spark, folder, "embeddings")
    return exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the exact patterns' spans, and all spans."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", personal_data(F.col("text"), fit_spans(docs)).alias("found"))
    order = F.array(*map(F.lit, KINDS))
    place = lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("said"))
    joined = lambda spans: F.array_join(F.transform(F.array_sort(F.transform(spans, place)), lambda s: s["said"]), ",")
    spans = F.concat("found.base", "found.added")
    many = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(many, KINDS), F.sha2(joined(F.col("found.base")), 256).alias("base_sha256"), joined(spans).alias("spans"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 50 bytes that earlier documents have."""
    cleaned = without_repeats(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle manifest of all documents, and whether rows that lost their line breaks are found out.

    Half of the documents are checked with the line breaks of their text deleted.
    """
    docs = table(spark, folder, "documents")
    row = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.when(id_remainder("doc_id", 2) == 0, F.replace("text", F.lit("\n"))).otherwise(F.col("text"))
    found = manifest(docs, "doc_id", "source", {"leaf": leaf([*row, F.col("text")]), "seen": leaf([*row, tampered])})
    siblings = F.array_join(F.transform("witness", lambda run: F.concat(run["left"], run["right"])), "")
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("seen"), F.col("witness")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A twentieth of the documents, drawn so that their words follow those of the benchmark."""
    return resampled(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
