"""Each corpus operator applied to the whole tables of a folder.

A function takes a session and the folder, and returns one DataFrame. Texts and spans are
reduced to counts and digests where a report needs no more.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm import (
    contamination,
    divergence,
    language,
    license_scan,
    line_dedup,
    minhash,
    nearest,
    periodic,
    personal_data,
    pieces,
    simhash,
    toxicity,
)

PIECE_MODEL = "piece_bpe_32k.model"

# What the labels say about a document, in the order in which the chain predicts it.
TOXICITY_CATEGORIES = {"low_quality": "quality = 0", "toxic": "toxic = 1"}

# Documents of this remainder of the checksum of their doc_id are held out of training.
HELD_OUT_REMAINDER = 2
CHECKSUM_PARTS = 4


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def piece_model_path() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece numbers of every document, and whether they decode to its text."""
    return pieces.encode_pieces(table(spark, folder, "documents"), piece_model_path())


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before, lines dropped and a digest of what stays, per document."""
    kept = line_dedup.drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items they are from."""
    found = contamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.scan_licenses(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of the largest inner product with every fiftieth vector."""
    vectors = table(spark, folder, "embeddings").select("vec_id", nearest.quantised(F.col("embedding")).alias("vector"))
    return nearest.top_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of low quality and toxicity of every document."""
    docs = table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.train(docs, table(spark, folder, "labels"), TOXICITY_CATEGORIES))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % CHECKSUM_PARTS == HELD_OUT_REMAINDER
    model = language.train(docs.filter(~held_out))
    return (language.predict_language(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return personal_data.find_personal_data(table(spark, folder, "documents"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of each document: their number, the longest one, and digests of all runs and
    of the text without the repeats."""
    found = periodic.find_periodic_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def near_duplicate_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Number of word shingles and near-duplicate component of every document."""
    return minhash.near_duplicate_sets(table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each one apart."""
    return divergence.source_divergence(table(spark, folder, "documents"))
