"""Cleans a corpus of documents for training, stage by stage.

Each stage takes a session, the documents its predecessor kept, and the folder of the
corpus tables. ``run`` stores the result of every stage, so a lost executor costs
no more than the stage it was in. A new run starts from the first stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm import contamination, line_dedup, pieces, simhash, toxicity
from dosewise.llm.queries import TOXICITY_CATEGORIES, piece_model_path, table
from dosewise.session import checkpoint_root


ROW = "_row"


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs``, stored with a number for each row, since a doc_id may be null or repeated."""
    path = f"{checkpoint_root(spark).rstrip('/')}/rows-{uuid.uuid4().hex}"
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _by_row(rows: DataFrame) -> DataFrame:
    """Numbered rows as documents that have their row number for a doc_id."""
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def _only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The numbered rows whose number is a doc_id in ``kept``, without the number."""
    kept = kept.select(F.col("doc_id").alias("_kept_row"))
    return rows.join(kept, F.col(ROW) == F.col("_kept_row"), "left_semi").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain does not reject."""
    chain = toxicity.train(docs, table(spark, folder, "labels"), TOXICITY_CATEGORIES)
    rows = _numbered(spark, docs)
    return _only(rows, toxicity.score_toxicity(_by_row(rows), chain).filter("NOT toxic"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that many of them share; n_chars follows the text."""
    kept = line_dedup.drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return kept.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row from each near-duplicate component: that of the smallest doc_id, if any has one."""
    rows = _numbered(spark, docs)
    found = simhash.near_duplicates(_by_row(rows), simhash.SHINGLE_WORDS, simhash.MAX_BITS)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    first = (rows.select(ROW, "doc_id").join(found.select(F.col("doc_id").alias(ROW), "component_id"), ROW)
             .groupBy("component_id").agg(F.min(order)[ROW].alias("doc_id")))
    return _only(rows, first)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    rows = _numbered(spark, docs)
    found = contamination.find_contamination(_by_row(rows), table(spark, folder, "benchmark"))
    return _only(rows, found.filter("NOT contaminated"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sampled piece numbers of each document."""
    return pieces.encode_pieces(docs, piece_model_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the last one's result.

    A null or empty text is kept by every stage that filters by content; near-duplicate
    removal keeps one document without words.
    """
    docs = table(spark, folder, "documents")
    base = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
