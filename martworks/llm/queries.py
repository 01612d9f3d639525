"""The operators applied to the tables of a corpus folder, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm import bpe, exact, jaccard, language_model, lattice, lines, mixing, neighbours, quality, resampling, substrings

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    return bpe.token_digests(_table(spark, folder, "documents"), tokenizer_path())


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of every document once passages of earlier documents are gone."""
    return substrings.remove_repeats(_table(spark, folder, "documents")).drop("text")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.95."""
    return lattice.near_embeddings(_table(spark, folder, "embeddings"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document at a Jaccard coefficient of 0.8 on five-word runs."""
    return jaccard.near_duplicates(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes of every document; quality labels weigh the sample."""
    weights = mixing.label_weights(_table(spark, folder, "labels"))
    return mixing.mix(_table(spark, folder, "documents"), weights).drop("copies")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that repeat or nearly repeat an earlier one."""
    return lines.line_report(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every embedding whose id is divisible by 100."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of every document."""
    return quality.predictions(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def conversational_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much nearer every document is to the conversations than to the documents as a whole."""
    return language_model.domain_scores(_table(spark, folder, "documents"), _table(spark, folder, "conversations"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each text; of exact copies the one with the largest id stays."""
    return exact.copies(_table(spark, folder, "documents"), keep="largest")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark texts."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
