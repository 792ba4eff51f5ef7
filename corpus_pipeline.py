"""A training corpus from raw documents, in stages that each read what the one before has written.

Every stage takes ``(spark, docs, base)``, where ``base`` is the data folder,
and returns a DataFrame.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm import exact, language, mixing, near, pieces, texts
from logwarden.session import run_folder


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose language can be told; texts without letters go."""
    return language.in_known_language(docs, language.trained(docs))


def one_of_each_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact.without_copies(docs)


def one_of_each_near_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group with nearly equal texts."""
    return near.without_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixing.mixed(docs)


def encoded(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The token ids of each document."""
    return pieces.encode(docs.select("doc_id", "source", "text"), texts.tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("exact_copies", one_of_each_text),
    ("near_copies", one_of_each_near_text),
    ("mix", mixed_sources),
    ("tokens", encoded),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder and read again."""
    docs, folder = texts.documents(spark, base), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
