"""Prepare a corpus for training: filter, remove near copies, mix and encode.

``run(spark, sf_dir)`` takes the table ``documents`` of a folder through all stages.  Each stage
is a function of (spark, docs, sf_dir); its result is written as Parquet and read again as the
next stage's ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from feedlens.llm.byte_convolution import fit_classifier, good_documents
from feedlens.llm.frames import read_table
from feedlens.llm.jaccard_join import one_of_each_class
from feedlens.llm.pieces import varied_pieces
from feedlens.llm.quality_rules import fit_rules, passing_documents
from feedlens.llm.source_mix import mixed_documents
from feedlens.session import checkpoint_dir


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network takes for junk."""
    return good_documents(docs, fit_classifier(docs, read_table(spark, sf_dir, "labels")))


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, which are learned from the labelled originals."""
    originals = read_table(spark, sf_dir, "documents")
    return passing_documents(docs, fit_rules(originals, read_table(spark, sf_dir, "labels")))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-equal texts."""
    return one_of_each_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source gets its share."""
    return mixed_documents(docs, copy="copy")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Segment the texts into tokens, each copy of a document in its own way."""
    return varied_pieces(docs, copy="copy")


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_rules),
    ("near copies", remove_near_copies),
    ("source mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the encoded corpus.

    The results between stages go to a new folder under the shared checkpoint folder.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
