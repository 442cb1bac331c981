"""Corpus jobs: each applies one operator, with production settings, to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.llm.byte_convolution import fit_classifier, quality_scores
from feedlens.llm.fill_middle import fill_in_middle, framed_texts, planned_cuts, text_digests
from feedlens.llm.frames import read_table
from feedlens.llm.html_text import main_texts
from feedlens.llm.jaccard_join import linked_classes
from feedlens.llm.pieces import token_counts, varied_pieces
from feedlens.llm.quality_rules import fit_rules, rule_verdicts
from feedlens.llm.secret_scan import secret_report, secret_spans
from feedlens.llm.source_mix import mix_report
from feedlens.llm.token_alignment import alignment_report
from feedlens.llm.toxicity import toxicity_scores
from feedlens.llm.vector_search import nearest_vectors


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, from the convolutional network over its bytes."""
    documents = read_table(spark, sf_dir, "documents")
    return quality_scores(documents, fit_classifier(documents, read_table(spark, sf_dir, "labels")))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document segmented with merge dropout and decoded again."""
    return varied_pieces(read_table(spark, sf_dir, "documents"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every document."""
    return token_counts(read_table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_texts(read_table(spark, sf_dir, "pages"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the mix of all sources uses every document."""
    return mix_report(read_table(spark, sf_dir, "documents"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, from the learned lexicon."""
    documents = read_table(spark, sf_dir, "documents")
    return toxicity_scores(documents, documents, read_table(spark, sf_dir, "labels"))


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Base counts and quality verdict of every document."""
    documents = read_table(spark, sf_dir, "documents")
    return rule_verdicts(documents, fit_rules(documents, read_table(spark, sf_dir, "labels")))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of near-equal texts and number of links of every document."""
    return linked_classes(read_table(spark, sf_dir, "documents"))


def vector_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(read_table(spark, sf_dir, "embeddings"))


def fill_in_middle_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, as lengths and digests."""
    framed = framed_texts(read_table(spark, sf_dir, "documents"))
    digests = text_digests(fill_in_middle(planned_cuts(framed)))
    return digests.withColumnRenamed("n_lines", "n")


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document."""
    return alignment_report(read_table(spark, sf_dir, "documents"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_report(secret_spans(read_table(spark, sf_dir, "documents")))
