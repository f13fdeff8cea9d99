"""The text operators applied to the tables of one folder, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickcast.llm import (byte_bpe, language, minhash_forest, page_text, quality_rules, repeated_lines, repeated_passages,
                          source_mix, token_alignment, toxicity, vector_links)
from tickcast.sources.tables import table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def ranks_path(tokenizer_dir: str | None = None) -> str:
    """The rank file in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored web page."""
    return page_text.page_texts(table(spark, folder, "pages"))


def token_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    return byte_bpe.round_trip_digests(table(spark, folder, "documents"), ranks_path(tokenizer_dir))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur twice."""
    return repeated_passages.removal_digests(table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document for a corpus with weighted sources."""
    return source_mix.mixture(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language.language_predictions(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    documents = table(spark, folder, "documents")
    return quality_rules.quality_report(documents, quality_rules.QualityModel.train(documents, table(spark, folder, "labels")))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return vector_links.vector_links(table(spark, folder, "embeddings"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the terms and examples it rests on."""
    return toxicity.toxicity_predictions(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents on shingles of two words."""
    return minhash_forest.near_duplicate_groups(table(spark, folder, "documents"), shingle_size=2)


def aligned_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a sentence piece tokenizer align in every document."""
    paths = [os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_FILES]
    return token_alignment.alignment_digests(table(spark, folder, "documents"), token_alignment.Tokenizers.read(*paths))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without lines that an earlier one holds."""
    return repeated_lines.line_removal_digests(table(spark, folder, "documents"))
