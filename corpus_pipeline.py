"""Turn raw documents into a tokenised training corpus, stage by stage.

Each stage takes the session, the documents that the stage before it left, and
the folder of tables, and returns a DataFrame. ``run`` writes what each stage
returns to the shared folder and gives it to the next, so a stage that fails can
be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickcast.llm import byte_bpe, jobs, language, minhash_forest, repeated_passages, source_mix
from tickcast.session import stored

#: Length of a repeated passage that is cut: fifty words of four letters and a space.
PASSAGE_BYTES = 250


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text has no recognisable language."""
    return language.with_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return minhash_forest.first_of_groups(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of more than about fifty words from the texts wherever they repeat an earlier one."""
    return repeated_passages.without_repeats(docs, PASSAGE_BYTES)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin documents until each source has its share of all words."""
    return source_mix.repeated_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of the whole text and the character offset of each."""
    return byte_bpe.encode_texts(docs, jobs.ranks_path())


STAGES = [
    ("known_languages", known_languages),
    ("near_duplicates", near_duplicates),
    ("repeated_text", repeated_text),
    ("weighted_sources", weighted_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
