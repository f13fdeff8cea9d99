"""Language identification that knows words first and falls back to ever shorter character n-grams.

A known word scores by the logarithm of its frequency in each language. A word
that training never saw scores by its longest character n-grams that are known,
of five characters if there are any, then four, down to one. The language with
the best mean score wins.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.llm.labelled import bounded_sample_of_each, held_out
from tickcast.llm.sending import sent
from tickcast.session import stored

WORD = re.compile(r"[^\W\d_]+")
GRAMS = (5, 4, 3, 2, 1)
#: Training documents of each language, and the words and n-grams kept from all of them, at most.
TRAINING_DOCUMENTS, KNOWN_WORDS, KNOWN_GRAMS = 500, 50_000, 50_000
#: Scores of unseen words that a task remembers before it starts afresh.
REMEMBERED = 300_000
UNKNOWN = "und"
PREDICTION = "doc_id long, held_out boolean, lang_pred string, score double"


def grams(word: str, size: int) -> list[str]:
    """The n-grams of a word between marks for its ends."""
    marked = f"<{word}>"
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


def unit_counts(labelled: DataFrame) -> DataFrame:
    """``size`` (0 for whole words), ``unit``, ``lang`` and count ``n`` over all rows of ``labelled(lang, text)``."""
    def count(batches):
        words: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                words.setdefault(lang, Counter()).update(WORD.findall((text or "").lower()))
        for lang, counts in words.items():
            found = {0: counts} | {size: Counter() for size in GRAMS}
            for word, n in counts.items():
                for size in GRAMS:
                    for gram in grams(word, size):
                        found[size][gram] += n
            for size, units in found.items():
                yield pa.RecordBatch.from_pydict({
                    "size": pa.array([size] * len(units), pa.int32()), "unit": pa.array(list(units), pa.string()),
                    "lang": pa.array([lang] * len(units), pa.string()), "n": pa.array(list(units.values()), pa.int64())})

    counted = labelled.select("lang", "text").mapInArrow(count, "size int, unit string, lang string, n long")
    return counted.groupBy("size", "unit", "lang").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Logarithmic frequencies of words and n-grams in each language."""

    def __init__(self, languages: list[str], units: dict[int, list[str]], scores: dict[int, np.ndarray]):
        """``units[size]`` names the rows of ``scores[size]``; size 0 has the whole words."""
        self.languages, self.units, self.scores = languages, units, scores

    @classmethod
    def train(cls, labelled: DataFrame, documents: int = TRAINING_DOCUMENTS, words: int = KNOWN_WORDS,
              gram_limit: int = KNOWN_GRAMS) -> LanguageModel:
        """Learn from a bounded sample of each language in ``labelled(doc_id, lang, text)``; rows without one are ignored."""
        sample = bounded_sample_of_each(labelled.filter("lang is not null"), "lang", documents)
        units = stored(unit_counts(sample).groupBy("size", "unit").agg(
            F.collect_list(F.struct("lang", "n")).alias("langs"), F.sum("n").alias("n")).filter("n > 1"), "units")
        kept = [part.orderBy(F.desc("n"), "size", "unit").limit(most).select("size", "unit", F.inline("langs")).toPandas()
                for part, most in ((units.filter("size = 0"), words), (units.filter("size > 0"), gram_limit))]
        languages = sorted({lang for part in kept for lang in part["lang"].unique()})
        names, scores = {}, {}
        for part in kept:
            for size, rows in part.groupby("size"):
                table = rows.pivot(index="unit", columns="lang", values="n").reindex(columns=languages).fillna(0)
                names[int(size)] = list(table.index)
                counts = table.to_numpy(float)
                scores[int(size)] = np.log((counts + 0.1) / (counts.sum(axis=0) + 0.1 * len(counts) + 1)).astype(np.float32)
        return cls(languages, names, scores)


class WordScores(dict):
    """Row numbers of word scores in a growing table, filled as words turn up."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.known = {size: {u: i for i, u in enumerate(units)} for size, units in model.units.items()}
        self.scores = model.scores
        self.table = np.zeros((REMEMBERED, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[row] = self.score(word)
        self[word] = row
        return row

    def score(self, word: str) -> np.ndarray | float:
        """Score of a word in each language: its own, or the mean of its longest known n-grams."""
        rows = self.known.get(0, {})
        if word in rows:
            return self.scores[0][rows[word]]
        marked = f"<{word}>"
        for size in GRAMS:
            rows = self.known.get(size, {})
            found = [rows[g] for g in [marked[i:i + size] for i in range(len(marked) - size + 1)] if g in rows]
            if found:
                return self.scores[size][found].sum(axis=0) / len(found)
        return 0.0


def predict(model: LanguageModel):
    """A function from a text to its language and the probability given to it."""
    rows = WordScores(model)

    def of(text: str | None) -> tuple[str, float]:
        nonlocal rows
        words = WORD.findall((text or "").lower())
        # Numerals such as a half or a Roman eight count as word characters, but are no letters.
        if not model.languages or not any(c.isalpha() for word in words for c in word):
            return UNKNOWN, 0.0
        if len(rows) > REMEMBERED:
            rows = WordScores(model)
        numbers = list(map(rows.__getitem__, words))
        mean = rows.table[numbers].mean(axis=0, dtype=np.float64)
        odds = np.exp((mean - mean.max()) * min(len(words), 10))
        best = int(odds.argmax())
        return model.languages[best], float(odds[best] / odds.sum())

    return of


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``lang_score``, read from the whole ``text`` alone.

    Text that is null or has no letter gets ``und`` and 0. Columns of those names are replaced.
    """
    received = sent(documents, model)
    kept = documents.drop("lang_pred", "lang_score")
    schema = kept.withColumn("lang_pred", F.lit("")).withColumn("lang_score", F.lit(0.0)).schema

    def label(batches):
        of = predict(received())
        for batch in batches:
            found = [of(text.as_py()) for text in batch.column("text")]
            langs, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "lang_pred", "lang_score"])

    return kept.mapInArrow(label, schema)


def training_rows(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", "lang", "text").filter(~held_out())


def language_predictions(documents: DataFrame) -> DataFrame:
    """Predicted language of every document, by a model that learnt from those that are not held out."""
    model = LanguageModel.train(training_rows(documents))
    rows = documents.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text")
    return identify(rows, model).select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def with_known_language(documents: DataFrame) -> DataFrame:
    """The documents whose text has a recognisable language, with their own columns, also those named like a prediction."""
    model = LanguageModel.train(training_rows(documents))
    own = documents.withColumnsRenamed({c: f"own {c}" for c in documents.columns if c.lower() in ("lang_pred", "lang_score")})
    known = identify(own, model).filter(F.col("lang_pred") != UNKNOWN).drop("lang_pred", "lang_score")
    return known.toDF(*documents.columns)
