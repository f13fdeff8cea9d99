"""Toxicity by the nearest labelled examples, found exactly through an inverted index.

Every labelled document is indexed by the TF-IDF vector of all its words. Words
and word beginnings that mark toxic text weigh more, so that they decide where
they occur; any other text is judged by the examples that share its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.llm.labelled import bounded_sample, held_out
from tickcast.llm.sending import sent
from tickcast.session import stored

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)
#: Labelled documents to learn from, and terms that mark toxic text, at most.
TRAINING_DOCUMENTS, TERMS = 10_000, 5_000
NEIGHBOURS = 15
#: Weight of a term that marks toxic text, against 1 for other words: that with the least log loss of 1, 2, 5 and 10
#: when a third of the training documents was judged by the others.
MARKED = 2
#: Least log-likelihood ratio at which a term of few documents marks toxic text; chance alone hardly gives it to any word.
SURPRISE = 20
#: Terms of the most examples, multiplied as a matrix for this many texts at once.
COMMON, TEXTS = 256, 64
#: Weight of the overall rate of toxic examples beside the votes of the neighbours.
PRIOR_WEIGHT = 0.5
TOXIC_FROM = 0.3
#: Labelled examples, at most, that are judged by the others to calibrate the votes.
CALIBRATING = 2_000
REMEMBERED = 300_000


def terms_of(word: str) -> list[str]:
    """A word and its beginnings, these marked as such."""
    return [word, *[word[:n] + "*" for n in BEGINNINGS if len(word) > n]]


def weighted_terms(labelled: DataFrame, total: int, toxic: int, most: int = TERMS) -> tuple[dict[str, int], int]:
    """Document counts of all words and of the terms that mark toxic text, and how many these are; they come first.

    Most documents that hold a marking term are toxic: either at least four hold
    it and the lower confidence bound of its toxic share is a half, or at least
    two toxic ones do and the rate of toxic documents makes that no chance.
    """
    def count(batches):
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = set(WORD.findall((text or "").lower()))
                (toxic if label else clean).update({t for w in words for t in terms_of(w)})
        names = list(toxic)  # a term of no toxic document in this part only counts where another part has one
        names += [t for t in clean if t not in toxic]
        yield pa.RecordBatch.from_pydict({"term": pa.array(names, pa.string()),
                                          "toxic": pa.array([toxic[t] for t in names], pa.int64()),
                                          "clean": pa.array([clean[t] for t in names], pa.int64())})

    counted = labelled.select("text", "toxic").mapInArrow(count, "term string, toxic long, clean long")
    n, share = F.col("n"), F.col("toxic") / F.col("n")
    bound = (share + 2 / n - 2 * F.sqrt(share * (1 - share) / n + 1 / (n * n))) / (1 + 4 / n)
    rate = min(max(toxic / max(total, 1), 1e-9), 1 - 1e-9)
    clean = n - F.col("toxic")
    surprise = 2 * (F.col("toxic") * F.log(share / rate) + F.when(clean > 0, clean * F.log((1 - share) / (1 - rate))).otherwise(0))
    marks = (n >= 4) & (bound >= 0.5 - 1e-9) | (F.col("toxic") >= 2) & (share >= 0.5) & (surprise >= SURPRISE)
    terms = counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum(F.col("toxic") + F.col("clean")).alias("n")) \
                   .withColumn("marks", marks).filter("marks or not endswith(term, '*')").toArrow()
    rows = sorted(zip(*[terms.column(c).to_pylist() for c in ("marks", "toxic", "term", "n")]), key=lambda r: (not r[0], -r[1], r[2]))
    marked = min(sum(bool(r[0]) for r in rows), most)
    return {t: k for i, (_, _, t, k) in enumerate(rows) if i < marked or not t.endswith("*")}, marked


class TermReader(dict):
    """Numbers of the known terms of each word, remembered as words turn up."""

    def __init__(self, terms: dict[str, int]):
        super().__init__()
        self.numbers = {t: i for i, t in enumerate(terms)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = self[word] = tuple(self.numbers[t] for t in terms_of(word) if t in self.numbers)
        return found

    def counts(self, text: str | None) -> Counter:
        """How often each known term occurs in the whole text."""
        if len(self) > REMEMBERED:
            self.clear()
        return Counter(t for found in map(self.__getitem__, WORD.findall((text or "").lower())) if found for t in found)


def calibrated(votes, slope: float, shift: float):
    """Probabilities for the votes of neighbours; more votes always mean a higher one."""
    votes = np.clip(votes, 1e-6, 1 - 1e-6)
    return 1 / (1 + np.exp(-np.clip(slope * np.log(votes / (1 - votes)) + shift, -30, 30)))


def calibration(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the log odds that make votes agree with labels; few examples change little."""
    votes = np.clip(votes, 1e-6, 1 - 1e-6)
    inputs = np.column_stack([np.log(votes / (1 - votes)), np.ones(len(votes))])
    start = found = np.array([1.0, 0.0])
    for _ in range(25):
        chance = calibrated(votes, *found)
        slope = inputs.T @ (chance - toxic) + found - start
        found = found - np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.eye(2), slope)
        found = np.array([np.clip(found[0], 0.1, 5), np.clip(found[1], -10, 10)])
    return float(found[0]), float(found[1])


class ExampleIndex:
    """TF-IDF vectors of labelled examples in an inverted index."""

    def __init__(self, terms: dict[str, int], examples: Iterable[tuple[int, int, dict[int, int]]], total: int, toxic: int, marked: int = 0):
        """``examples`` are (doc_id, toxic, term counts) of those with terms; ``total`` and ``toxic`` count all.

        The first ``marked`` terms mark toxic text.
        """
        self.terms, self.marked = terms, marked
        self.idf = np.log(1 + total / np.array(list(terms.values()) or [1], float))
        self.idf[:marked] *= MARKED
        found, judged = [], {}
        every = max(-(-total // CALIBRATING), 1)
        for row, (doc_id, label, counts) in enumerate(examples):
            found.append((doc_id, label, self.vector(counts)))
            if row % every == 0:
                judged[row] = counts
        self.ids = np.array([e[0] for e in found], np.int64)
        self.toxic = np.array([e[1] for e in found], float)
        vectors = [e[2] for e in found]
        term = np.concatenate([np.zeros(0, np.int64), *[v[0] for v in vectors]])
        order = np.argsort(term, kind="stable")
        self.rows = np.repeat(np.arange(len(found), dtype=np.int32), [len(v[0]) for v in vectors])[order]
        self.weights = np.concatenate([np.zeros(0, np.float32), *[v[1].astype(np.float32) for v in vectors]])[order]
        self.starts = np.searchsorted(term[order], np.arange(len(terms) + 1))
        common = np.argsort(-np.diff(self.starts), kind="stable")[:COMMON]
        self.place = np.full(len(terms), -1)
        self.place[common] = np.arange(len(common))
        self.matrix = np.zeros((len(common), len(found)), np.float32)
        for i, t in enumerate(common):
            part = slice(self.starts[t], self.starts[t + 1])
            self.matrix[i, self.rows[part]] = self.weights[part]
        without = total - len(found)
        self.rate = (self.toxic.sum() + 1) / (len(found) + 2)
        self.rate_without = (toxic - self.toxic.sum() + 0.1) / (without + 1)
        rows = list(judged)
        votes = []
        for start in range(0, len(rows), TEXTS):
            part = rows[start:start + TEXTS]
            for row, cosines in zip(part, self.cosines([judged[r] for r in part])):
                cosines[row] = 0        # an example is judged by the others
                votes.append(self.votes(*self.best(cosines)))
        self.slope, self.shift = calibration(np.array(votes), self.toxic[rows])

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and unit-length weights."""
        numbers = np.array(sorted(counts), np.int64)
        weights = (1 + np.log(np.array([counts[t] for t in numbers.tolist()], float))) * self.idf[numbers]
        return numbers, weights / np.sqrt(weights @ weights)

    def cosines(self, texts: list[dict[int, int]]) -> np.ndarray:
        """Cosine of every text's term counts with every example."""
        found = np.zeros((len(texts), len(self.ids)), np.float32)
        common = np.zeros((len(texts), len(self.matrix)), np.float32)
        for i, counts in enumerate(texts):
            if not counts:
                continue
            numbers, weights = self.vector(counts)
            place = self.place[numbers]
            common[i, place[place >= 0]] = weights[place >= 0]
            numbers, weights = numbers[place < 0], weights[place < 0]
            lengths = self.starts[numbers + 1] - self.starts[numbers]
            at = np.repeat(self.starts[numbers] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            found[i] = np.bincount(self.rows[at], np.repeat(weights, lengths) * self.weights[at], len(self.ids))
        return found + common @ self.matrix

    def nearest(self, counts: dict[int, int], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the k nearest examples, nearest first, ties by row; cosines of 0 are left out."""
        return self.best(self.cosines([counts])[0], k)

    @staticmethod
    def best(cosines: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The k largest of ``cosines`` with their rows."""
        cosines = np.round(cosines.astype(float), 6)
        least = np.partition(cosines, -k)[-k] if len(cosines) > k else 0
        rows = np.flatnonzero((cosines >= least) & (cosines > 0))
        rows = rows[np.argsort(-cosines[rows], kind="stable")[:k]]
        return rows, cosines[rows]

    def votes(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic examples among the nearest, weighted by cosine."""
        return float((cosines @ self.toxic[rows] + PRIOR_WEIGHT * self.rate) / (cosines.sum() + PRIOR_WEIGHT))

    def scores(self, texts: list[dict[int, int]]) -> Iterator[tuple[float, np.ndarray]]:
        """For each text the probability of being toxic from the votes of the nearest examples, and their rows."""
        for start in range(0, len(texts), TEXTS):
            part = texts[start:start + TEXTS]
            for counts, found in zip(part, self.cosines(part)):
                if not counts:
                    yield float(min(self.rate_without, 1.0)), np.zeros(0, np.int64)
                    continue
                rows, cosines = self.best(found)
                yield float(calibrated(self.votes(rows, cosines), self.slope, self.shift)), rows

    @classmethod
    def build(cls, documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ExampleIndex:
        """Index a bounded sample of the documents that ``labels(doc_id, toxic)`` covers; null labels are ignored."""
        chosen = bounded_sample(labels.filter("toxic in (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"]), most)
        sample = stored(documents.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["doc_id"])
                        .select(F.col("doc_id").cast("long"), "text", F.col("toxic").cast("int")), "labelled")
        total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
        terms, marked = weighted_terms(sample, total, toxic)

        def read(batches):
            reader = TermReader(terms)
            for batch in batches:
                counts = [reader.counts(text.as_py()) for text in batch.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("toxic"), pa.array([list(c.items()) for c in counts], pa.map_(pa.int32(), pa.int32()))],
                    names=["doc_id", "toxic", "terms"])

        rows = sample.mapInArrow(read, "doc_id long, toxic int, terms map<int,int>").filter(F.size("terms") > 0).orderBy("doc_id").toArrow()
        # One example at a time becomes Python objects, which take far more room than the packed table.
        examples = ((doc_id.as_py(), label.as_py(), dict(counts.as_py())) for doc_id, label, counts in zip(*rows.columns))
        return cls(terms, examples, total, toxic, marked)


SCORES = "doc_id long, score double, predicted int, terms array<string>, examples array<long>"


def toxicity_scores(documents: DataFrame, index: ExampleIndex, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """Score, verdict and evidence for the whole text of every document.

    The evidence is the marking terms found and the ids of the nearest examples.
    A text without any known word, empty and null ones too, gets the toxic rate
    of the labelled documents without words. One row per input row; other columns are ignored.
    """
    received = sent(documents, index)

    def score(batches):
        examples = received()
        reader, names = TermReader(examples.terms), list(examples.terms)
        for batch in batches:
            found = []
            texts = [reader.counts(text.as_py()) for text in batch.column("text")]
            for counts, (value, rows) in zip(texts, examples.scores(texts)):
                marks = [names[t] for t in sorted(counts) if t < examples.marked]
                found.append((value, int(value >= toxic_from), marks, examples.ids[rows].tolist()))
            kinds = [pa.float64(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, k) for c, k in zip(list(zip(*found)) or [()] * 4, kinds)]],
                names=["doc_id", "score", "predicted", "terms", "examples"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCORES)


def toxicity_predictions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, judged by labelled documents that are not held out."""
    index = ExampleIndex.build(documents, labels.filter(~held_out()))
    return toxicity_scores(documents, index).select("doc_id", held_out().alias("held_out"), "score", "predicted", "terms", "examples")
