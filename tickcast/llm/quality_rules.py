"""Text quality: counts over whole texts for simple rules, and a classifier on hashed word and character n-grams.

The classifier is a logistic regression on the relative frequencies of hashed
words, word pairs and four-byte strings. It learns from a bounded sample of
labelled documents, is calibrated on a part of them that it did not see, and
scores Arrow batches against a fixed threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.llm.labelled import bounded_sample
from tickcast.llm.sending import sent
from tickcast.llm.text_arrays import U64, SubstringHash, blocks, mix, window_hashes, words

#: Bits of the hash table of each of the three kinds of features.
TABLE_BITS = 16
#: Labelled documents to train and calibrate on, at most.
TRAINING_DOCUMENTS = 3_000
#: Documents are kept from this probability of good quality on.
LEAST_QUALITY = 0.3
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])

REPORT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, quality double")


def sums_between(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Sum of values[limits[i]:limits[i + 1]] for every i."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[limits[1:]] - total[limits[:-1]]


def repeats(keys: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks for keys that occur more than once in their text, and for those that have occurred before in it."""
    text = np.repeat(np.arange(len(limits) - 1), np.diff(limits))
    own = mix(keys ^ mix(text.astype(U64) + U64(1)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    again, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = earlier[order[1:][same]] = True
    return again, earlier


class TextMeasures:
    """Counts and hashed features of every text of a block."""

    def __init__(self):
        self.hash = SubstringHash()

    def read(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data, self.offsets = data, offsets
        self.starts, self.ends, self.bounds = words(data, offsets)
        self.running = self.hash.sums(data)
        self.words = self.hash.of(self.running, self.starts, self.ends)

    def counts(self) -> list[np.ndarray]:
        """Words, characters in words, symbols, repeated lines and words in repeated windows of three."""
        data, offsets = self.data, self.offsets
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        chars = sums_between(points[self.ends] - points[self.starts], self.bounds)
        symbols = sums_between(SYMBOLS[data], offsets)
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        edge[1:] |= data == 10
        line = np.flatnonzero(edge)
        begin, end = line[:-1], line[1:]
        end = end - ((data[end - 1] == 10) if len(end) else 0)
        worded = np.searchsorted(self.starts, end) > np.searchsorted(self.starts, begin)
        begin, end = begin[worded], end[worded]
        _, earlier = repeats(self.hash.of(self.running, begin, end), np.searchsorted(begin, offsets))
        lines = sums_between(earlier, np.searchsorted(begin, offsets))
        return [np.diff(self.bounds), chars, symbols, lines, self._repeated_words()]

    def _repeated_words(self) -> np.ndarray:
        n = np.diff(self.bounds)
        first = np.arange(len(self.words)) - np.repeat(self.bounds[:-1], n)
        whole = first + 3 <= np.repeat(n, n)
        at = np.flatnonzero(whole)
        windows = mix(mix(self.words[at] * U64(3) + self.words[at + 1]) * U64(3) + self.words[at + 2]) if len(at) else np.zeros(0, U64)
        again, _ = repeats(windows, np.searchsorted(at, self.bounds))
        covered = np.zeros(len(self.words) + 2, bool)
        for k in range(3):
            covered[at[again] + k] = True
        return sums_between(covered[:len(self.words)], self.bounds)

    def features(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each kind of feature, the table places of all its occurrences and the bounds of each text."""
        shift = U64(64 - TABLE_BITS)
        pairs, pair_bounds = window_hashes(self.words, self.bounds, 2)
        data = self.data.astype(U64)
        strings = np.zeros(len(data), U64)
        if len(data) > 3:
            strings[:-3] = data[:-3] | data[1:-2] << U64(8) | data[2:-1] << U64(16) | data[3:] << U64(24)
        strings = strings * U64(0x9E3779B97F4A7C15)
        return [((hashed >> shift).astype(np.int64) + (k << TABLE_BITS), bounds) for k, (hashed, bounds) in enumerate(
            ((self.words, self.bounds), (pairs, pair_bounds), (strings, self.offsets)))]


@dataclass
class QualityModel:
    """Weights of the hashed features, and the line that turns a margin into log odds."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))

    def margins(self, features: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return sum(sums_between(self.weights[places], bounds) / np.maximum(np.diff(bounds), 1) for places, bounds in features)

    @classmethod
    def train(cls, documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> QualityModel:
        """Learn from a bounded sample of ``labels(doc_id, quality)``; null labels are ignored.

        Without labels of both kinds every text gets the same, neutral score.
        """
        chosen = bounded_sample(labels.filter("quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"]), most)
        rows = documents.select("doc_id", "text").dropDuplicates(["doc_id"]).join(chosen, "doc_id") \
                        .select("doc_id", "quality", "text").mapInArrow(_training_features, "doc_id long, quality int, places binary, parts binary")
        rows = sorted(rows.collect(), key=lambda r: r.doc_id)
        examples = [(np.frombuffer(r.places, np.int32), np.frombuffer(r.parts, np.float32), r.quality) for r in rows]
        fitted = cls(np.zeros(3 << TABLE_BITS, np.float32))
        if len({quality for *_, quality in examples}) < 2:
            return fitted
        order = np.random.default_rng(7).permutation(len(examples))
        learn, check = order[len(order) // 5:], order[:len(order) // 5]
        fitted._descend([examples[i] for i in learn])
        fitted._calibrate([examples[i] for i in check])
        return fitted

    def _descend(self, examples: list, passes: int = 6, rate: float = 0.3) -> None:
        """Stochastic gradient steps, each feature at its own pace."""
        seen, rng = np.full(len(self.weights), 1e-8, np.float32), np.random.default_rng(11)
        for _ in range(passes):
            for i in rng.permutation(len(examples)):
                places, parts, quality = examples[i]
                error = quality - 1 / (1 + np.exp(-np.clip(self.weights[places] @ parts, -30, 30)))
                step = error * parts
                seen[places] += step * step
                self.weights[places] += rate * step / np.sqrt(seen[places])

    def _calibrate(self, examples: list) -> None:
        """Fit slope and offset by Newton's method on examples that the weights have not seen."""
        margins = np.array([self.weights[places] @ parts for places, parts, _ in examples])
        labels = np.array([quality for *_, quality in examples], float)
        inputs, line = np.stack([margins, np.ones_like(margins)], axis=1), np.array([1.0, 0.0])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
            curvature = inputs.T @ (inputs * (p * (1 - p))[:, None]) + 0.05 * np.eye(2)
            line = line + np.linalg.solve(curvature, inputs.T @ (labels - p) - 0.05 * (line - [1.0, 0.0]))
        self.slope, self.offset = max(float(line[0]), 0.0), float(line[1])


def _training_features(batches):
    """Packed relative frequencies of the features of each labelled text."""
    measures = TextMeasures()
    for batch in batches:
        places, parts = [], []
        for _, data, offsets in blocks(batch.column("text")):
            measures.read(data, offsets)
            features = measures.features()
            for i in range(len(offsets) - 1):
                found = [np.unique(p[b[i]:b[i + 1]], return_counts=True) for p, b in features]
                places.append(np.concatenate([p for p, _ in found]).astype(np.int32).tobytes())
                parts.append(np.concatenate([n / max(n.sum(), 1) for _, n in found]).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("quality").cast(pa.int32()),
                                          pa.array(places, pa.binary()), pa.array(parts, pa.binary())],
                                         names=["doc_id", "quality", "places", "parts"])


def quality_report(documents: DataFrame, model: QualityModel, least_quality: float = LEAST_QUALITY) -> DataFrame:
    """Counts, rule results and verdict of every document.

    Words are runs of characters other than ASCII white space. Texts with fewer
    than 50 words, or with more than half of their words in repeated windows of
    three, fail the base rules; of the others those are kept whose probability
    of good quality reaches ``least_quality``. Null text has no words. One row
    per input row; columns other than ``doc_id`` and ``text`` are ignored.
    """
    received = sent(documents, model)

    def report(batches):
        measures, fitted = TextMeasures(), received()
        for batch in batches:
            found = []
            for _, data, offsets in blocks(batch.column("text")):
                measures.read(data, offsets)
                n, *counts = measures.counts()
                failed = (n < LEAST_WORDS) | (100 * counts[-1] > MOST_REPEATED_PERCENT * n)
                quality = fitted.probability(fitted.margins(measures.features()))
                found.append([n, *counts, failed, ~failed & (quality >= least_quality), quality])
            columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0)] * 8
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c).cast(k) for c, k in zip(columns, kinds)]],
                                             names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                    "n_repeat_words", "base_failed", "kept", "quality"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(report, REPORT)
