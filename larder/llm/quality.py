"""A quality classifier: gradient-boosted trees over document statistics.

Trees are grown on histograms of binned statistics and stored as complete binary trees in flat arrays, so scoring a
batch is ``depth`` rounds of array indexing for each tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import rules, words
from larder.llm.tables import read_corpus, ship_package
from larder.llm.words import Words

TRAINING_ROWS = 20_000
THRESHOLD = 0.3
FOLDS = 5

_CODES = np.arange(256)
_CLASSES = {
    "upper": (_CODES >= 65) & (_CODES <= 90),
    "digit": (_CODES >= 48) & (_CODES <= 57),
    "stop": np.isin(_CODES, list(b".,;:")),
    "exclaim": np.isin(_CODES, list(b"!?")),
    "other_mark": np.isin(_CODES, list(b"\"'()[]{}/\\_=+-~^`@")),
    "wide": _CODES >= 192,
    "line": _CODES == 10,
}
_LONG_WORD = 20


def statistics(w: Words) -> np.ndarray:
    """One row of numbers for each text; all are 0 for a text without words."""
    n = np.maximum(w.counts, 1)
    size = w.end - w.start
    by_word = lambda flags: np.bincount(w.text[flags], minlength=len(w.counts))
    _, again = rules._repeats(w.key, w.text)
    chars = rules.word_chars(w)
    columns = [
        np.log1p(w.counts), chars / n, rules.n_symbols(w) / n, rules.n_dup_lines(w) / n, rules.n_repeat_words(w) / n,
        by_word(again) / n, by_word(size <= 3) / n, by_word(size >= _LONG_WORD) / n,
        *(rules.per_text(w, flags[w.data]) / np.maximum(chars, 1) for flags in _CLASSES.values()),
    ]
    return np.stack(columns, 1).astype(np.float32)


class Trees(NamedTuple):
    """Complete binary trees of equal depth; inner node k has children 2k+1 and 2k+2."""

    start: float
    feature: np.ndarray  #: trees x inner nodes
    above: np.ndarray  #: rows with a greater value go right
    leaf: np.ndarray  #: trees x leaves, in log-odds

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, row = np.full(len(x), self.start), np.arange(len(x))
        for feature, above, leaf in zip(self.feature, self.above, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[row, feature[node]] > above[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64, smooth: float = 5.0) -> Trees:
    """Boost trees on the logistic loss; without both labels every text gets the one label's share."""
    share = (y.sum() + 1) / (len(y) + 2)
    start, inner = float(np.log(share / (1 - share))), 2**depth - 1
    feature, above, leaf = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if len(np.unique(y)) < 2:
        return Trees(start, feature[:0], above[:0], leaf[:0])
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(x.shape[1])], 1)
    flat = binned + bins * np.arange(x.shape[1])
    total = np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            base, width = 2**level - 1, 2**level
            place = ((node - base)[:, None] * flat.shape[1] * bins + flat).ravel()
            size = width * flat.shape[1] * bins
            g, h = (np.bincount(place, np.repeat(v, flat.shape[1]), size).reshape(width, -1, bins).cumsum(2) for v in (slope, bend))
            worth = lambda a, b: a * a / (b + smooth)
            gain = worth(g, h) + worth(g[..., -1:] - g, h[..., -1:] - h) - worth(g[..., -1:], h[..., -1:])
            gain[..., -1] = 1e-9  # no split: all rows go left
            best = gain.reshape(width, -1).argmax(1)
            f, b = np.divmod(best, bins)
            feature[t, base : base + width] = f
            above[t, base : base + width] = np.where(b < bins - 1, cuts[np.minimum(b, bins - 2), f], np.inf)
            node = 2 * node + 1 + (binned[np.arange(len(y)), f[node - base]] > b[node - base])
        last = node - inner
        g, h = np.bincount(last, slope, inner + 1), np.bincount(last, bend, inner + 1)
        leaf[t] = rate * g / (h + smooth)
        total += leaf[t][last]
    return Trees(start, feature, above, leaf)


def held_out() -> F.Column:
    """A fifth of the documents, by a checksum of their ids, whose labels are never learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Fit on at most ``rows`` labelled documents outside the held-out fold, chosen by a hash of their ids.

    ``rows`` bounds what is broadcast to find these documents and what the driver gets: their statistics.
    """
    ship_package(docs.sparkSession)
    chosen = labels.select("doc_id", F.col("quality").alias("label")).where(~held_out() & F.col("label").isin(0, 1))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "label").limit(rows)
    width = statistics(words.find(np.zeros(0, np.uint8), np.zeros(1, np.int64))).shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, w in words.read(batch.column(0)):
                yield pa.RecordBatch.from_pydict({"label": batch.column(1)[low:high], "x": list(statistics(w))})

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("int").alias("label"))
    table = found.mapInArrow(measure, "label int, x array<float>").toArrow()
    x = table["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    order = np.lexsort(x.T)
    return fit(x[order].astype(np.float64), table["label"].to_numpy()[order].astype(np.float64))


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """Score every whole text; null and empty texts get the score of a text without words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, w in words.read(batch.column(2)):
                p = model.score(statistics(w))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:high], batch.column(1)[low:high], pa.array(p), pa.array((p >= THRESHOLD).astype(np.int32))],
                    names=["doc_id", "held_out", "score", "predicted"],
                )

    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), held_out().alias("held_out"), "text")
    return rows.mapInArrow(score, "doc_id bigint, held_out boolean, score double, predicted int")


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out fold."""
    docs = read_corpus(spark, root, "documents")
    return score_quality(docs, train(docs, read_corpus(spark, root, "labels")))
