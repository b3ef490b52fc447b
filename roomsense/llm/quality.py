"""Quality classifier for texts: regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.llm.words import shingles, slices, text_bytes, words

STATISTICS = (
    "word_length",
    "capitals",
    "digits",
    "symbols",
    "stops",
    "same_as_previous",
    "distinct_words",
    "distinct_triples",
)

_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[65:91] = 1
_KINDS[48:58] = 2
_KINDS[list(b"!\"#$%&*+/<=>?@[\\]^_`{|}~")] = 3
_KINDS[list(b".,;:")] = 4


# Every text is counted as if it had this many more bytes or words of usual prose, so that the
# shares of a short text are not taken for those of junk.
EXTRA_BYTES, EXTRA_WORDS = 60, 10


def _share(part: np.ndarray, whole: np.ndarray, extra: int, usual: float) -> np.ndarray:
    """Log odds of a share after adding ``extra`` units with the ``usual`` share."""
    part, whole = part + extra * usual, whole + extra
    return np.log(part / (whole - part))


def _statistics(column: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(column)
    size = np.diff(offsets)
    kinds = _KINDS[data]
    in_text = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
    capitals, digits, symbols, stops = (in_text(kinds == k) for k in range(1, 5))
    found = words(column)
    n = np.diff(found.first)
    repeated = np.zeros(len(found.hashes) + 1, dtype=np.int64)
    repeated[2:] = np.cumsum(found.hashes[1:] == found.hashes[:-1]) if len(found.hashes) else 0
    same = np.maximum(repeated[found.first[1:]] - repeated[np.minimum(found.first[:-1] + 1, found.first[1:])], 0)
    triples, first = shingles(found, 3)
    distinct = np.array([len(np.unique(found.of(i))) for i in range(len(n))])
    distinct_triples = np.array([len(np.unique(triples[first[i] : first[i + 1]])) for i in range(len(n))])
    return np.column_stack(
        [
            np.log((size + EXTRA_BYTES) / (n + EXTRA_WORDS)),
            _share(capitals, size, EXTRA_BYTES, 0.03),
            _share(digits, size, EXTRA_BYTES, 0.005),
            _share(symbols, size, EXTRA_BYTES, 0.005),
            _share(stops, size, EXTRA_BYTES, 0.03),
            _share(same, n, EXTRA_WORDS, 0.02),
            np.log((distinct + EXTRA_WORDS) / (n + EXTRA_WORDS)),
            np.log((distinct_triples + EXTRA_WORDS) / (np.diff(first) + EXTRA_WORDS)),
        ]
    )


def document_statistics(text: Column) -> Column:
    """The transformed statistics of every whole text, in the order of ``STATISTICS``; null counts as empty."""

    def run(column: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([column], ["text"])
        rows = [_statistics(part.column("text")) for part in slices(iter([batch]), "text")]
        values = np.concatenate(rows or [np.zeros((0, len(STATISTICS)))])
        return pa.ListArray.from_arrays(np.arange(0, values.size + 1, len(STATISTICS), dtype=np.int32), values.ravel())

    return F.arrow_udf(run, "array<double>")(text)


@dataclass(frozen=True)
class QualityModel:
    """Per class: mean, inverse Cholesky factor of the covariance, and log density at the mean plus log share."""

    means: np.ndarray
    factors: np.ndarray
    heights: np.ndarray

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        away = [((values - m) @ f.T) for m, f in zip(self.means, self.factors)]
        density = [h - 0.5 * (z * z).sum(axis=1) for h, z in zip(self.heights, away)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit_quality(labelled: DataFrame, shrinkage: float = 0.05) -> QualityModel:
    """Fit from all rows of ``statistics, quality``; rows without a 0 or 1 are left out.

    Counts, sums and products are summed by Spark, so only two rows of totals reach the driver.
    Each class covariance is drawn towards the pooled one and its diagonal by ``shrinkage``. A class
    without rows counts as infinitely rare; without any rows every score is one half.
    """
    p = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(p)]
    pairs = [(i, j) for i in range(p) for j in range(i + 1)]
    totals = labelled.where("quality in (0, 1)").groupBy("quality").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(v) for v in x]).alias("sums"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products"),
    )
    n, means, scatter = np.zeros(2), np.zeros((2, p)), np.zeros((2, p, p))
    for row in totals.collect():
        k = int(row.quality)
        n[k], means[k] = row.n, np.array(row.sums) / row.n
        for (i, j), v in zip(pairs, row.products):
            scatter[k, i, j] = scatter[k, j, i] = v - row.n * means[k, i] * means[k, j]
    pooled = scatter.sum(axis=0) / max(n.sum(), 1)
    target = 0.5 * (pooled + np.diag(np.diag(pooled))) + 1e-6 * np.eye(p)
    factors, heights = np.zeros((2, p, p)), np.zeros(2)
    for k in range(2):
        weight = shrinkage if n[k] > p else 1.0
        lower = np.linalg.cholesky((1 - weight) * scatter[k] / max(n[k], 1) + weight * target)
        factors[k] = np.linalg.inv(lower)
        heights[k] = (np.log(n[k] / n.sum()) if n[k] else -1e6 * bool(n.sum())) - np.log(np.diag(lower)).sum()
    if not n.all():
        factors[:] = 0
    return QualityModel(means, factors, heights)


def quality_score(model: QualityModel, statistics: Column) -> Column:
    """Score from 0 to 1 of each row of statistics; higher means label 1 is likelier."""

    def run(column: pa.Array) -> pa.Array:
        values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
        return pa.array(model.score(values) if len(column) else [], pa.float64())

    return F.arrow_udf(run, "double")(statistics)


def training_rows(key: Column, folds: int, held_out: int) -> Column:
    """Whether a row may be learned from: its fold, ``crc32(key as text) mod folds``, is not the held-out one."""
    return F.crc32(key.cast("string")) % folds != held_out


def score_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", folds: int = 5) -> DataFrame:
    """``key, held_out, score`` of every row, learned from ``labels`` (``key, quality``) outside fold 0.

    Null and empty texts are scored like any other. A null key is held out. Other columns are ignored.
    """
    known = F.coalesce(training_rows(F.col(key), folds, 0), F.lit(False))
    described = docs.select(key, (~known).alias("held_out"), document_statistics(F.col(text)).alias("statistics")).checkpoint()
    labelled = described.where("not held_out").join(labels.select(key, "quality"), key)
    model = fit_quality(labelled.select("statistics", "quality"))
    return described.select(key, "held_out", quality_score(model, F.col("statistics")).alias("score"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose score reaches ``least``, learned from the labelled ones outside fold 0."""
    known = labels.where(training_rows(F.col(key), 5, 0)).select(key, "quality")
    described = docs.select(key, document_statistics(F.col(text)).alias("statistics"))
    model = fit_quality(described.join(known, key).select("statistics", "quality"))
    return docs.where(quality_score(model, document_statistics(F.col(text))) >= least)
