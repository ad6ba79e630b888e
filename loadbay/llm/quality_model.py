"""Document quality by regularised quadratic discriminant analysis.

Each class of labelled documents gets a mean and a covariance of transformed text
statistics, the covariance shrunk towards a multiple of the identity so that it always
inverts.  A document's score is the probability of class 1 that follows from the two
Mahalanobis distances, computed with Cholesky factors kept for all rows.  Training needs
only sums per class, which Spark adds up; the driver sees a few hundred numbers.

Null or empty texts are scored as texts without words.  Labels other than 0 and 1, or
without a document, are ignored.  Where one class has no label, every score is the
smoothed share of class 1.  Repeated rows are scored each; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.staging import staged
from loadbay.llm.text_stats import COUNT_COLUMNS, SHARE_COLUMNS, SHARES, with_stats


def transform(stats: np.ndarray) -> np.ndarray:
    """Statistics on scales where ordinary documents are close to normally distributed."""
    shares = [SHARES.index(name) for name in SHARES if name.endswith("_share")]
    out = stats.copy()
    out[:, shares] = np.sqrt(out[:, shares])
    return out


@dataclass
class Discriminant:
    """Per class 0 and 1: log prior, mean, inverse Cholesky factor and log determinant."""

    log_prior: np.ndarray
    means: np.ndarray
    inverse_factors: np.ndarray
    log_dets: np.ndarray

    @classmethod
    def fit(cls, n: np.ndarray, sums: np.ndarray, squares: np.ndarray, shrinkage: float) -> Discriminant:
        """From the rows, sums and sums of outer products of each class."""
        means = sums / n[:, None]
        inverse, dets = [], []
        spread = np.sqrt(np.maximum(np.diag(squares.sum(axis=0) / n.sum()) - (sums.sum(axis=0) / n.sum()) ** 2, 1e-8))
        for k in (0, 1):
            covariance = squares[k] / n[k] - np.outer(means[k], means[k])
            scaled = covariance / np.outer(spread, spread)
            target = max(np.trace(scaled) / len(scaled), 1e-3) * np.eye(len(scaled))
            factor = np.linalg.cholesky((1 - shrinkage) * scaled + shrinkage * target) * spread[:, None]
            inverse.append(np.linalg.inv(factor))
            dets.append(2 * np.log(np.diag(factor)).sum())
        return cls(np.log(n / n.sum()), means, np.array(inverse), np.array(dets))

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 of each row."""
        log_density = [
            p - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) - 0.5 * d
            for p, m, f, d in zip(self.log_prior, self.means, self.inverse_factors, self.log_dets)
        ]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -700, 700)))


def class_sums(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, sums and sums of outer products of the transformed statistics per `quality` 0 and 1."""
    d = len(SHARES)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + d + d * d))
        for batch in batches:
            quality = batch.column("quality").to_numpy(zero_copy_only=False)
            x = transform(np.stack([batch.column(c).to_numpy() for c in SHARES], axis=1))
            for k in (0, 1):
                own = x[quality == k]
                total[k] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        places = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel())], names=["place", "value"])

    sums = np.zeros(2 * (1 + d + d * d))
    for place, value in labelled.mapInArrow(add, "place long, value double").groupBy("place").sum("value").collect():
        sums[place] = value
    sums = sums.reshape(2, -1)
    return sums[:, 0], sums[:, 1 : 1 + d], sums[:, 1 + d :].reshape(2, d, d)


def score_documents(docs: DataFrame, labels: DataFrame, shrinkage: float = 0.05) -> DataFrame:
    """`doc_id` and `score` of every document, learnt from `labels` (doc_id, quality)."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    stats = staged(texts.mapInArrow(with_stats("doc_id"), f"doc_id long, {COUNT_COLUMNS}, {SHARE_COLUMNS}"), "text-stats")
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
    n, sums, squares = class_sums(stats.select("doc_id", *SHARES).join(known, "doc_id").drop("doc_id"))
    model = Discriminant.fit(n, sums, squares, shrinkage) if n.min() > 0 else None
    share = float((n[1] + 1) / (n.sum() + 2))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = transform(np.stack([batch.column(c).to_numpy() for c in SHARES], axis=1))
            found = model.score(x) if model else np.full(len(x), share)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], names=["doc_id", "score"])

    return stats.select("doc_id", *SHARES).mapInArrow(score, "doc_id long, score double")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality scores of `documents`; a fifth of the ids, chosen by checksum, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scores = score_documents(spark.read.parquet(f"{tables}/documents.parquet"), labels.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
