"""Scores text quality with a regularised quadratic discriminant over document statistics.

Every text becomes a short vector of statistics (lengths, shares of kinds of characters, how much
words and lines repeat), transformed to be closer to normal. For each class the mean and a
covariance shrunk towards its diagonal and the common covariance are learnt; the score compares
the two Gaussian densities, with distances from cached Cholesky factors.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.language_mix import held_out
from strata.session import cut

KINDS = {"lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
         "digit": b"0123456789", "space": b" \t\n\x0b\x0c\r", "stop": b".,;:!?'\"()-",
         "symbol": b"#$%&*+/<=>@[\\]^_`{|}~", "other": bytes(range(128, 256))}
_KIND = np.array([[chr(b).encode("latin-1") in kind for kind in KINDS.values()]
                  for b in range(256)], float)
STATISTICS = [*KINDS, "bytes", "words", "word_length", "distinct_words", "top_word",
              "repeated_pairs", "lines", "distinct_lines", "line_length", "marked_words"]


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of a text, in the order of STATISTICS; null counts as empty."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    kinds = np.bincount(data, minlength=256) @ _KIND
    words, lines = text.split(), text.split("\n")
    n, counts = max(1, len(words)), Counter(words)
    pairs = len(set(zip(words, words[1:])))
    marked = sum(k for w, k in counts.items() if not w[-1].isalnum())
    log_odds = [np.log((k + 0.5) / (len(data) - k + 0.5)) for k in kinds]
    return log_odds + [
        np.log1p(len(data)), np.log1p(len(words)), np.log1p(len(data) / n),
        np.log((len(counts) + 0.5) / n), np.log((max(counts.values(), default=0) + 0.5) / n),
        np.log((n - 1 - pairs + 0.5) / n) if words else 0.0, np.log(len(lines)),
        np.log(len(set(lines)) / len(lines)), np.log1p(len(data) / len(lines)),
        np.log((marked + 0.5) / (n - marked + 0.5))]


def describe(documents: DataFrame) -> DataFrame:
    """doc_id and the statistics of each document's whole text."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"],
                                "x": [statistics(t) for t in frame["text"]]})

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        run, "doc_id bigint, x array<double>")


class Discriminant:
    """Per class the share of examples, mean, and inverse Cholesky factor of the covariance."""

    def __init__(self, counts: np.ndarray, sums: np.ndarray, products: np.ndarray,
                 towards_common: float, towards_diagonal: float):
        width = sums.shape[1]
        n = np.maximum(counts, 1)
        self.shares = (counts + 1) / (counts.sum() + 2)
        self.means = sums / n[:, None]
        spread = products - counts[:, None, None] * self.means[:, :, None] * self.means[:, None]
        common = spread.sum(0) / max(1, counts.sum())
        self.factors, self.volumes = [], []
        for k in (0, 1):
            own = (1 - towards_common) * spread[k] / n[k] + towards_common * common
            own = (1 - towards_diagonal) * own + towards_diagonal * np.diag(np.diag(own))
            factor = np.linalg.cholesky(own + 1e-3 * np.eye(width))
            self.factors.append(np.linalg.inv(factor))
            self.volumes.append(np.log(np.diag(factor)).sum())
        self.usable = bool(counts.min() > 1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1; the classes' shares alone if one of them had no examples."""
        log = [np.log(self.shares[k]) - self.volumes[k] * self.usable - 0.5 * self.usable * (
            ((x - self.means[k]) @ self.factors[k].T) ** 2).sum(1) for k in (0, 1)]
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))


def learn_quality(described: DataFrame, labels: DataFrame, towards_common: float = 0.1,
                  towards_diagonal: float = 0.1) -> Discriminant:
    """Learns from all rows of labels (doc_id, quality 0 or 1) that have statistics.

    Sums and products are added up by Spark. Labels that are null or neither 0 nor 1 are ignored.
    """
    width = len(STATISTICS)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, 1 + width + width * width))
        for frame in frames:
            for k in (0, 1):
                if len(some := frame["x"][frame["quality"] == k]):
                    x = np.stack(some.to_list())
                    total[k] += np.concatenate([[len(x)], x.sum(0), (x.T @ x).ravel()])
        where, at = np.indices(total.shape)
        yield pd.DataFrame({"quality": where.ravel(), "at": at.ravel(), "v": total.ravel()})

    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int"))
    rows = (described.join(known, "doc_id").select("quality", "x")
            .mapInPandas(run, "quality int, at int, v double")
            .groupBy("quality", "at").agg(F.sum("v").alias("v")).toPandas())
    total = np.zeros((2, 1 + width + width * width))
    total[rows["quality"], rows["at"]] = rows["v"]
    return Discriminant(total[:, 0], total[:, 1:width + 1],
                        total[:, width + 1:].reshape(2, width, width),
                        towards_common, towards_diagonal)


def score_quality(described: DataFrame, model: Discriminant) -> DataFrame:
    """doc_id with score (0 to 1, higher is better) and predicted (1 from 0.5 on, else 0)."""
    shared = described.sparkSession.sparkContext.broadcast(model)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = np.stack(frame["x"].to_list()) if len(frame) else np.zeros((0, len(STATISTICS)))
            score = shared.value.scores(x)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": score,
                                "predicted": (score >= 0.5).astype(int)})

    return described.mapInPandas(run, "doc_id bigint, score double, predicted int")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learnt from two thirds of the labels."""
    described = cut(describe(spark.read.parquet(f"{folder}/documents.parquet")))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(3, 1))
    scored = score_quality(described, learn_quality(described, labels))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", "predicted")
