"""Estimates which languages a text is written in, and in which proportions.

Each language is a distribution of letter trigrams, counted over all labelled documents. A text is
a mixture: every word comes from one language, with a likelihood from its trigrams, and
expectation-maximisation finds the proportions. Of the sets holding the one, two, three ...
strongest languages, the one with the best penalised likelihood (BIC) is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructType

SYMBOLS = 64
GRAMS = SYMBOLS**3
#: A symbol for each byte: 0 for what separates words, 1 to 26 for letters, and for the bytes of
#: other scripts one of the rest.
SYMBOL = np.zeros(256, np.int64)
SYMBOL[97:123] = np.arange(1, 27)
SYMBOL[128:] = 27 + np.arange(128) % (SYMBOLS - 27)
ROUNDS = 6


def _symbols(texts: list[str], size: int = 1_000_000) -> Iterator[tuple[range, np.ndarray,
                                                                          np.ndarray]]:
    """Groups of texts: which, their symbols with blanks between texts, and where each begins."""
    some, n, first = [], 0, 0
    for at, text in enumerate(texts):
        some.append(text.lower().encode("utf-8", "surrogatepass"))
        n += len(some[-1])
        if n >= size or at == len(texts) - 1:
            begins = np.cumsum([1] + [len(t) + 1 for t in some[:-1]])
            yield (range(first, at + 1),
                   SYMBOL[np.frombuffer(b" " + b" ".join(some) + b" ", np.uint8)], begins)
            some, n, first = [], 0, at + 1


def _trigrams(symbols: np.ndarray) -> np.ndarray:
    """The trigram around each symbol but the first and last."""
    return (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for frame in frames:
        for lang, texts in frame.groupby("lang")["text"]:
            total = counts.setdefault(lang, np.zeros(GRAMS, np.int64))
            for _, symbols, _ in _symbols(texts.tolist()):
                total += np.bincount(_trigrams(symbols)[symbols[1:-1] > 0], minlength=GRAMS)
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "gram": used, "n": total[used]})


class LanguageModel:
    """Languages in order, and the logarithm of each trigram's probability in each."""

    def __init__(self, languages: list[str], weights: np.ndarray):
        self.languages, self.weights = languages, weights


def learn_languages(documents: DataFrame) -> LanguageModel:
    """Trigram distributions of all values of lang, from the documents that have text and lang.

    Spark adds up the counts; the model holds GRAMS numbers for each language.
    """
    known = documents.where("text is not null and lang is not null").select("lang", "text")
    rows = (known.mapInPandas(_count, "lang string, gram int, n bigint")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(set(rows["lang"]))
    counts = np.full((GRAMS, len(languages)), 0.05)
    at = {lang: k for k, lang in enumerate(languages)}
    counts[rows["gram"].to_numpy(np.int64), rows["lang"].map(at).to_numpy(np.int64)] += (
        rows["n"].to_numpy(np.float64))
    return LanguageModel(languages, np.log(counts / counts.sum(0)).astype(np.float32))


def _fit(likely: np.ndarray, first: np.ndarray, words: np.ndarray,
         allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """EM for many texts at once: proportions (text, language) and each text's log-likelihood."""
    share = (allowed / allowed.sum(1, keepdims=True)).astype(np.float32)
    for _ in range(ROUNDS if allowed.sum() > len(allowed) else 0):
        joint = likely * np.repeat(share, words, axis=0)
        joint /= joint.sum(1, keepdims=True) + np.float32(1e-30)
        share = np.add.reduceat(joint, first) / words[:, None].astype(np.float32)
    fit = np.einsum("ij,ij->i", likely, np.repeat(share, words, axis=0))
    return share, np.add.reduceat(np.log(fit + 1e-30, dtype=np.float64), first)


def _proportions(symbols: np.ndarray, begins: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Proportions of the languages chosen for each text; all zero for texts without words."""
    out = np.zeros((len(begins), weights.shape[1]), np.float32)
    inside = symbols[1:-1] > 0
    start = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    if not len(start) or not weights.shape[1]:
        return out
    nth = np.cumsum(inside) - 1
    likely = np.add.reduceat(weights[_trigrams(symbols)[inside]], nth[start])
    likely = np.exp(likely - likely.max(1, keepdims=True))
    text = np.searchsorted(begins, start + 1, side="right") - 1
    used, first, words = np.unique(text, return_index=True, return_counts=True)
    share, _ = _fit(likely, first, words, np.ones((len(used), weights.shape[1])))
    rank = np.argsort(np.argsort(-share, 1, kind="stable"), 1)
    best, cost = None, np.full(len(used), np.inf)
    for k in range(1, weights.shape[1] + 1):
        tried, fit = _fit(likely, first, words, rank < k)
        penalised = k * np.log(words + 1) - 2 * fit
        best = tried if best is None else np.where((penalised < cost)[:, None], tried, best)
        cost = np.minimum(cost, penalised)
    out[used] = best
    return out


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """documents with lang_pred, score and languages (proportions of its languages).

    lang_pred is the strongest language and score its proportion, 0 to 1. Texts that are null or
    have no letter get `und` and 0. All other columns pass through; columns of those three names
    are replaced.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((model.languages, model.weights))
    kept = documents.drop("lang_pred", "score", "languages")
    schema = StructType(kept.schema.fields[:]).add("lang_pred", "string").add(
        "score", "double").add("languages", MapType(StringType(), DoubleType()))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        languages, weights = shared.value
        for frame in frames:
            texts = [t if isinstance(t, str) else "" for t in frame["text"]]
            rows = []
            for which, symbols, begins in _symbols(texts):
                share = _proportions(symbols, begins, weights)
                for at, p in zip(which, share):
                    if p.any() and any(map(str.isalpha, texts[at])):
                        top = int(p.argmax())
                        rows.append((languages[top], min(1.0, float(p[top])), {
                            languages[k]: float(p[k]) for k in np.flatnonzero(p > 0.001)}))
                    else:
                        rows.append(("und", 0.0, {}))
            yield frame.assign(**{name: pd.Series([r[k] for r in rows], frame.index, dtype=object)
                                  for k, name in enumerate(["lang_pred", "score", "languages"])})

    return kept.mapInPandas(run, schema)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning, by a checksum of its doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the documents."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").withColumn(
        "held_out", held_out(4, 2))
    model = learn_languages(documents.where("not held_out"))
    return identify_languages(documents.select("doc_id", "held_out", "text"), model).drop("text")
