"""Language identification for texts that may mix several languages.

Every language has a model of letter n-grams counted over all labelled documents. A text is a
mixture of languages: expectation-maximisation finds the proportions under which its n-grams are
most likely, and a language enters the set only if the likelihood gained exceeds a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.llm.common import byte_map, documents

BINS = 1 << 16
UNDETERMINED = "und"
# Likelihood (in nats, times the log of the text's length) that one more language must gain.
# Neighbouring n-grams share letters, so their evidence counts about three times.
PENALTY = 3.0
PREDICTION = "lang_pred string, score double, languages array<string>, proportions array<double>"

_LETTERS = byte_map(True, lambda b: b >= 0x80 or 0x61 <= b <= 0x7A)


def ngram_bins(text: str) -> np.ndarray:
    """Hash every three neighbouring bytes of the lower-cased words into one of ``BINS`` bins."""
    data = np.frombuffer(b" " + b" ".join(text.encode().translate(_LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, np.uint32)
    codes = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    return (codes * np.uint32(2654435761)) >> np.uint32(16)


def _count_bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """N-gram counts per language of one partition; at most languages x BINS rows."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            bins = ngram_bins(text)
            if len(bins):
                counts.setdefault(lang, np.zeros(BINS, np.int64))
                np.add.at(counts[lang], bins, 1)
    for lang, table in counts.items():
        used = np.flatnonzero(table)
        yield pd.DataFrame({"lang": lang, "bin": used.astype(np.int32), "n": table[used]})


@dataclass
class LanguageModel:
    """Smoothed n-gram probabilities: one column per language, one row per bin."""

    languages: list[str]
    probabilities: np.ndarray

    def mixture(self, text: str, penalty: float = PENALTY, rounds: int = 30) -> dict[str, float]:
        """The selected languages of a text with their proportions, largest first."""
        likelihood = self.probabilities[ngram_bins(text)]
        n = len(likelihood)
        if not n or not self.languages:
            return {}
        chosen = [int(np.log(likelihood).sum(axis=0).argmax())]
        weights = np.ones(1)
        mixed = likelihood[:, chosen[0]]
        cost = penalty * np.log(n + 1)
        failed: list[int] = []
        while len(chosen) + len(failed) < len(self.languages):
            # The log-likelihood is concave in the proportions, so its slope towards a language
            # bounds what that language can add.
            bound = (likelihood / mixed[:, None]).sum(axis=0) - n
            bound[chosen + failed] = -np.inf
            best = int(bound.argmax())
            if bound[best] <= cost:
                break
            trial = likelihood[:, [*chosen, best]]
            trial_weights = _fit(trial, np.append(weights * 0.8, 0.2), rounds)
            trial_mixed = trial @ trial_weights
            if np.log(trial_mixed / mixed).sum() <= cost:
                # One rare n-gram can raise the bound of a language that adds little; others may add more.
                failed.append(best)
                continue
            chosen, weights, mixed, failed = [*chosen, best], trial_weights, trial_mixed, []
        order = sorted(range(len(chosen)), key=lambda i: (-weights[i], self.languages[chosen[i]]))
        return {self.languages[chosen[i]]: float(weights[i]) for i in order}


def _fit(likelihood: np.ndarray, weights: np.ndarray, rounds: int) -> np.ndarray:
    """Expectation-maximisation of the mixture proportions."""
    for _ in range(rounds):
        shares = likelihood * weights
        new = (shares / shares.sum(axis=1, keepdims=True)).mean(axis=0)
        if np.abs(new - weights).max() < 1e-3:
            return new
        weights = new
    return weights


def train(labelled: DataFrame) -> LanguageModel:
    """Count the n-grams of all rows of (text, lang) with neither null, one language per label.

    The counts are summed in Spark; the finished model has at most ``BINS`` entries per language.
    """
    counts = (labelled.select("lang", "text").where("lang is not null and text is not null")
              .mapInPandas(_count_bins, "lang string, bin int, n long")
              .groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((BINS, len(languages)), 0.1)
    table[counts["bin"].to_numpy(int), np.searchsorted(languages, counts["lang"].to_numpy(str))
          if languages else np.empty(0, int)] += counts["n"].to_numpy(float)
    return LanguageModel(languages, table / table.sum(axis=0, keepdims=True))


def detect(text: Column, model: LanguageModel) -> Column:
    """Predict the languages of a text column: a struct of ``lang_pred`` (the largest share of the
    mixture), ``score`` (that share) and the whole selected set with its proportions.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the model
    has learned no language.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf(PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            mix = shared.value.mixture(value) if any(map(str.isalpha, value or "")) else {}
            names, shares = list(mix), [min(1.0, share) for share in mix.values()]
            rows.append((names[0] if mix else UNDETERMINED, shares[0] if mix else 0.0, names, shares))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "languages", "proportions"])

    return predict.asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that training leaves out, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def detect_documents(docs: DataFrame, labelled: DataFrame | None = None, into: str = "language") -> DataFrame:
    """Add the prediction for every document, with a model trained on the documents not held out.

    ``labelled`` is the table to learn from (by default ``docs``); predictions use only the text.
    """
    source = docs if labelled is None else labelled
    model = train(source.where(~held_out(F.col("doc_id"))))
    return docs.withColumn(into, detect(F.col("text"), model))


def run_detect_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, held-out quarter marked."""
    docs = documents(spark, data_dir)
    found = detect_documents(docs.select("doc_id", "text"), docs)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        F.col("language.lang_pred").alias("lang_pred"), F.col("language.score").alias("score"),
                        F.array_join("language.languages", ",").alias("languages"))
