"""Identify a text's language by selecting the character n-gram model with the lowest cross-entropy."""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.arrays import to_list_array
from clicklens.llm.kneser_ney import (
    NgramOrder,
    extract_char_ngrams,
    compute_cross_entropies,
    estimate_kneser_ney,
)
from clicklens.llm.texts import prepare_workers, rebatch, apply_text_udf, to_utf8_bytes
from clicklens.llm.training import sample_per_label
from clicklens.storage import Scratch

UNDETERMINED = "und"
BATCH_BYTES = 2 << 20
# Every Nth sampled text per language is held out of training and used for calibration.
CALIBRATION_INTERVAL = 4
# Minimum rejection threshold in excess bits per character, even if the calibration texts have very low variance.
MIN_TOLERANCE = 1.5
# Length in characters at which sampling noise and topic contribute equally to cross-entropy variance.
SHORT_TEXT_LENGTH = 100
SHARPNESS_GRID = np.geomspace(0.05, 2.0, 25)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their calibration parameters."""

    languages: list[str]
    models: list[list[NgramOrder]]
    order: int
    typical_bits: np.ndarray  # median held-out cross-entropy per language
    tolerance: float = np.inf  # maximum accepted excess over that median
    sharpness: float = (
        1.0  # inverse temperature that scales cross-entropy differences to log-odds
    )

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang``, its probability ``score``, its ``cross_entropy`` in bits, and ``rejected``.

        A text is rejected if its cross-entropy is unusually high for the predicted language. Ties are broken
        alphabetically. Null texts and texts with no letters are labeled ``und``, score 0 and are rejected. If no
        languages were trained, all other texts are also labeled ``und`` but are not rejected.
        """
        broadcast_identifier = SparkSession.active().sparkContext.broadcast(self)
        schema = "lang string, score double, cross_entropy double, rejected boolean"
        return apply_text_udf(
            text, schema, lambda: broadcast_identifier.value._identify, BATCH_BYTES
        )

    def _measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's character count and a cross-entropy matrix of shape ``(n_texts, n_models)``."""
        ngrams = extract_char_ngrams(texts, self.order)
        entropies = np.array(
            list(compute_cross_entropies(self.models, ngrams))
        ).reshape(len(self.models), len(texts))
        return ngrams.of_text.lengths, entropies.T

    def _identify(self, texts: pa.Array) -> tuple:
        lengths, entropies = self._measure(texts)
        is_empty = lengths == 0
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                pa.nulls(len(texts)),
                is_empty,
            )
        best_indices = np.where(is_empty, len(self.languages), entropies.argmin(axis=1))
        return (
            pa.array([*self.languages, UNDETERMINED]).take(best_indices),
            np.where(
                is_empty,
                0.0,
                _compute_posteriors(entropies, lengths, self.sharpness).max(axis=1),
            ),
            pa.array(entropies.min(axis=1), mask=is_empty),
            is_empty
            | (
                _compute_excess_entropy(entropies, lengths, self.typical_bits)
                > self.tolerance
            ),
        )


def fit_language_identifier(
    docs: DataFrame,
    order: int = 4,
    sample_bytes: int = 8 << 20,
    false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Fit an identifier on ``docs`` (``doc_id``, ``text``, ``lang``), using labeled texts with at least one letter.

    The models are fitted on a sample of whole texts totaling ``sample_bytes``, plus at most one text per language.
    Each character adds at most one n-gram per order, so this also bounds the broadcast size. A quarter of the sample
    is held out to calibrate the scores and set a threshold that rejects about ``false_rejection_rate`` of the texts
    in known languages.
    """
    prepare_workers(docs.sparkSession)
    labeled_docs = docs.select(
        "doc_id", "text", F.col("lang").cast("string").alias("label")
    )
    with Scratch() as scratch:
        sample = scratch.store(
            sample_per_label(
                labeled_docs.where(F.col("text").rlike(r"\p{L}")), sample_bytes
            )
        )
        is_calibration = F.col("place") % CALIBRATION_INTERVAL == 0
        model_rows = sorted(
            sample.where(~is_calibration)
            .select("label", to_utf8_bytes("text").alias("text"))
            .mapInArrow(
                partial(_count_ngrams, order),
                "label string, gram array<int>, count bigint",
            )
            .groupBy("label", "gram")
            .agg(F.sum("count").alias("count"))
            .groupBy("label")
            .applyInArrow(_estimate_model, "label string, model binary")
            .collect()
        )
        languages = [row.label for row in model_rows]
        models = [pickle.loads(row.model) for row in model_rows]
        identifier = LanguageIdentifier(
            languages, models, order, np.zeros(len(languages))
        )
        return _calibrate(
            identifier,
            sample.where(is_calibration & F.col("label").isin(languages)),
            false_rejection_rate,
        )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text", BATCH_BYTES):
        ngrams = extract_char_ngrams(batch["text"], order)
        labels = batch["label"].dictionary_encode()
        label_ids = np.repeat(
            labels.indices.to_numpy().astype(np.int64), ngrams.of_text.lengths
        )
        pairs, counts = np.unique(
            label_ids << 32 | ngrams.of_text.values, return_counts=True
        )
        code_points = ngrams.distinct[pairs & 0xFFFFFFFF].astype(np.int32).ravel()
        ngram_array = to_list_array(code_points, np.arange(len(pairs) + 1) * order)
        yield pa.record_batch(
            {
                "label": labels.dictionary.take(pairs >> 32),
                "gram": ngram_array,
                "count": counts,
            }
        )


def _estimate_model(counted: pa.Table) -> pa.Table:
    ngrams = (
        counted["gram"].combine_chunks().flatten().to_numpy().reshape(len(counted), -1)
    )
    model = estimate_kneser_ney(ngrams, counted["count"].to_numpy())
    return pa.table({"label": counted["label"][:1], "model": [pickle.dumps(model)]})


def _calibrate(
    identifier: LanguageIdentifier,
    held_out_docs: DataFrame,
    false_rejection_rate: float,
) -> LanguageIdentifier:
    """Calibrate the rejection threshold and sharpness on held-out texts, if there are any."""
    broadcast_identifier = held_out_docs.sparkSession.sparkContext.broadcast(identifier)

    def score_batch(texts: pa.Array) -> tuple:
        lengths, entropies = broadcast_identifier.value._measure(texts)
        return lengths, entropies.tolist()

    scores = apply_text_udf(
        "text", "length bigint, bits array<double>", lambda: score_batch, BATCH_BYTES
    )
    rows = (
        held_out_docs.select("label", scores.alias("fit"))
        .select("label", "fit.*")
        .where("length > 0")
        .collect()
    )
    broadcast_identifier.unpersist()
    if not rows:
        return identifier
    labels, lengths, entropies = map(np.array, zip(*rows, strict=True))
    one_hot_labels = labels[:, None] == np.array(identifier.languages)
    true_label_entropies = entropies[one_hot_labels]
    # A language too rare to have held-out texts has no baseline, so it accepts every text.
    median_entropies = np.array(
        [
            np.median(true_label_entropies[mask]) if mask.any() else np.inf
            for mask in one_hot_labels.T
        ]
    )
    tolerance = np.quantile(
        _compute_excess_entropy(entropies, lengths, median_entropies),
        1 - false_rejection_rate,
        method="higher",
    )

    def brier_score(sharpness: float) -> float:
        return np.square(
            _compute_posteriors(entropies, lengths, sharpness) - one_hot_labels
        ).sum()

    sharpness = min(SHARPNESS_GRID, key=brier_score)
    return replace(
        identifier,
        typical_bits=median_entropies,
        tolerance=max(tolerance, MIN_TOLERANCE),
        sharpness=sharpness,
    )


def _compute_excess_entropy(
    entropies: np.ndarray, lengths: np.ndarray, median_entropies: np.ndarray
) -> np.ndarray:
    """Compute each text's excess cross-entropy over its predicted language's median, scaled down for short texts."""
    return (
        entropies.min(axis=1) - median_entropies[entropies.argmin(axis=1)]
    ) * np.sqrt((lengths + 1) / (lengths + SHORT_TEXT_LENGTH))


def _compute_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Compute language probabilities. Logits scale with ``sqrt(length)`` because characters are not independent."""
    odds = np.exp(
        (entropies.min(axis=1, keepdims=True) - entropies)
        * sharpness
        * np.sqrt(lengths)[:, None]
    )
    return odds / odds.sum(axis=1, keepdims=True)
