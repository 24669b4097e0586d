"""Toxicity: a linear model of character n-grams scaled by naive Bayes log-count ratios (Wang and Manning 2012)."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clicklens.llm.arrays import (
    Ragged,
    to_list_array,
    lengths_to_offsets,
    positions_to_rows,
)
from clicklens.llm.texts import (
    SPACE,
    extract_letter_runs,
    prepare_workers,
    rebatch,
    apply_text_udf,
    to_utf8_bytes,
)
from clicklens.storage import cached

NGRAM_LENGTHS = (4, 6, 8)
HASH_BITS = 24
BATCH_BYTES = 1 << 20

# Only the n-grams whose frequency differs most significantly between the classes are selected as features.
NUM_FEATURES = 4_096
REG_PARAM = 1e-3
# Smoothing term added to each text's character count, so that one n-gram cannot dominate a very short text's score.
LENGTH_PRIOR = 1_000

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier: the selected n-gram hashes, their log-count ratios, and the model weights."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic. Null or letter-free texts use only the intercept."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def init_task():
            model = broadcast_model.value
            featurize = broadcast_model.value.featurizer()

            def score_batch(texts: pa.Array) -> list[np.ndarray]:
                features, values = featurize(texts)
                log_odds = (
                    Ragged(
                        values * model.weights[features.values], features.offsets
                    ).sums()
                    + model.intercept
                )
                return [(1 + np.tanh(log_odds / 2)) / 2]

            return score_batch

        return apply_text_udf(text, "score double", init_task, BATCH_BYTES)["score"]

    def featurizer(self):
        """Return a function that maps texts to feature indices and values (log-count ratio * sqrt(n-gram density))."""
        hash_to_feature = np.full(1 << HASH_BITS, -1, np.int16)
        hash_to_feature[self.grams] = np.arange(len(self.grams))

        def featurize(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
            characters = _normalize_texts(texts)
            features, counts = _count_ngrams_per_text(characters, hash_to_feature.take)
            scale = np.repeat(
                LENGTH_PRIOR / (characters.lengths + LENGTH_PRIOR), features.lengths
            )
            return features, self.ratios[features.values] * np.sqrt(counts * scale)

        return featurize


def fit_toxicity_model(
    docs_df: DataFrame, labels_df: DataFrame, sample_rows: int = 10_000
) -> ToxicityModel:
    """Fit a model on ``docs_df`` (``doc_id``, ``text``) and ``labels_df`` (``doc_id``, ``label``: 1 if toxic, else 0).

    Training uses the whole texts for a random sample of at most ``sample_rows`` labels, which is broadcast to avoid
    shuffling the corpus. Other label values and null ids are ignored. If a class is missing or no n-gram is
    discriminative, the model predicts a constant: the smoothed fraction of toxic rows, or 1/3 if there are no rows.
    """
    spark = docs_df.sparkSession
    prepare_workers(spark)
    labels_df = labels_df.select("doc_id", F.col("label").try_cast("int")).where(
        "label IN (0, 1) AND doc_id IS NOT NULL"
    )
    sample_df = (
        labels_df.distinct().orderBy(F.xxhash64("doc_id"), "label").limit(sample_rows)
    )
    labelled_df = (
        docs_df.select("doc_id", to_utf8_bytes("text").alias("text"))
        .join(F.broadcast(sample_df), "doc_id")
        .distinct()
    )
    with cached(
        labelled_df.repartition(spark.sparkContext.defaultParallelism, "doc_id").drop(
            "doc_id"
        )
    ) as train_df:
        class_counts = np.array(
            train_df.agg(
                F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
            ).first()
        )
        ngrams, ratios = _select_top_ngrams(train_df, class_counts)
        model = ToxicityModel(
            ngrams,
            ratios,
            np.zeros(len(ngrams)),
            float(np.log((class_counts[1] + 1) / (class_counts[0] + 2))),
        )
        if not len(ngrams):
            return model
        # Standardizing the features would undo the log-count ratio scaling.
        lr_model = LogisticRegression(
            regParam=REG_PARAM, standardization=False, tol=1e-4
        ).fit(_build_feature_vectors(train_df, model))
    return replace(
        model, weights=lr_model.coefficients.toArray(), intercept=lr_model.intercept
    )


def _normalize_texts(texts: pa.Array) -> Ragged:
    """Return each text's lowercased words, separated and surrounded by single spaces."""
    letters = extract_letter_runs(texts)
    return Ragged(
        np.insert(letters.values, letters.offsets[:-1], SPACE),
        lengths_to_offsets(letters.lengths + 1),
    )


def _count_ngrams_per_text(characters: Ragged, hash_to_id) -> tuple[Ragged, np.ndarray]:
    """Return each text's sorted distinct n-gram ids and counts. ``hash_to_id`` maps hashes to ids, or to -1 to skip."""
    hashes = characters.values * _HASH_MULTIPLIER
    packed_keys = []
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ characters.values[length - 1 :]
        ) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            ngram_ids = hash_to_id(hashes >> 32 - HASH_BITS)
            starts = np.flatnonzero(ngram_ids >= 0)
            rows = positions_to_rows(characters.offsets, starts)
            packed_keys.append(
                (rows << HASH_BITS | ngram_ids[starts])[
                    starts + length <= characters.offsets[rows + 1]
                ]
            )
    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    ngrams_per_text = np.bincount(unique_keys >> HASH_BITS, minlength=len(characters))
    return (
        Ragged(
            (unique_keys % (1 << HASH_BITS)).astype(np.int32),
            lengths_to_offsets(ngrams_per_text),
        ),
        counts,
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text", BATCH_BYTES):
        ngrams, _ = _count_ngrams_per_text(_normalize_texts(batch["text"]), np.asarray)
        unique_ngrams, inverse, doc_counts = np.unique(
            ngrams.values, return_inverse=True, return_counts=True
        )
        toxic_counts = np.bincount(
            inverse, np.repeat(batch["label"].to_numpy(), ngrams.lengths)
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "gram": unique_ngrams,
                "clean": doc_counts - toxic_counts,
                "toxic": toxic_counts,
            }
        )


def _select_top_ngrams(
    train_df: DataFrame, class_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top n-grams by chi-square, and their toxic-to-clean log ratios of relative document frequency."""
    if not class_counts.all():
        return np.empty(0, np.int64), np.empty(0)
    doc_freq_df = (
        train_df.mapInArrow(
            _count_document_frequencies, "gram int, clean bigint, toxic bigint"
        )
        .groupBy("gram")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    num_clean, num_toxic = class_counts.tolist()
    doc_freq = F.col("clean") + F.col("toxic")
    rate_diff = F.col("toxic") / num_toxic - F.col("clean") / num_clean
    chi_square = rate_diff**2 / (doc_freq * (num_clean + num_toxic + 1 - doc_freq))
    top_rows = (
        doc_freq_df.where(chi_square > 0)
        .orderBy(chi_square.desc(), "gram")
        .limit(NUM_FEATURES)
        .collect()
    )
    ngrams, *counts = np.array(top_rows, np.int64).reshape(-1, 3).T
    # Smooth with one pseudocount, split in proportion to class size, so that a rare n-gram's log ratio is near 0.
    clean_rate, toxic_rate = (
        np.array(counts) / class_counts[:, None] + 1 / class_counts.sum()
    )
    return ngrams, np.log(toxic_rate / clean_rate)


def _build_feature_vectors(train_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return labels and sparse feature vectors for MLlib."""

    def to_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        featurize = model.featurizer()
        for batch in rebatch(batches, "text", BATCH_BYTES):
            features, values = featurize(batch["text"])
            sparse_type = np.zeros(len(batch), np.int8)
            size = np.full(len(batch), len(model.grams), np.int32)
            vector_fields = [
                sparse_type,
                size,
                features.to_lists(),
                to_list_array(values, features.offsets),
            ]
            vectors = pa.record_batch(
                vector_fields, schema=pa.schema(to_arrow_type(VectorUDT()))
            ).to_struct_array()
            yield pa.record_batch({"label": batch["label"], "features": vectors})

    return train_df.mapInArrow(
        to_vectors, StructType().add("label", "integer").add("features", VectorUDT())
    )
