"""Test language identification, toxicity and language-model scoring using held-out accuracy and brute-force references."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clicklens.llm import bloom_counts, jobs, kneser_ney, lm_scoring
from clicklens.llm.arrays import Ragged
from clicklens.llm.language_id import fit_language_identifier
from clicklens.llm.toxicity import fit_toxicity_model
from clicklens.llm.training import sample_per_label
from clicklens.sources.tables import Tables
from clicklens.storage import Scratch, create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import INSULTS, assign_fold, generate_text
from tests.support import assert_same_rows, sort_rows, collect_sorted_rows

DOCS_SCHEMA = "doc_id bigint, text string, lang string"


def assert_one_row_per_document(rows: list, corpus) -> None:
    expected = sort_rows(
        (doc_id, assign_fold(doc_id, 5) == 0) for doc_id, _ in corpus.texts
    )
    assert sort_rows((row.doc_id, row.held_out) for row in rows) == expected
    assert all(0 <= row.score <= 1 for row in rows)


def test_language_id_is_accurate_on_held_out_documents(spark, corpus):
    rows = jobs.identify_languages(spark, corpus.folder).collect()
    assert_one_row_per_document(rows, corpus)
    predictions = {row.doc_id: row for row in rows}
    is_correct = []
    for doc_id, text, lang in (
        row
        for row in corpus.rows("documents", "doc_id", "text", "lang")
        if row[0] is not None
    ):
        if not any(map(str.isalpha, text or "")):
            assert (
                predictions[doc_id].lang_pred,
                predictions[doc_id].score,
                predictions[doc_id].rejected,
            ) == ("und", 0, True)
        elif predictions[doc_id].held_out and lang and len(text.split()) > 8:
            is_correct.append(
                predictions[doc_id].lang_pred == lang
                and not predictions[doc_id].rejected
            )
        else:
            assert predictions[doc_id].lang_pred != "und"
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_language_id_rejects_only_unknown_languages(spark):
    rng = random.Random(2)
    docs = [
        (doc_id, generate_text(rng, 80, lang), lang)
        for doc_id, lang in enumerate(["ka", "zo"] * 40)
    ]
    identifier = fit_language_identifier(
        create_small_dataframe(spark, docs, DOCS_SCHEMA)
    )
    texts = [
        generate_text(rng, 3).upper(),
        generate_text(rng, 900, "zo"),
        "Съешь же ещё этих булок",
        "A quick brown fox jumps by",
    ]
    predictions_df = create_small_dataframe(
        spark, enumerate(texts), "key int, text string"
    ).select("key", identifier.identify("text"))
    assert [
        prediction.rejected for _, prediction in collect_sorted_rows(predictions_df)
    ] == [False, False, True, True]


def test_language_id_handles_ties_and_unlabeled_training_data(spark):
    docs_df = create_small_dataframe(
        spark,
        [(1, "same text", "b"), (2, "same text", "a"), (3, "123", None)],
        DOCS_SCHEMA,
    )
    for train_df, expected in (
        (docs_df, ("a", 0.5, False)),
        (docs_df.where("lang IS NULL"), ("und", 0, False)),
    ):
        predictions_df = docs_df.select(
            fit_language_identifier(train_df).identify("text").alias("found")
        ).select("found.*")
        assert collect_sorted_rows(
            predictions_df.select("lang", "score", "rejected")
        ) == [expected] * 2 + [("und", 0, True)]


def test_kneser_ney_matches_reference_formula():
    train_text = "abra cadabra barb "
    test_text = "bard cab "
    counts = {3: Counter(brute_force.word_ngrams("  " + train_text, 3))}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram: tuple) -> float:
        if not ngram:
            return kneser_ney.UNIFORM_PROBABILITY
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(counts[len(ngram)].values())
        successor_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        backoff_prob = compute_probability(ngram[1:])
        smoothed_count = (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * backoff_prob
        )
        return (
            smoothed_count / sum(successor_counts) if successor_counts else backoff_prob
        )

    ngrams = kneser_ney.extract_char_ngrams(pa.array([train_text.encode()]), 3)
    model = kneser_ney.estimate_kneser_ney(
        ngrams.distinct, np.bincount(ngrams.of_text.values)
    )
    ((cross_entropy,),) = kneser_ney.compute_cross_entropies(
        [model], kneser_ney.extract_char_ngrams(pa.array([b" Bard, 7 CAB"]), 3)
    )
    assert cross_entropy == pytest.approx(
        np.mean(
            [
                -math.log2(compute_probability(ngram))
                for ngram in brute_force.word_ngrams("  " + test_text, 3)
            ]
        )
    )


def test_sample_is_bounded_and_includes_every_label(spark):
    rows = [(doc_id, f"{doc_id:036}", "common") for doc_id in range(2_000)] + [
        (1, "x" * 50_000, "long"),
        (2, "y", None),
    ]
    sample_df = sample_per_label(
        create_small_dataframe(spark, rows, "doc_id bigint, text string, label string"),
        10_000,
    )
    assert collect_sorted_rows(sample_df.groupBy("label").count()) == [
        ("common", 50),
        ("long", 1),
    ]


def test_toxicity_model_is_accurate_on_held_out_documents(spark, corpus):
    rows = jobs.score_toxicity(spark, corpus.folder).collect()
    assert_one_row_per_document(rows, corpus)
    labels = {
        doc_id: toxic
        for doc_id, toxic in corpus.rows("labels", "doc_id", "toxic")
        if toxic is not None
    }
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)
    blank_ids = {doc_id for doc_id, text in corpus.texts if not text.strip()}
    assert not any(row.predicted for row in rows if row.doc_id in blank_ids)


def test_toxicity_model_flags_only_insults_and_single_class_scores_are_constant(
    spark, odd
):
    docs_df = Tables(spark, odd.folder).whole("documents")
    labels_df = (
        Tables(spark, odd.folder).whole("labels").selectExpr("doc_id", "toxic AS label")
    )
    clean_text = generate_text(random.Random(9), 100)
    toxic_text = f"{INSULTS[0].upper()}! {clean_text} {INSULTS[1]}"
    test_df = create_small_dataframe(
        spark, [(0, clean_text), (1, toxic_text)], "toxic int, text string"
    )
    scores = dict(
        test_df.select(
            "toxic", fit_toxicity_model(docs_df, labels_df).score("text")
        ).collect()
    )
    assert scores[0] < 0.1 and scores[1] > 0.9
    scores = dict(
        test_df.select(
            "toxic",
            fit_toxicity_model(docs_df, labels_df.where("label = 0")).score("text"),
        ).collect()
    )
    assert scores[0] == scores[1] < 0.02


def test_unigram_scores_match_brute_force(spark, corpus):
    actual = collect_sorted_rows(jobs.score_with_language_model(spark, corpus.folder))
    expected = sort_rows(brute_force.unigram_scores(corpus.texts))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
    assert all(-math.inf < row[6] <= 0 for row in actual)


@pytest.mark.parametrize("order", [2, 3])
def test_scores_are_independent_of_broadcast_threshold(spark, odd, order):
    docs_df = Tables(spark, odd.folder).whole("documents")
    with Scratch() as scratch:
        model = lm_scoring.fit_ngram_model(
            docs_df.where("doc_id % 2 = 0"), scratch, order
        )
        assert_same_rows(
            model.score(docs_df, max_broadcast_bytes=0, common_words_bytes=500),
            model.score(docs_df),
        )


def test_scores_approximate_exact_count_scores_and_reward_word_order(spark):
    rng = random.Random(4)
    phrases = [generate_text(rng, 5) for _ in range(60)]
    texts = [" ".join(rng.choices(phrases, k=40)) for _ in range(51)]
    held_out_text = texts.pop()
    shuffled_text = " ".join(rng.sample(held_out_text.split(), 200))
    bigram_counts = Counter(
        bigram
        for text in texts
        for bigram in brute_force.word_ngrams([None, *text.split(), None], 2)
    )
    unigram_counts = Counter(token for _, token in bigram_counts.elements())

    def compute_exact_score(text: str) -> float:
        log_prob = 0
        for context, token in brute_force.word_ngrams([None, *text.split(), None], 2):
            weight = (
                lm_scoring.CONTEXT_WEIGHT
                * unigram_counts[context]
                / (unigram_counts[context] + lm_scoring.HALF_CONFIDENCE_COUNT)
            )
            unigram_prob = (unigram_counts[token] + 1) / (
                unigram_counts.total() + len(unigram_counts) + 1
            )
            log_prob += math.log10(
                weight * bigram_counts[context, token] / unigram_counts[context]
                + (1 - weight) * unigram_prob
            )
        return log_prob

    test_df = create_small_dataframe(
        spark, enumerate([held_out_text, shuffled_text]), "doc_id int, text string"
    )
    with Scratch() as scratch:
        model = lm_scoring.fit_ngram_model(
            create_small_dataframe(spark, zip(texts), "text string"), scratch
        )
        (*_, base_score, held_out_score), (*_, shuffled_score) = collect_sorted_rows(
            model.score(test_df)
        )
        untrained_scores_df = lm_scoring.fit_ngram_model(
            test_df.limit(0), scratch
        ).score(test_df)
    assert [held_out_score, shuffled_score] == pytest.approx(
        [compute_exact_score(held_out_text), compute_exact_score(shuffled_text)],
        rel=0.03,
    )
    assert held_out_score > base_score > shuffled_score
    assert (
        collect_sorted_rows(
            untrained_scores_df.select("n_known", "base_score", "score")
        )
        == [(0, 0, 0)] * 2
    )


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(1)
    keys = rng.integers(2**64, size=40_000, dtype=np.uint64)
    counts = rng.zipf(1.8, 20_000)
    bloom_filter = bloom_counts.build_bloom_filter(keys[:20_000], counts)
    levels = bloom_counts.probe(
        Ragged(bloom_filter, np.array([0, len(bloom_filter)])), keys
    )
    errors = levels - np.pad(bloom_counts.quantize_counts(counts), (0, 20_000))
    assert errors.min() == 0 and np.mean(errors > 0) < 0.02
    assert np.allclose(
        bloom_counts.COUNT_BY_LEVEL[bloom_counts.quantize_counts(counts)],
        counts,
        rtol=0.2,
    )
