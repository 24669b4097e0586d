import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from clicklens.models import logistic
from clicklens.models.logistic import (
    LogisticModel,
    fit_logistic,
    fit_logistic_per_group,
)
from clicklens.models.newton import Evaluation, NewtonSearch
from clicklens.operators.encoding import Features
from clicklens.plans import model_reports, validation
from clicklens.plans.features import baseline_rows
from clicklens.plans.features_sql import BASELINE_ROWS_SQL, TRAINING_FEATURES_SQL
from clicklens.sources.tables import Tables
from clicklens.storage import create_small_dataframe
from tests import brute_force
from tests.support import from_pandas, collect_sorted_rows, to_pandas

BASELINE_FEATURES = ["hist_ctr", "position"]


def simulate_clicks(count=3_000, seed=1):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        {
            "x": rng.normal(size=count),
            "price": rng.integers(0, 5_000, count).astype(float),
        }
    )
    pdf["level"] = rng.choice([2, 7, 10], count)
    log_odds = -1 + pdf["x"] - pdf["price"] / 2_000 + (pdf["level"] == 7)
    return pdf.assign(
        label=(rng.random(count) < 1 / (1 + np.exp(-log_odds))).astype(int)
    )


def test_summary_matches_mllib(spark, labelled_site):
    df = baseline_rows(Tables(spark, labelled_site.folder))
    assembled_df = VectorAssembler(
        inputCols=BASELINE_FEATURES, outputCol="features"
    ).transform(df)
    model = GeneralizedLinearRegression(
        family="binomial", labelCol="is_click", tol=1e-10
    ).fit(assembled_df)

    summary = to_pandas(model_reports.logistic_summary(spark, labelled_site.folder))

    actual = summary.set_index("term").loc[[*BASELINE_FEATURES, "(Intercept)"]]
    np.testing.assert_allclose(
        actual["estimate"], [*model.coefficients, model.intercept], rtol=1e-8
    )
    np.testing.assert_allclose(
        actual["std_error"], model.summary.coefficientStandardErrors, rtol=1e-6
    )
    np.testing.assert_allclose(actual["p_value"], model.summary.pValues, atol=1e-9)
    np.testing.assert_allclose(
        actual["importance"], [*np.abs(model.summary.tValues[:2]), np.nan], rtol=1e-6
    )
    deviances = (model.summary.nullDeviance, model.summary.deviance, model.summary.aic)
    np.testing.assert_allclose(
        actual[["null_deviance", "residual_deviance", "aic"]].iloc[0],
        deviances,
        rtol=1e-9,
    )


def test_factors_use_numerically_smallest_level_as_reference(spark):
    pdf = simulate_clicks()
    fit = fit_logistic(
        from_pandas(spark, pdf), "label", Features(("x", "price"), ("level",))
    )
    estimates, std_errors = brute_force.logistic(
        brute_force.build_design_matrix(pdf, ["x", "price"], ["level"]), pdf["label"]
    )
    assert list(fit.model.estimates()) == [
        "(Intercept)",
        "x",
        "price",
        "level=7",
        "level=10",
    ]
    assert fit.is_unique
    np.testing.assert_allclose(
        list(fit.model.estimates().values()), estimates, rtol=1e-8
    )
    np.testing.assert_allclose(fit.std_errors, std_errors, rtol=1e-6)


def with_outlier_prices(pdf, condition):
    return pdf.assign(price=pdf.price.mask(condition, 1e12))


EDGE_CASES = {
    "absurd prices without clicks": lambda pdf: with_outlier_prices(
        pdf, (pdf.index < 9) & (pdf.label == 0)
    ),
    "absurd prices with clicks only": lambda pdf: with_outlier_prices(
        pdf, (pdf.index < 40) & (pdf.label == 1)
    ),
    "absurd prices with both labels": lambda pdf: with_outlier_prices(
        pdf, pdf.index < 40
    ),
    "a level without clicks": lambda pdf: pdf.assign(
        label=pdf.label.mask(pdf.level == 10, 0)
    ),
    "a baseline level of clicks only": lambda pdf: pdf.assign(
        label=pdf.label.mask(pdf.level == 2, 1)
    ),
    "a constant feature": lambda pdf: pdf.assign(price=5.0),
    "collinear features": lambda pdf: pdf.assign(price=pdf.x * 3 + 1),
    "a feature that separates the labels": lambda pdf: pdf.assign(
        label=(pdf.x > 0.5).astype(int)
    ),
    "no clicks": lambda pdf: pdf.assign(label=0),
}


@pytest.mark.parametrize("case", EDGE_CASES)
def test_edge_cases_reach_minimum_deviance(spark, case):
    pdf = EDGE_CASES[case](simulate_clicks(1_000))
    matrix = brute_force.build_design_matrix(pdf, ["x", "price"], ["level"])
    min_deviance = brute_force.deviance(
        matrix, pdf["label"], brute_force.logistic(matrix, pdf["label"])[0]
    )

    fit = fit_logistic(
        from_pandas(spark, pdf), "label", Features(("x", "price"), ("level",))
    )

    assert fit.deviance == pytest.approx(min_deviance, abs=1e-5)
    estimates = list(fit.model.estimates().values())
    assert brute_force.deviance(matrix, pdf["label"], estimates) == pytest.approx(
        min_deviance, abs=1e-5
    )
    assert fit.is_unique == case.startswith("absurd")


def test_newton_search_converges_despite_rounding_noise_in_loss():
    pdf = simulate_clicks()
    matrix = brute_force.build_design_matrix(pdf, ["x"]).to_numpy()
    labels = pdf["label"].to_numpy()
    search = NewtonSearch(np.zeros(2), is_indicator=np.array([True, False]))
    for iteration in range(20):
        probabilities = brute_force.probability(matrix, search.trial)
        noisy_loss = (
            brute_force.deviance(matrix, labels, search.trial)
            / 2
            * (1 + 1e-7 * iteration)
        )
        information = matrix.T @ (
            matrix * (probabilities * (1 - probabilities))[:, None]
        )
        search.advance(
            Evaluation(noisy_loss, matrix.T @ (labels - probabilities), information)
        )
        if search.is_done:
            break
    assert search.is_unique
    np.testing.assert_allclose(
        search.coefficients, brute_force.logistic(matrix, labels)[0]
    )


def test_groups_are_fitted_independently(spark):
    base_pdf = simulate_clicks(500, seed=2)
    shifted_pdf = simulate_clicks(300).assign(x=lambda pdf: pdf.x + 1e7)
    groups = {
        2**63 - 1: base_pdf,
        None: shifted_pdf,
        3: base_pdf.assign(label=(base_pdf.x > 0).astype(int)),
    }
    rows = [
        (name, *row)
        for name, pdf in groups.items()
        for row in zip(pdf["x"], pdf["label"], strict=True)
    ]
    df = create_small_dataframe(spark, rows, "name bigint, x double, label int")

    fits = fit_logistic_per_group(df, "label", Features(("x",)), F.col("name"))

    assert {name: fit.is_unique for name, fit in fits.items()} == {
        2**63 - 1: True,
        None: True,
        3: False,
    }
    for name, pdf in ((2**63 - 1, base_pdf), (None, simulate_clicks(300))):
        (_, slope), _ = brute_force.logistic(
            brute_force.build_design_matrix(pdf, ["x"]), pdf["label"]
        )
        assert fits[name].model.slopes["x"] == pytest.approx(slope)


def test_saved_model_scores_unseen_levels_and_incomplete_rows(spark, tmp_path):
    model = LogisticModel(
        0.1 + 0.2, {"x": 1 / 3}, {"level": [2, 7]}, {"level": [0.0, -0.3]}
    )
    model.save(spark, str(tmp_path / "model"))
    loaded = LogisticModel.load(spark, str(tmp_path / "model"))
    df = create_small_dataframe(
        spark,
        [(0.0, 7), (-0.9, 500001), (None, 2), (float("inf"), 2)],
        "x double, level int",
    )
    assert loaded == model
    assert [row.score for row in loaded.score(df).collect()] == pytest.approx(
        [0.5, 0.5, 0, 0]
    )


def test_fit_supports_high_cardinality_factor(spark):
    df = spark.range(50_000).selectExpr(
        "id % 5000 AS level", "int(id div 5000 <= id % 5000 % 7) AS label"
    )
    fit = fit_logistic(df, "label", Features((), ("level",)))
    clicks = np.arange(5_000) % 7 + 1
    log_odds = np.log(clicks / (10 - clicks))
    variances = 1 / clicks + 1 / (10 - clicks)
    assert fit.is_unique
    np.testing.assert_allclose(
        fit.model.intercept + np.array(fit.model.effects["level"]), log_odds, atol=1e-8
    )
    np.testing.assert_allclose(
        fit.std_errors[1:], np.sqrt(variances[0] + variances[1:]), rtol=1e-6
    )


def test_highest_cardinality_factor_need_not_be_last(spark):
    pdf = simulate_clicks().assign(wide=lambda pdf: pdf.index % 11)
    fit = fit_logistic(
        from_pandas(spark, pdf), "label", Features(("x",), ("wide", "level"))
    )
    estimates, std_errors = brute_force.logistic(
        brute_force.build_design_matrix(pdf, ["x"], ["wide", "level"]), pdf["label"]
    )
    np.testing.assert_allclose(
        list(fit.model.estimates().values()), estimates, rtol=1e-7
    )
    np.testing.assert_allclose(fit.std_errors, std_errors, rtol=1e-6)


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_logistic(from_pandas(spark, simulate_clicks(50)), "label", Features(("x",)))


def test_factor_summary(spark, labelled_site):
    pdf = labelled_site.frame(TRAINING_FEATURES_SQL)
    matrix = brute_force.build_design_matrix(
        pdf, ["hist_ctr", "price"], ["position", "search_category_id"]
    )
    min_deviance = brute_force.deviance(
        matrix, pdf["is_click"], brute_force.logistic(matrix, pdf["is_click"])[0]
    )

    summary = to_pandas(
        model_reports.factor_logistic_summary(spark, labelled_site.folder)
    )

    assert (
        dict(zip(summary["term"], summary["nonzero_rows"], strict=True))
        == (matrix != 0).sum().to_dict()
    )
    np.testing.assert_allclose(summary["residual_deviance"], min_deviance, rtol=1e-9)
    assert brute_force.deviance(
        matrix[summary["term"]], pdf["is_click"], summary["estimate"]
    ) == pytest.approx(min_deviance)
    z_values = summary["estimate"] / summary["std_error"]
    np.testing.assert_array_equal(
        summary["importance"], [np.nan, *z_values[1:].abs().round()]
    )


def test_view_count_can_replace_price(spark, awkward):
    summary = model_reports.factor_logistic_summary(
        spark, awkward.folder, ["position", "hist_ctr", "view_count"]
    )
    assert [row.term for row in summary.collect()][:4] == [
        "(Intercept)",
        "hist_ctr",
        "view_count",
        "position=1",
    ]


def test_fit_logistic_per_category(spark, site):
    sql = f"SELECT * FROM ({BASELINE_ROWS_SQL}) JOIN searches USING (search_id) JOIN categories USING (category_id)"
    fits = collect_sorted_rows(
        model_reports.fit_logistic_per_category(spark, site.folder)
    )
    assert sum(row_count for _, row_count, *_ in fits) == len(site.query(sql))
    for parent, row_count, clicks, *coefficients in fits:
        pdf = site.frame(
            f"{sql} WHERE parent_category_id IS NOT DISTINCT FROM {'NULL' if parent is None else parent}"
        )
        assert (row_count, clicks) == (len(pdf), pdf["is_click"].sum())
        expected, _ = brute_force.logistic(
            brute_force.build_design_matrix(pdf, BASELINE_FEATURES), pdf["is_click"]
        )
        assert coefficients == (
            pytest.approx(expected.tolist()) if clicks >= 20 else [None] * 3
        )


def test_backtest_trains_on_earlier_weeks_only(spark, site):
    pdf = site.frame(
        f"""SELECT *, date_trunc('week', search_ts)::DATE AS week
            FROM ({BASELINE_ROWS_SQL}) JOIN searches USING (search_id) WHERE search_ts IS NOT NULL"""
    )
    weekly_results = collect_sorted_rows(
        validation.backtest_logistic_by_week(spark, site.folder)
    )
    assert [week for week, *_ in weekly_results] == sorted(set(pdf["week"]))[1:]
    for week, *metrics in weekly_results:
        train, test = pdf[pdf["week"] < week], pdf[pdf["week"] == week]
        coefficients, _ = brute_force.logistic(
            brute_force.build_design_matrix(train, BASELINE_FEATURES), train["is_click"]
        )
        predictions = (
            brute_force.probability(
                brute_force.build_design_matrix(test, BASELINE_FEATURES), coefficients
            ),
            train["is_click"].mean(),
        )
        losses = [
            brute_force.log_loss(test["is_click"], scores) for scores in predictions
        ]
        assert metrics == pytest.approx(
            [len(train), len(test), test["is_click"].sum(), *losses]
        )
