import numpy as np
import pandas as pd
import pytest

from clicklens.operators import metrics
from clicklens.storage import get_shared_dir
from tests import brute_force
from tests.support import from_pandas, to_pandas


def test_score_metrics_are_exact_across_distributions_and_leave_no_intermediate_files(
    spark,
):
    rng = np.random.default_rng(0)
    click_probs = rng.random(3_000).round(3)
    labels = (rng.random(3_000) < click_probs).astype(int)
    scores = pd.DataFrame(
        {"spread": click_probs, "crowded": 0.3 + click_probs * 1e-9, "constant": 0.3}
    )
    df = from_pandas(spark, scores.assign(label=labels)).unpivot(
        "label", list(scores), "model", "score"
    )
    entries_before = get_shared_dir(spark).entry_names()

    quality = to_pandas(
        metrics.score_metrics(df, "label", "score", ["model"])
    ).set_index("model")

    assert get_shared_dir(spark).entry_names() == entries_before
    for model, score in scores.items():
        expected_errors = [
            brute_force.log_loss(labels, score),
            np.sqrt(((score - labels) ** 2).mean()),
        ]
        assert quality.at[model, "auc"] == pytest.approx(
            brute_force.auc(labels, score), rel=1e-12
        )
        assert quality.loc[model, ["log_loss", "rmse"]].tolist() == pytest.approx(
            expected_errors
        )
        assert quality.loc[model, ["row_count", "clicks"]].tolist() == [
            3_000,
            labels.sum(),
        ]
