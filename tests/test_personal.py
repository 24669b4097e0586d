import tracemalloc

import numpy as np
import pytest

from clicklens.models import personal, sharded
from clicklens.operators.encoding import Features
from tests.support import to_pandas


def test_fit_converges_without_collecting_level_effects_to_driver(spark, monkeypatch):
    monkeypatch.setattr(sharded, "PASSES_PER_CHECKPOINT", 4)
    df = spark.range(450_000).selectExpr(
        "int(pmod(hash(id), 100) < 5 + id % 7 + id % 11) AS label",
        "id % 11 / 4 AS rate",
        "if(id % 3 = 0, NULL, id - 1000) AS person",
        "nullif(id % 7, 6) AS slot",
    )
    # Warm up before tracing: a session's first fit imports modules and ships the package, regardless of cardinality.
    warmup_df = spark.range(2, numPartitions=1).selectExpr(
        "int(id) AS label", "0 AS rate", "0 AS slot"
    )
    personal.fit_personalized_model(
        warmup_df, "label", Features(("rate",), ("slot",)), penalty=5
    )
    tracemalloc.start()
    try:
        model = personal.fit_personalized_model(
            df, "label", Features(("rate",), ("person", "slot")), penalty=5
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    pdf = to_pandas(df).fillna(0.5)
    effects = to_pandas(model.effects.select("feature", "level.value", "effect"))
    assert len(effects) == 300_001 + 7 and peak_bytes < 8 * len(effects)
    effects_by_factor = {
        name: group.set_index("value")["effect"]
        for name, group in effects.fillna(0.5).groupby("feature")
    }
    log_odds = model.intercept + model.slopes["rate"] * pdf["rate"]
    log_odds += sum(
        pdf[name].map(level_effects)
        for name, level_effects in effects_by_factor.items()
    )
    residuals = pdf["label"] - 1 / (1 + np.exp(-log_odds))
    assert [residuals.sum(), residuals @ pdf["rate"]] == pytest.approx(
        [0, 10 * model.slopes["rate"]], abs=0.05
    )
    for name, level_effects in effects_by_factor.items():
        np.testing.assert_allclose(
            residuals.groupby(pdf[name]).sum(),
            10 * level_effects.sort_index(),
            atol=0.05,
        )
