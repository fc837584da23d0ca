"""Exact quantiles against sorting. The numbers are made up for the tests."""

import numpy as np
import pytest

from lendspark.functions import quantiles


@pytest.mark.parametrize("accuracy", [10_000, 20])
def test_quantiles_equal_a_sort(spark, monkeypatch, accuracy):
    monkeypatch.setattr(quantiles, "ACCURACY", accuracy)
    draw = np.random.default_rng(1)
    n = 5000
    columns = {"even": draw.random(n), "tied": draw.integers(0, 3, n) * 1.0, "long_tail": np.exp(draw.normal(0, 6, n)), "same": np.full(n, 7.5),
               "below": -1e9 + draw.random(n), "holes": np.where(draw.random(n) < 0.7, np.nan, draw.normal(size=n)), "none": np.full(n, np.nan)}
    rows = [tuple(None if np.isnan(v) else float(v) for v in row) for row in zip(*columns.values())]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(5)
    shares = [0.0, 0.25, 0.5, 0.9, 1.0]
    found = quantiles.exact_quantiles(df, list(columns), shares)
    for name, values in columns.items():
        kept = values[~np.isnan(values)]
        assert found[name] == (pytest.approx(np.quantile(kept, shares).tolist(), rel=1e-12) if len(kept) else None), name
    assert quantiles.exact_quantiles(spark.createDataFrame([(3.5,)], "one double"), ["one"], [0.5]) == {"one": [3.5]}
