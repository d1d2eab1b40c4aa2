import math
import random
from bisect import bisect_left
from collections import Counter
from datetime import date

import pytest

from tests.support.spark import create_df, settings
from tillhouse.churn import queries
from tillhouse.churn.dataset import MODEL_INPUTS
from tillhouse.churn.drift import compute_feature_drift


def reference_psi(base, current):
    sorted_base = sorted(base)
    bin_edges = sorted(
        {sorted_base[math.ceil(k * len(base) / 10) - 1] for k in range(1, 10)}
    )

    def get_bin_fractions(values):
        counts = Counter(bisect_left(bin_edges, value) for value in values)
        return [max(counts[i] / len(values), 0.0001) for i in range(len(bin_edges) + 1)]

    return sum(
        (c - b) * math.log(c / b)
        for b, c in zip(get_bin_fractions(base), get_bin_fractions(current))
    )


def collect_drift(spark, base, current):
    schema = ", ".join(f"{name} double" for name in base)
    dfs = (
        create_df(spark, schema, *zip(*dataset.values())) for dataset in (base, current)
    )
    return {
        row.feature: row for row in compute_feature_drift(*dfs, list(base)).collect()
    }


@pytest.mark.parametrize("size", [1, 7, 500])
def test_psi_matches_reference_implementation(spark, size):
    rng = random.Random(size)

    def generate_features(num_rows, shift):
        return {
            "smooth": [round(rng.gauss(shift, 1), 6) for _ in range(num_rows)],
            "mostly_zero": [
                float(max(rng.randint(-6, 3) + shift, 0)) for _ in range(num_rows)
            ],
            "above_all": [float(shift)] * num_rows,
            "below_all": [round(rng.random() - 5 * shift, 6) for _ in range(num_rows)],
        }

    base = generate_features(size, 0)
    current = generate_features(size + 30, 1)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_drift(spark, base, current)
    assert actual.keys() == base.keys()
    for name, row in actual.items():
        means = sum(base[name]) / size, sum(current[name]) / (size + 30)
        psi = reference_psi(base[name], current[name])
        assert row[1:] == pytest.approx((size, size + 30, *means, psi))


def test_drift_ignores_noise_beyond_six_decimals(spark):
    actual = collect_drift(
        spark, {"x": [0.3, -0.0000005]}, {"x": [0.1 + 0.2, -0.000001]}
    )
    assert actual["x"].psi == 0 and actual["x"].base_mean == actual["x"].current_mean


def test_empty_dataset_yields_null_mean_and_psi(spark):
    assert collect_drift(spark, {"x": []}, {"x": [2.0]})["x"][1:] == (
        0,
        1,
        None,
        2.0,
        None,
    )
    assert collect_drift(spark, {"x": [2.0]}, {"x": []})["x"][1:] == (
        1,
        0,
        2.0,
        None,
        None,
    )


def test_psi_is_zero_for_identical_dates(spark, small_sample):
    day = date(2018, 6, 1)
    rows = queries.churn_input_drift(spark, small_sample, day, day).collect()
    assert {row.feature: row.psi for row in rows} == dict.fromkeys(MODEL_INPUTS, 0)
