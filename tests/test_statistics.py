"""Tests that compare quantiles and density estimates with NumPy reference results."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carestrata.operators.column_stats import (
    RankBracket,
    exact_quantiles,
    values_at_ranks,
)
from carestrata.operators.distributions import density_curves
from carestrata.operators.frames import local_frame
from carestrata.plans import profiling
from tests.support import assert_same_rows, column, read_rows, collect_rows


def test_values_at_ranks_are_exact_with_edge_case_values_and_few_bins(spark):
    rng = np.random.default_rng(1)
    adjacent_floats = 1 + np.arange(40) * np.finfo(float).eps
    extremes = [-math.inf, -1.7e308, -5e-324, 0.0, 5e-324, 1.7e308, math.inf]
    values = np.sort(
        [*rng.normal(size=300), *[0.25] * 200, *adjacent_floats, *extremes]
    )
    df = local_frame(
        spark,
        ((0, float(value)) for value in rng.permutation(values)),
        "key int, value double",
    )
    ranks = [*range(0, len(values), 13), len(values) - 2, len(values) - 1]
    actual = values_at_ranks(
        df, [RankBracket(0, values[0], values[-1], 0, ranks)], cells=16
    )
    assert [actual[0, rank] for rank in ranks] == values[ranks].tolist()


CELL_VALUES = st.one_of(
    st.none(), st.just(math.nan), st.integers(-3, 3).map(float), st.floats(-1e6, 1e6)
)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.tuples(CELL_VALUES, CELL_VALUES, CELL_VALUES), min_size=1, max_size=30),
    st.floats(-5, 5),
)
def test_quantiles_match_numpy_before_and_after_imputation(spark, rows, fill_value):
    levels = (0, 0.25, 0.7, 1)
    quantiles_by_column = exact_quantiles(
        local_frame(spark, rows, "a double, b double, c double"), "abc", levels
    )
    for quantiles, values in zip(
        quantiles_by_column.values(), np.array(rows, dtype=float).T
    ):
        if np.isnan(values).all():
            assert quantiles.at(0.25) is None
            continue
        assert [quantiles.at(level) for level in levels] == pytest.approx(
            np.nanquantile(values, levels), abs=1e-7
        )
        expected_imputed = np.quantile(np.nan_to_num(values, nan=fill_value), levels)
        assert [quantiles.at(level, fill_value) for level in levels] == pytest.approx(
            expected_imputed, abs=1e-7
        )


def test_approx_quartiles_are_within_rank_error_bound(spark, data_root):
    patients = read_rows(data_root / "sf0.1/patients.parquet")
    rows = collect_rows(
        profiling.approx_column_quantiles(spark, str(data_root / "sf0.1"))
    )
    assert len(rows) == 12
    for row in rows:
        values = column(patients, row["column_name"]).astype(float)
        values = np.sort(values[~np.isnan(values)])
        assert row["n"] == len(values)
        for name, level in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            last = len(values) - 1
            assert (
                values[math.floor((level - 0.001) * last)]
                <= row[name]
                <= values[math.ceil((level + 0.001) * last)]
            )
        assert row["upper_fence"] == pytest.approx(
            row["q75"] + 1.5 * (row["q75"] - row["q25"])
        )


def test_density_curves_match_exact_gaussian_kde(spark):
    rng = np.random.default_rng(2)
    groups = [
        rng.lognormal(size=3000),
        np.array([1.0, 2.0]),
        np.append(rng.normal(size=20_000), 1e6),
        np.ones(5),
    ]
    rows = [
        (label, float(value)) for label, values in enumerate(groups) for value in values
    ] + [(0, None), (4, math.nan)]
    curves = collect_rows(
        density_curves(local_frame(spark, rows, "y int, x double"), "y", ["x"]).orderBy(
            "point"
        )
    )
    assert {row["label"] for row in curves} == {0, 1, 2}
    for label, values in enumerate(groups[:3]):
        curve = [row for row in curves if row["label"] == label]
        grid = np.linspace(
            values.min() - np.ptp(values) / 2, values.max() + np.ptp(values) / 2, 1000
        )
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        expected_density = (
            np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1)
            / bandwidth
            / math.sqrt(2 * math.pi)
        )
        np.testing.assert_allclose(column(curve, "x"), grid, atol=1e-9)
        np.testing.assert_allclose(
            column(curve, "density"),
            expected_density,
            atol=0.001 * expected_density.max(),
        )


def test_profile_cohort_writes_all_tables(spark, awkward_dir, tmp_path):
    profiling.profile_cohort(spark, awkward_dir, tmp_path)
    row_counts = {
        table.name: len(read_rows(table))
        for table in (tmp_path / "profile").iterdir()
        if table.is_dir()
    }
    assert row_counts == {
        "preview": 3,
        "column_summary": 23,
        "missing_value_profile": 13,
        "class_balance": 2,
        "class_mean_differences": 13,
        "flag_prevalence": 8,
        "activity_risk_crosstab": 4,
        "correlation_matrix": 91,
        "target_correlations": 13,
        "class_histograms": 420,
        "class_density_curves": 12_000,
    }
    assert '"n_rows": 240' in (tmp_path / "profile/schema.json").read_text()
    for name, key in (
        ("missing_value_profile", "position"),
        ("class_balance", "label"),
        ("target_correlations", "r"),
    ):
        assert_same_rows(
            read_rows(tmp_path / "profile" / name),
            getattr(profiling, name)(spark, awkward_dir),
            key,
        )
