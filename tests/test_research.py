"""Test the research algorithms on synthetic returns with numerical edge cases or a known signal."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from marketlake.operators.adjust import derive_history
from marketlake.operators.regression import fit_least_squares
from marketlake.research import anomalies, components, correlation, models, patterns
from marketlake.schemas import CORPORATE_ACTIONS, DAILY_BARS
from tests import brute_force
from tests.support import assert_rows_equal, make_bar, day, make_dataframe

START_DATE = day("2010-01-01")


def make_returns_panel(series: dict[str, np.ndarray]) -> pd.DataFrame:
    """Build a panel of returns on consecutive days from START_DATE, treating NaN as a missing day."""
    rows = [
        (symbol, START_DATE + timedelta(n), ret)
        for symbol, rets in series.items()
        for n, ret in enumerate(rets)
    ]
    return pd.DataFrame(rows, columns=["symbol", "date", "ret"]).dropna()


def to_spark_df(spark, returns: pd.DataFrame):
    return make_dataframe(spark, "symbol string, date date, ret double", returns.values)


def test_correlations_are_exact_across_blocks_and_long_histories(spark):
    rng = np.random.default_rng(1)
    days = np.arange(2500)
    market_returns = rng.normal(0, 0.02, len(days))
    series = {
        f"s{n:02d}": market_returns * rng.uniform(-1, 2)
        + rng.normal(0, 0.02, len(days))
        for n in range(12)
    }
    series = {
        symbol: np.where(rng.random(len(days)) < 0.2, np.nan, rets)
        for symbol, rets in series.items()
    }
    series |= {
        "twin": series["s00"],
        "constant": np.full(len(days), 0.1),
        "constant at first": np.where(days < 100, 0.1, market_returns),
        "far off at first": np.where(days < 100, 1000 + market_returns, market_returns),
        "just long enough": market_returns[:40],
        "too short": market_returns[:39],
    }
    returns = make_returns_panel(series)
    returns_df = to_spark_df(spark, returns)

    assert_rows_equal(
        correlation.find_correlated_peers(returns_df, block_symbols=3),
        brute_force.peers(returns),
        relative=0,
    )
    assert_rows_equal(
        correlation.find_correlation_clusters(returns_df, block_symbols=3),
        brute_force.clusters(returns),
    )
    assert_rows_equal(
        correlation.build_correlation_spanning_tree(returns_df, block_symbols=3),
        brute_force.spanning_tree(returns),
        0,
    )


def test_pattern_search_splits_oversized_cells_and_is_exact_when_probing_all_cells(
    spark, monkeypatch
):
    monkeypatch.setattr(patterns, "_PATTERNS_PER_TASK", 20)
    monkeypatch.setattr(patterns, "_ASKERS_PER_TASK", 3)
    rng = np.random.default_rng(2)
    series = {f"s{n}": rng.normal(0, 0.02, 60) for n in range(8)}
    returns = make_returns_panel(
        series
        | {"flat": np.zeros(150), "one pattern": series["s0"][:20], "none": np.ones(19)}
    )

    matches = (
        patterns.find_similar_patterns(to_spark_df(spark, returns))
        .toArrow()
        .to_pandas()
    )

    assert brute_force.assert_pattern_matches(matches, returns) == 1


def test_pattern_search_returns_all_available_matches_per_stock(spark):
    rng = np.random.default_rng(3)
    returns = make_returns_panel({f"s{n}": rng.normal(0, 0.02, 20) for n in range(5)})

    matches = (
        patterns.find_similar_patterns(to_spark_df(spark, returns), probes=1)
        .toArrow()
        .to_pandas()
    )

    assert brute_force.assert_pattern_matches(matches, returns) == 1


def test_pca_converges_on_pure_noise(spark):
    rng = np.random.default_rng(4)
    returns = make_returns_panel(
        {f"s{n:03d}": rng.normal(0, 0.02, 200) for n in range(150)}
        | {"short": np.arange(39.0)}
    )

    pca_result = (
        components.compute_principal_components(to_spark_df(spark, returns))
        .toArrow()
        .to_pandas()
    )

    brute_force.assert_principal_components(pca_result, returns)


@pytest.mark.parametrize(("spread", "shares"), [(0.02, [1, 0, 0]), (0, [0, 0, 0])])
def test_pca_returns_orthonormal_basis_with_zero_variance_components(
    spark, spread, shares
):
    market_returns = np.random.default_rng(8).normal(0, spread, 50)
    returns = make_returns_panel({f"s{n}": market_returns * (n + 1) for n in range(4)})

    pca_result = (
        components.compute_principal_components(to_spark_df(spark, returns))
        .toArrow()
        .to_pandas()
    )

    loadings = pca_result.pivot(
        index="symbol", columns="component", values="loading"
    ).to_numpy()
    assert loadings.shape == (4, 3) and loadings.T @ loadings == pytest.approx(
        np.eye(3)
    )
    assert (loadings.sum(axis=0) >= 0).all()
    assert pca_result.groupby(
        "component"
    ).variance_share.first().tolist() == pytest.approx(shares)


def test_least_squares_recovers_coefficients_and_returns_null_when_rank_deficient(
    spark,
):
    points = [(float(n), float(n * n % 7)) for n in range(10)]
    rows = [("plane", 1e6 + x, y, 1 + 2 * x - 3 * y) for x, y in points]
    rows += [("collinear", x / 3, 5 - x / 7, y) for x, y in points] + [
        ("constant", 0.1, y, x) for x, y in points
    ]
    rows += [("flat", x, y, 0.1) for x, y in points] + [
        ("too few", x, y, x) for x, y in points[:2]
    ]

    fits_df = fit_least_squares(
        make_dataframe(spark, "name string, x double, y double, z double", rows),
        "z",
        ["x", "y"],
        ["name"],
    )

    expected = [("plane", 1 - 2e6, 2, -3, 1), ("flat", 0.1, 0, 0, None)]
    expected += [
        (name, None, None, None, None) for name in ("collinear", "constant", "too few")
    ]
    assert_rows_equal(
        fits_df.selectExpr(
            "name", "intercept", "coefficients[0]", "coefficients[1]", "r2"
        ),
        expected,
    )


def test_direction_model_learns_signal_without_lookahead_bias(spark, tmp_path):
    shocks = np.random.default_rng(5).normal(0, 0.01, (30, 81))
    returns = make_returns_panel(
        {
            f"s{n}": symbol_shocks[1:] + 0.7 * symbol_shocks[:-1]
            for n, symbol_shocks in enumerate(shocks)
        }
    )
    split_date = START_DATE + timedelta(60)
    perturbed_returns = returns.assign(
        ret=returns.ret.where(returns.date < split_date, -returns.ret)
    )

    original_run, perturbed_run = (
        models.predict_direction(
            to_spark_df(spark, panel), split_date, str(tmp_path / name)
        )
        for name, panel in (("real", returns), ("other", perturbed_returns))
    )

    predictions = original_run.predictions.toArrow().to_pandas()
    assert original_run.scores["auc"] == pytest.approx(
        brute_force.area_under_roc(predictions.label, predictions.probability), abs=0.01
    )
    assert original_run.scores["auc"] > 0.65
    assert (
        spark.read.parquet(f"{tmp_path}/real/scores").first().asDict()
        == original_run.scores
    )
    split_date_predictions = (
        run.predictions.where(f"date = '{split_date}'").select("symbol", "probability")
        for run in (original_run, perturbed_run)
    )
    assert_rows_equal(*split_date_predictions, relative=1e-6)


def test_saves_constant_direction_model_when_a_label_class_is_missing(spark, tmp_path):
    returns_df = to_spark_df(
        spark, make_returns_panel({"up": np.full(9, 0.01), "down": np.full(9, -0.01)})
    )

    models.predict_direction(returns_df, START_DATE, str(tmp_path))

    predictions_df = models.score_direction(
        models.build_direction_examples(returns_df), str(tmp_path)
    )
    assert_rows_equal(predictions_df.select("probability"), [(0.5,)] * 8)


def test_volatility_forecast_outperforms_persistence_baseline(spark, tmp_path):
    rng = np.random.default_rng(6)
    amplitudes = make_returns_panel(
        {f"s{n}": (n + 1) * rng.uniform(0.5, 1.5, 100) for n in range(10)}
    )
    history_df = to_spark_df(spark, amplitudes).withColumnRenamed("ret", "amplitude")

    fitted = models.forecast_volatility(
        history_df, START_DATE + timedelta(70), str(tmp_path / "fitted")
    )
    untrained = models.forecast_volatility(
        history_df, START_DATE, str(tmp_path / "untrained")
    )

    assert fitted.scores["forecast_error"] < 0.8 * fitted.scores["repeat_error"]
    assert spark.read.parquet(f"{tmp_path}/fitted/model").first().rows == 10 * 50
    assert (
        spark.read.parquet(f"{tmp_path}/fitted/scores").first().asDict()
        == fitted.scores
    )
    assert untrained.predictions.where("forecast IS NULL").count() == 10 * 80


def test_injected_errors_have_highest_anomaly_scores(spark):
    rng, bars = np.random.default_rng(7), {}
    for symbol, base_price in (("sh600000", 5), ("sh600519", 1500), ("sh510300", 4)):
        for n, close in enumerate(
            base_price * np.exp(rng.normal(0, 0.01, 120).cumsum())
        ):
            volume = int(rng.lognormal(12, 0.3))
            prices = close * np.exp(rng.normal(0, 0.007, 4))
            overrides = {
                "high": max(*prices, close),
                "low": min(*prices, close),
                "amount": prices.mean() * volume,
            }
            bars[symbol, n] = list(
                make_bar(
                    symbol,
                    str(START_DATE + timedelta(n)),
                    close,
                    volume,
                    open=prices[0],
                    **overrides,
                )
            )
    # Inject synthetic errors that do not violate any static validation rule.
    bars["sh600000", 30][2] *= 1.3
    bars["sh600519", 60][5] *= 1.5
    bars["sh510300", 90][5:7] = (value * 100 for value in bars["sh510300", 90][5:7])
    history_df = derive_history(
        make_dataframe(spark, DAILY_BARS, bars.values()),
        make_dataframe(spark, CORPORATE_ACTIONS),
    )

    top_anomalies_df = anomalies.compute_anomaly_scores(history_df).where(
        "position <= 3"
    )

    expected = [
        ("sh600000", 30, "mean_price"),
        ("sh600519", 60, "mean_price"),
        ("sh510300", 90, "volume"),
    ]
    assert_rows_equal(
        top_anomalies_df.selectExpr(
            "symbol", f"datediff(date, '{START_DATE}')", "blame"
        ),
        expected,
    )
