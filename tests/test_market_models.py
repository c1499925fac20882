import json
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stationcast.jobs import hub_trading
from stationcast.models import probabilistic, returns
from stationcast.operators.hubs import PositionRule
from stationcast.plans import forecasts_sql, markets, markets_sql
from stationcast.plans.catalog import Catalog, MarketCatalog
from stationcast.sources.workspace import materialize
from tests.support import assert_same_rows, mae, rmse, run_sql, to_pandas

KEY = ["hub_id", "trade_day"]


@pytest.fixture(scope="module")
def features(spark, sample_dir):
    return materialize(Catalog(spark, sample_dir).market_features())


@pytest.fixture(scope="module")
def labelled(sample_dir):
    rows = run_sql(sample_dir, markets_sql.MARKET_FEATURES).to_pandas().sort_values(KEY)
    rows["known_on"] = rows.groupby("hub_id")["trade_day"].shift(-1)
    return rows.dropna(subset="label")


def test_walk_forward_evaluation_trains_on_past_returns_and_reports_metrics(
    features, labelled, tmp_path
):
    predictions = to_pandas(
        hub_trading.evaluate_return_model(features, str(tmp_path))
    ).sort_values(KEY)
    report = json.loads((tmp_path / "report.json").read_text())
    assert [(entry["block"], entry["holdout"]) for entry in report] == [
        (2, False),
        (3, False),
        (4, False),
        (5, True),
    ]
    for entry, days in zip(
        report, np.array_split(sorted(set(labelled["trade_day"])), 5)[1:]
    ):
        actual = predictions[predictions["block"] == entry["block"]]
        expected = labelled[labelled["trade_day"].isin(days)]
        assert actual[KEY].values.tolist() == expected[KEY].values.tolist()
        assert set(actual["train_rows"]) == {(labelled["known_on"] < days[0]).sum()}
        assert entry["mae"] == pytest.approx(
            mae(actual["prediction"] - expected["label"].values)
        )
        assert entry["directional_accuracy"] == pytest.approx(
            (actual["prediction"] * actual["label"] > 0).mean()
        )


@pytest.mark.parametrize(
    "query", [markets.market_return_model, markets.strategy_backtest]
)
def test_return_queries_fit_with_given_settings(spark, tiny_dir, monkeypatch, query):
    custom_settings = returns.RETURN_SETTINGS.with_trees(6)
    original_fit = returns.fit_return_model
    captured_settings = []

    def fit_spy(train_df, settings):
        captured_settings.append(settings)
        return original_fit(train_df, settings)

    monkeypatch.setattr(returns, "fit_return_model", fit_spy)
    assert not query(spark, tiny_dir, settings=custom_settings).isEmpty()
    assert captured_settings and all(
        settings == custom_settings for settings in captured_settings
    )


def test_future_returns_do_not_leak_into_predictions(features):
    perturbed_df = features.withColumn(
        "label", F.expr("label + if(label_day >= '2025-07-01', 1, 0)")
    )

    def predict_through_q3(df):
        return (
            returns.predict_by_quarter(df)
            .where("trade_day < '2025-10-01'")
            .drop("label")
            .toArrow()
        )

    assert_same_rows(
        predict_through_q3(perturbed_df), predict_through_q3(features), tolerance=0
    )


def test_predicts_zero_for_block_without_training_data(features):
    two_days_df = (
        features.where("hub_id = 1 AND label IS NOT NULL").orderBy("trade_day").limit(2)
    )
    (row,) = returns.predict_by_block(two_days_df).collect()
    assert (row.block, row.train_rows, row.prediction) == (2, 0, 0.0)


@pytest.mark.parametrize(
    "query",
    [markets.market_return_model, markets.strategy_backtest, markets.range_classifier],
)
def test_empty_tables_produce_no_predictions(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_backtest_derives_positions_returns_and_report_from_predictions(
    spark, features, labelled, tmp_path
):
    rule = PositionRule(threshold=0.001, cap=0.4, cost=0.002)
    actual = to_pandas(
        hub_trading.backtest_strategy(features, str(tmp_path), rule)
    ).sort_values(KEY)
    quarter_starts = [
        date(day.year, (day.month - 1) // 3 * 3 + 1, 1) for day in labelled["trade_day"]
    ]
    train_counts = [(labelled["known_on"] < start).sum() for start in quarter_starts]
    expected = labelled.assign(train_rows=train_counts).query("train_rows > 0")
    assert (
        actual[[*KEY, "train_rows"]].values.tolist()
        == expected[[*KEY, "train_rows"]].values.tolist()
    )
    assert {0, 0.4} < set(actual["position"].abs())

    report = to_pandas(spark.read.parquet(str(tmp_path / "report"))).set_index("hub_id")
    for hub_id, rows in actual.groupby("hub_id"):
        is_active = (rows["interval_width"] > 0) & (rows["prediction"].abs() >= 0.001)
        position = (
            (500 * rows["prediction"] / rows["interval_width"])
            .clip(-0.4, 0.4)
            .where(is_active, 0)
        )
        turnover = (position - position.shift(fill_value=0)).abs()
        net_return = position * rows["label"] - 0.002 * turnover
        equity = (1 + net_return).cumprod()
        np.testing.assert_allclose(
            rows.iloc[:, -4:],
            pd.concat([position, turnover, net_return, equity], axis=1),
            atol=1e-12,
        )
        summary = report.loc[hub_id]
        assert summary["turnover"] == pytest.approx(turnover.sum())
        assert summary["max_drawdown"] == pytest.approx(
            (1 - equity / equity.cummax().clip(lower=1)).max()
        )
        if is_active.any():
            assert summary["sharpe"] == pytest.approx(
                252**0.5 * net_return.mean() / net_return.std()
            )
            assert summary["hit_rate"] == pytest.approx(
                (position * rows["label"] > 0)[is_active].mean()
            )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_range_classifier_beats_base_rate_on_holdout(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    settled_sql = f"""
        FROM ({markets_sql.MARKET_SETTLEMENT})
        SEMI JOIN (FROM ({forecasts_sql.LATEST_RUN_ASOF}) WHERE tmax_f IS NOT NULL)
             USING (station_id, target_day)
        WHERE outcome != 'open'"""
    settled_markets = run_sql(data_dir, settled_sql).to_pandas()
    days = sorted(set(settled_markets["target_day"]))
    holdout_start = days[len(days) * 4 // 5]
    train = settled_markets[
        settled_markets["target_day"] <= holdout_start - timedelta(days=2)
    ]

    predictions = to_pandas(markets.range_classifier(spark, data_dir))
    assert sorted(predictions["market_id"]) == sorted(
        settled_markets[settled_markets["target_day"] >= holdout_start]["market_id"]
    )
    assert (
        set(predictions["train_rows"]) == {len(train)}
        and predictions["probability"].between(0, 1).all()
    )
    labels = predictions["outcome"] == "yes"
    assert rmse(predictions["probability"] - labels) < rmse(
        (train["outcome"] == "yes").mean() - labels
    )


@pytest.mark.parametrize(
    ("kept", "chance"),
    [("outcome = 'no'", 0), ("outcome = 'yes'", 1), ("target_day = '2024-11-05'", 0.5)],
)
def test_range_classifier_handles_single_class_or_no_training_data(
    spark, awkward_dir, kept, chance
):
    catalog = MarketCatalog(spark, awkward_dir)
    predictions_df = probabilistic.range_classifier(
        catalog.settled().where(kept), catalog.runs()
    )
    assert {row.probability for row in predictions_df.collect()} == {chance}
