import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from stationcast.models.outlook import two_day_outlook
from stationcast.plans import catalog_sql
from stationcast.plans.catalog import Catalog
from stationcast.sources.workspace import materialize
from tests.support import (
    FAST_BOOSTING_SETTINGS,
    assert_same_rows,
    mae,
    run_sql,
    to_pandas,
)

HELD_OUT_HIGHS = catalog_sql.with_derived_tables(
    f"""SELECT cases.station_id, target_day, lead_days, cases.tmax_f AS official, days.tmax_f AS actual
        FROM cases LEFT JOIN ({catalog_sql.DAILY_SUMMARIES}) AS days
        ON days.station_id = cases.station_id AND local_day = target_day
        QUALIFY dense_rank() OVER (ORDER BY target_day) > count(DISTINCT target_day) OVER () * 4 // 5""",
    cases="""
        FROM nwp_forecasts, (VALUES (1), (2)) AS leads(lead_days)
        WHERE provider = 'alderwind' AND available_at <= target_day - lead_days + INTERVAL 18 HOUR
        QUALIFY isfinite(tmax_f + tmin_f + tavg_f) AND row_number() OVER (
            PARTITION BY station_id, target_day, lead_days ORDER BY issued_at DESC, available_at DESC) = 1""",
)


@pytest.fixture(scope="module")
def inputs(spark, sample_dir):
    catalog = Catalog(spark, sample_dir)
    return catalog.table("nwp_forecasts"), materialize(catalog.known_days())


def test_outlook_does_not_use_outcomes_after_decision_time(sample_dir, inputs):
    forecasts_df, known_days_df = inputs
    holdout_start = min(run_sql(sample_dir, HELD_OUT_HIGHS)["target_day"].to_pylist())
    is_after_cutoff = (F.datediff(F.lit(holdout_start), "local_day") <= 2).cast("int")
    perturbed_df = known_days_df.withColumns(
        {
            "tmax_known": F.col("tmax_known") + 50 * is_after_cutoff,
            "tmax_final": F.lit(0.0),
        }
    )

    def predict_first_day(daily_df):
        outlook_df = two_day_outlook(
            forecasts_df, daily_df, settings=FAST_BOOSTING_SETTINGS.with_trees(2)
        )
        return (
            outlook_df.where(
                (F.col("target_day") == holdout_start) & (F.col("lead_days") == 2)
            )
            .drop("actual")
            .toArrow()
        )

    baseline = predict_first_day(known_days_df)
    assert_same_rows(predict_first_day(perturbed_df), baseline)
    assert baseline.num_rows > 0 and set(
        predict_first_day(known_days_df.limit(0))["surprise"].to_pylist()
    ) == {0}
