"""DuckDB SQL for train/validation splits, cross-validation folds and persistence baselines."""

from stationcast.plans.catalog_sql import READINGS, repeat_template, with_derived_tables
from stationcast.plans.features_sql import DAILY_FEATURES
from stationcast.variables import MEASURES

_ERROR_METRICS = "avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse"

TRAINING_ROWS = f"""
    SELECT *, {repeat_template("lead({}) OVER by_time AS {}_next", MEASURES)} FROM ({READINGS})
    WINDOW by_time AS (PARTITION BY station_id ORDER BY ts)
    QUALIFY row_number() OVER by_time >= 30 AND temperature_2m_next IS NOT NULL"""

CHRONOLOGICAL_BLOCKS = f"""
    SELECT local_day, count(*) AS n_rows, ntile(5) OVER (ORDER BY local_day) AS block
    FROM ({TRAINING_ROWS}) GROUP BY local_day"""

GROUPED_KFOLD = f"""
    SELECT local_day, count(*) AS n_rows,
           (row_number() OVER (ORDER BY count(*) DESC, local_day) - 1) % 5 + 1 AS fold
    FROM ({TRAINING_ROWS}) GROUP BY local_day"""

EXPANDING_FOLDS = with_derived_tables(
    """SELECT fold, local_day, block, if(block = fold + 1, 'val', 'train') AS role, n_rows
       FROM folds JOIN blocks ON block <= fold + 1""",
    blocks=CHRONOLOGICAL_BLOCKS,
    folds="SELECT DISTINCT block - 1 AS fold FROM blocks WHERE block > 1",
)

DAILY_HOLDOUT = f"""
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY local_day) AS position,
           count(*) OVER (PARTITION BY station_id) AS n_days,
           if(position <= floor(0.8 * n_days), 'train', 'val') AS split
    FROM ({DAILY_FEATURES})"""

CHRONOLOGICAL_HOLDOUT = (
    f"SELECT station_id, local_day, position, n_days, split FROM ({DAILY_HOLDOUT})"
)

PERSISTENCE_ROW = with_derived_tables(
    f"SELECT station_id, measure, count(*) AS n_rows, {_ERROR_METRICS} FROM errors GROUP BY ALL",
    scored=TRAINING_ROWS,
    errors=repeat_template(
        "SELECT station_id, '{}' AS measure, {} - {}_next AS error FROM scored",
        MEASURES,
        " UNION ALL ",
    ),
)

PERSISTENCE_DAILY = with_derived_tables(
    f"SELECT station_id, target, baseline_lag, count(*) AS n_days, {_ERROR_METRICS} FROM errors GROUP BY ALL",
    held_out=f"SELECT * FROM ({DAILY_HOLDOUT}) WHERE split = 'val'",
    errors=repeat_template(
        """SELECT station_id, '{}' AS target, 0 AS baseline_lag, {}_f - {}_f_d1 AS error FROM held_out
           UNION ALL SELECT station_id, '{}', 1, {}_lag1 - {}_f_d1 FROM held_out""",
        ("tmax", "tmin"),
        " UNION ALL ",
    ),
)

PERSISTENCE_ROLLING_CV = with_derived_tables(
    """SELECT *, (SELECT avg(mae) FROM folds) AS mean_mae, (SELECT avg(abs(error)) FROM errors) AS pooled_mae
       FROM folds""",
    scored=TRAINING_ROWS,
    layout=EXPANDING_FOLDS,
    errors="""
        SELECT fold, temperature_2m - temperature_2m_next AS error
        FROM scored JOIN layout USING (local_day) WHERE role = 'val'""",
    folds=f"SELECT fold, count(*) AS val_rows, {_ERROR_METRICS} FROM errors GROUP BY fold",
)
