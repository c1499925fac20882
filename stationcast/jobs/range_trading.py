"""Persist range-market strategy backtests and the audit trail of live fills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.times import utc_day
from stationcast.operators.books import performance_report
from stationcast.sources.exports import write_parquet
from stationcast.sources.keyed_table import KeyedTable
from stationcast.sources.reports import collect_records, write_report


def store_backtest(markets: DataFrame, output_dir: str) -> DataFrame:
    """Write a backtest's ``markets`` to Parquet and their performance, as a single book, to ``report.json``."""
    stored_df = write_parquet(markets, f"{output_dir}/markets")
    performance = performance_report(stored_df.withColumn("book_id", F.lit(0))).drop(
        "book_id"
    )
    write_report(
        markets.sparkSession,
        f"{output_dir}/report.json",
        next(iter(collect_records(performance)), {}),
    )
    return stored_df.drop("cost_cents")


def store_audit_trail(fills: DataFrame, table_path: str) -> DataFrame:
    """Insert new fills into the table at ``table_path`` and return the full table. Existing rows are never updated."""
    dated_df = fills.withColumn("fill_day", utc_day("filled_at"))
    schema = ", ".join(f"{name} {dtype}" for name, dtype in dated_df.dtypes)
    table = KeyedTable(
        fills.sparkSession, table_path, schema, ["fill_id"], day="fill_day"
    )
    table.upsert(dated_df.join(table.read().select("fill_id"), "fill_id", "left_anti"))
    return table.read().drop("fill_day")
