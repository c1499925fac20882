"""Tests that streams match the batch result regardless of arrival order, even after a failure between writes."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from stationcast.operators.pricing import fair_values
from stationcast.plans import streams_sql
from stationcast.plans.catalog import MarketCatalog
from stationcast.streaming.base import read_file_stream, combine
from stationcast.streaming.quotes import EdgeSignalStream
from tests.awkward_tables import generate_edge_case_rows
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_sql,
    stopping_before,
)


class LandingZone:
    """Per-table input directories for file stream sources."""

    def __init__(self, spark, base_dir, *table_names):
        self.spark = spark
        self.folders = {name: base_dir / "inbox" / name for name in table_names}
        for path in self.folders.values():
            path.mkdir(parents=True)

    def deliver(self, **rows_by_table):
        for name, rows in rows_by_table.items():
            folder = self.folders[name]
            pq.write_table(make_arrow_table(name, rows), folder / ".arriving")
            (folder / ".arriving").rename(
                folder / f"{len(list(folder.iterdir()))}.parquet"
            )

    def arrivals(self):
        return combine(
            *(
                read_file_stream(self.spark, name, str(path))
                for name, path in self.folders.items()
            )
        )


def feed_edge_case_rows(landing_zone, stream, failing_table):
    """Deliver shuffled rows in batches of decreasing size, injecting one mid-batch failure in each of the first two."""
    rows_by_table = {
        name: Random(1).sample(rows, len(rows))
        for name, rows in generate_edge_case_rows().items()
        if name in landing_zone.folders
    }
    for batch_id, (start_pct, end_pct) in enumerate([(0, 70), (70, 99), (99, 100)]):
        landing_zone.deliver(
            **{
                name: rows[len(rows) * start_pct // 100 : len(rows) * end_pct // 100]
                for name, rows in rows_by_table.items()
            }
        )
        if batch_id < 2:
            with stopping_before(f"{failing_table}/commits"), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                stream.catch_up(landing_zone.arrivals())
        stream.catch_up(landing_zone.arrivals())
    return stream.catch_up(landing_zone.arrivals()).toArrow()


def test_signals_are_logged_once_in_event_time_order_per_market(
    spark, awkward_dir, tmp_path
):
    stream = EdgeSignalStream(
        spark,
        str(tmp_path / "state"),
        fair_values(MarketCatalog(spark, awkward_dir).priced()),
    )
    result = feed_edge_case_rows(
        LandingZone(spark, tmp_path, "market_quotes"), stream, "signals"
    )
    assert_same_rows(result, run_sql(awkward_dir, streams_sql.STREAM_EDGE_SIGNALS))
    signal_log = stream.log.read().toArrow().to_pandas().sort_values("issued_at")
    assert signal_log["quote_id"].is_unique and set(
        result["quote_id"].to_pylist()
    ) < set(signal_log["quote_id"])
    assert signal_log.groupby("market_id")["quoted_at"].is_monotonic_increasing.all()
