"""Incrementally merge newly landed archive responses into a history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.times import utc_day
from stationcast.operators.cleaning import clean_readings
from stationcast.sources import archive
from stationcast.sources.keyed_table import DEFAULT_PERIOD, KeyedTable
from stationcast.sources.tables import VARIABLE_COLUMNS
from stationcast.sources.workspace import materialize
from stationcast.variables import READING_KEY

_SCHEMA = f"""
    station_id bigint, ts timestamp, {VARIABLE_COLUMNS}, version_at timestamp, change string,
    response_id bigint, utc_day date"""


class MergedHistory:
    """Cleaned history table under ``base_dir``, with a ledger of processed responses.

    The result does not depend on how responses are batched or ordered. Readings are written before the
    ledger, so after a failure between the two writes, the next run reprocesses the responses idempotently.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD
    ) -> None:
        self.readings = KeyedTable(
            spark, f"{base_dir}/readings", _SCHEMA, READING_KEY, (), "utc_day", period
        )
        self.ledger = KeyedTable(
            spark, f"{base_dir}/ledger", archive.RESPONSE_STATUS_SCHEMA, ["response_id"]
        )

    def start_from(self, observations_df: DataFrame) -> None:
        """Initialize the table with cleaned observations, unless it is already initialized."""
        if self.readings.is_new():
            metadata_columns = {
                "version_at": F.col("loaded_at"),
                "change": F.lit("kept"),
                "response_id": F.lit(None).cast("long"),
                "utc_day": utc_day("ts"),
            }
            self.readings.upsert(
                clean_readings(observations_df).withColumns(metadata_columns)
            )

    def merge(self, responses_df: DataFrame) -> None:
        """Upsert readings from responses not yet in the ledger.

        The row with the latest landing time is kept, with ties broken by the highest response id.
        """
        unprocessed_df = responses_df.join(
            self.ledger.read().select("response_id"), "response_id", "left_anti"
        )
        parsed_df = archive.parse_and_materialize(unprocessed_df)
        incoming_df = materialize(
            archive.extract_archive_readings(parsed_df)
            .withColumnRenamed("landed_at", "version_at")
            .withColumn("utc_day", utc_day("ts"))
        )
        # Initial-load rows have a null response id, which sorts first, so they are replaced on a timestamp tie.
        version = F.struct("version_at", "response_id")
        existing_df = self.readings.read(
            incoming_df.select("station_id", "utc_day").distinct()
        ).select(
            *READING_KEY,
            version.alias("stored_version"),
            F.col("change").alias("stored_change"),
        )
        self.readings.upsert(
            incoming_df.join(existing_df, list(READING_KEY), "left")
            .filter(F.isnull("stored_change") | (version > F.col("stored_version")))
            .withColumn(
                "change",
                F.expr("if(stored_change != 'inserted', 'updated', 'inserted')"),
            )
        )
        self.ledger.upsert(archive.select_response_statuses(parsed_df))

    def read(self) -> DataFrame:
        """Return the full table. ``change`` is each row's change type relative to the initial load."""
        return self.readings.read().drop("response_id", "utc_day")

    def quarantine(self) -> DataFrame:
        """Return the rejected responses, with the rejection reason in ``status``."""
        return self.ledger.read().filter("status != 'ok'")
