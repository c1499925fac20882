"""Command-line interface for jobs and registered queries: ``python -m stationcast --help``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import asdict, fields
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from stationcast.jobs import (
    cycle,
    history_import,
    ingest,
    next_day,
    next_reading,
    release,
)
from stationcast.models.boosting import BoostingSettings
from stationcast.models.next_day import NEXT_DAY_SETTINGS
from stationcast.models.next_reading import (
    FITS_AT_ONCE,
    NEXT_READING_SETTINGS,
    SEARCH_GRID,
    WALK_FORWARD_SETTINGS,
)
from stationcast.operators.daily import TRAINING_YEARS
from stationcast.operators.splits import DEFAULT_FOLDS, DEFAULT_SEED
from stationcast.plans.registry import all_queries
from stationcast.session import build_session
from stationcast.sources import lineage
from stationcast.sources.history import History
from stationcast.variables import DEFAULT_TARGET, DEFAULT_ZONE


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command and show the first result rows, or write the full result if ``--save`` is set."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("stationcast").setLevel(logging.INFO)
    result_df = _run(SparkSession.getActiveSession() or build_session(), args)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    match args.command:
        case "query":
            return all_queries()[args.name](spark, args.data_dir)
        case "ingest":
            return ingest.ingest_archive(
                spark,
                args.responses,
                args.output,
                args.stations,
                args.strict,
                args.by_year,
            )
        case "scan-csv":
            return ingest.ingest_csv_folder(spark, args.folder, args.output)
        case "import":
            return history_import.import_files(
                spark, args.csv, [args.parquet], args.output, args.stations, args.zone
            )
        case "fingerprint":
            return lineage.fingerprint_folder(spark, args.folder)
        case "cycle":
            settings = cycle.CycleSettings(weather=_build_boosting_settings(args))
            decision_day = date.fromisoformat(args.day)
            return cycle.run_cycle(
                spark,
                args.data_dir,
                args.output,
                decision_day,
                args.models_id,
                settings,
            )
    since = args.since and datetime.combine(date.fromisoformat(args.since), time(), UTC)
    history = History(
        spark, args.history, args.stations, args.time_column, since, args.zone
    )
    return _run_history_command(history, args)


def _run_history_command(history: History, args: argparse.Namespace) -> DataFrame:
    match args.command:
        case "train":
            split_fractions = (args.test_share, args.val_share)
            run = next_reading.train_evaluate(
                history,
                args.output,
                args.target,
                *split_fractions,
                _build_boosting_settings(args),
            )
            return run.predictions
        case "tune":
            param_grid = {param: getattr(args, param) for param in SEARCH_GRID}
            return next_reading.grid_search(
                history,
                args.output,
                args.target,
                args.seed,
                args.folds,
                param_grid,
                args.fits,
            )
        case "validate":
            return next_reading.rolling_origin_cv(
                history,
                args.target,
                args.blocks,
                _build_boosting_settings(args),
                args.fits,
            )
        case "predict":
            return next_reading.predict_latest(
                history, args.model, args.features, args.target
            )
        case "train-daily":
            run = next_day.train_extremes(
                history, args.output, args.years, _build_boosting_settings(args)
            )
            return run.predictions
        case "predict-daily":
            return next_day.predict_next_day(history, args.models)
        case "release":
            return release.release_models(history, args.store).drop("val_curve")
    raise ValueError(f"Unknown command {args.command}")


def _build_boosting_settings(args: argparse.Namespace) -> BoostingSettings:
    return BoostingSettings(
        **{field.name: getattr(args, field.name) for field in fields(BoostingSettings)}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stationcast")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, *positionals: str, **defaults: object
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        if "history" in positionals:
            defaults |= {
                "stations": None,
                "time_column": None,
                "since": None,
                "zone": DEFAULT_ZONE,
            }
        for arg_name in positionals:
            subparser.add_argument(
                arg_name,
                **(
                    {"choices": all_queries(), "metavar": arg_name}
                    if arg_name == "name"
                    else {}
                ),
            )
        for option, default in defaults.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                default=default,
                **_infer_argument_kwargs(default),
            )
        subparser.add_argument("--save", help="a new folder for the result, as Parquet")
        return subparser

    target_opts = {"target": DEFAULT_TARGET}
    add_command(
        "query", "run a ready-made query on a folder of tables", "name", "data_dir"
    )
    add_command(
        "ingest",
        "turn archive responses into hourly rows",
        "responses",
        "output",
        stations=None,
        strict=False,
        by_year=False,
    )
    add_command("scan-csv", "read a folder of CSV exports", "folder", "output")
    location_opts = {"stations": None, "zone": DEFAULT_ZONE}
    add_command(
        "import",
        "combine CSV exports and a Parquet history",
        "csv",
        "parquet",
        "output",
        **location_opts,
    )
    add_command("fingerprint", "list the digests of a folder's files", "folder")
    train_opts = {"test_share": 0.2, "val_share": 0.2, **asdict(NEXT_READING_SETTINGS)}
    add_command(
        "train",
        "train the next-reading model",
        "history",
        "output",
        **target_opts,
        **train_opts,
    )
    tune_opts = {
        "seed": DEFAULT_SEED,
        "folds": DEFAULT_FOLDS,
        "fits": FITS_AT_ONCE,
        **SEARCH_GRID,
    }
    add_command(
        "tune",
        "rank settings by cross-validation",
        "history",
        "output",
        **target_opts,
        **tune_opts,
    )
    validate_opts = {
        "blocks": DEFAULT_FOLDS,
        "fits": FITS_AT_ONCE,
        **asdict(WALK_FORWARD_SETTINGS),
    }
    add_command(
        "validate",
        "score the next-reading model walking forward",
        "history",
        **target_opts,
        **validate_opts,
    )
    add_command(
        "predict",
        "forecast the next readings",
        "history",
        "model",
        features=None,
        target=None,
    )
    daily_opts = asdict(NEXT_DAY_SETTINGS)
    add_command(
        "train-daily",
        "train the next-day models",
        "history",
        "output",
        years=TRAINING_YEARS,
        **daily_opts,
    )
    add_command(
        "predict-daily",
        "forecast every station's next high and low",
        "history",
        "models",
    )
    add_command(
        "release", "train and publish the three production models", "history", "store"
    )
    add_command(
        "cycle",
        "run one production cycle",
        "data_dir",
        "output",
        "day",
        models_id=None,
        **daily_opts,
    )
    return parser


def _infer_argument_kwargs(default: object) -> dict:
    """Infer the ``add_argument`` keyword arguments from an option's default value."""
    if isinstance(default, bool):
        return {"action": "store_true"}
    if isinstance(default, tuple):
        return {"type": type(default[0]), "nargs": "+", "help": "default: %(default)s"}
    return (
        {}
        if default is None
        else {"type": type(default), "help": "default: %(default)s"}
    )


if __name__ == "__main__":
    main()
