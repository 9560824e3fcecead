"""Hourly demand forecasts for bike-share stations: train a model, forecast with it, or run any job by name."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from pedalcast import plans
from pedalcast.models.boosting import DEFAULT_SETTINGS, BoostingSettings
from pedalcast.models.registry import load_model
from pedalcast.plans.ingest import ingest_lines
from pedalcast.plans.training import train_from_lines
from pedalcast.sources import ride_csv
from pedalcast.sources.store import TableStore

# Maps type annotations to argparse types for the job parameters that are exposed as CLI options.
OPTION_TYPES = {str: str, str | None: str, int: int, float: float}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pedalcast").setLevel(logging.INFO)
    options.command(SparkSession.builder.appName("pedalcast").getOrCreate(), options)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``pedalcast.plans`` with the signature ``(spark, data_dir, ...) -> DataFrame``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, func in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if (
                func.__module__ == module_info.name
                and not name.startswith("_")
                and _is_job(func)
            ):
                jobs[name] = func
    return jobs


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    lines = ride_csv.read_lines(spark, options.csv, options.multiline)
    ingest_lines(lines, options.output_dir).groupBy("status").count().show()


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    lines = ride_csv.read_lines(spark, options.csv, options.multiline)
    train_from_lines(
        lines, options.model_dir, _resolve_settings(spark, options, DEFAULT_SETTINGS)
    ).show(vertical=True)
    TableStore(spark, options.model_dir).read("city_rows").orderBy("size_rank").show()


def _predict(spark: SparkSession, options: argparse.Namespace) -> None:
    forecaster = load_model(spark, options.model_dir)
    if options.format == "csv":
        requests = ride_csv.parse_requests(ride_csv.read_lines(spark, options.requests))
    else:
        requests = spark.read.parquet(options.requests)
    forecaster.predict(requests).write.parquet(options.result)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    parameters = inspect.signature(options.job).parameters
    job_kwargs = {
        name: value for name, value in vars(options).items() if name in parameters
    }
    if "settings" in parameters:
        job_kwargs["settings"] = _resolve_settings(
            spark, options, parameters["settings"].default
        )
    result_df = options.job(spark, **job_kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show()


def _resolve_settings(
    spark: SparkSession, options: argparse.Namespace, default: BoostingSettings
) -> BoostingSettings:
    base = (
        BoostingSettings.load(spark, options.settings_dir)
        if options.settings_dir
        else default
    )
    overrides = {
        field.name: getattr(options, field.name)
        for field in fields(base)
        if field.name in options
    }
    return replace(base, **overrides)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pedalcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    ingest_parser = subparsers.add_parser(
        "ingest", help="Land CSV ride exports as a typed table with a quarantine."
    )
    _add_csv_arguments(ingest_parser)
    ingest_parser.add_argument("--output-dir", required=True)
    ingest_parser.set_defaults(command=_ingest)

    train_parser = subparsers.add_parser(
        "train", help="Train a model on CSV ride exports and save it."
    )
    _add_csv_arguments(train_parser)
    train_parser.add_argument("--model-dir", required=True)
    _add_settings_arguments(train_parser)
    train_parser.set_defaults(command=_train)

    predict_parser = subparsers.add_parser(
        "predict", help="Forecast the station-hours of a table with a saved model."
    )
    predict_parser.add_argument("--model-dir", required=True)
    predict_parser.add_argument(
        "--requests", required=True, help="a table with hour_ts or target_hour_start"
    )
    predict_parser.add_argument(
        "--format", choices=["parquet", "csv"], default="parquet"
    )
    predict_parser.add_argument(
        "--result", required=True, help="a new folder for the forecasts, as Parquet"
    )
    predict_parser.set_defaults(command=_predict)

    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        job_parser.add_argument(
            "--result",
            help="a new folder for the result, as Parquet; by default it is shown",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            if param.annotation is BoostingSettings:
                _add_settings_arguments(job_parser)
            elif param.annotation in OPTION_TYPES:
                arg_type = OPTION_TYPES[param.annotation]
                required = param.default is param.empty
                job_parser.add_argument(
                    _to_cli_flag(param.name),
                    type=arg_type,
                    default=param.default,
                    required=required,
                )
        job_parser.set_defaults(command=_run_job, job=job)
    return parser


def _add_csv_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--csv", required=True, help="a headed CSV file or a folder of them"
    )
    parser.add_argument(
        "--multiline", action="store_true", help="quoted fields may hold line breaks"
    )


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("boosting settings")
    group.add_argument(
        "--settings-dir",
        help="start from the settings that tune_boosting_settings saved here",
    )
    for field in fields(BoostingSettings):
        group.add_argument(
            _to_cli_flag(field.name),
            type=type(field.default),
            default=argparse.SUPPRESS,
        )


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"
