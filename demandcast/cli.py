"""Build the demand tables, run the forecasters and query the results from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from demandcast.forecasting import catalog
from demandcast.forecasting.forecaster import STEPS
from demandcast.forecasting.specs import ModelSpec, SpecError, load_specs
from demandcast.insights.generation import OfflineClient, TextService
from demandcast.jobs import JOBS, get_job_summary
from demandcast.plans import loading, models, publishing, tables
from demandcast.plans.build import TABLES
from demandcast.runtime import build_session
from demandcast.sources.inputs import Sources
from demandcast.sources.schemas import SchemaError
from demandcast.sources.versions import NotStoredError
from demandcast.sources.warehouse import Warehouse
from demandcast.streaming.runner import TriggerConfig

logger = logging.getLogger("demandcast")

# User and data errors, which are logged without a traceback.
_EXPECTED_ERRORS = (tables.DataTestError, NotStoredError, SchemaError, SpecError)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code, creating a session if ``spark`` is not given."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    if options.command == "jobs":
        print(
            "\n".join(f"{name:32}{get_job_summary(job)}" for name, job in JOBS.items())
        )
        return 0
    spark = spark or build_session(options.master, dict(options.conf))
    try:
        result_df = options.run(spark, options)
    except _EXPECTED_ERRORS as error:
        logger.error("%s", error)
        return 1
    if getattr(options, "database", None):
        warehouse = Warehouse(spark, options.target)
        publishing.publish_to_catalog(
            warehouse, options.database, _get_sources(spark, options)
        )
    if result_df is not None:
        result_df.show(options.rows, truncate=40)
    return 0


def _run_check(spark: SparkSession, options: argparse.Namespace) -> None:
    tables.request_key_check(spark, options.source, strict=True)


def _run_build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    service = _build_text_service(options)
    strict = options.stop_on_null_keys
    if not options.select:
        return tables.warehouse_build(
            spark, options.source, options.target, service, strict
        )
    if strict:
        _run_check(spark, options)
    sources = Sources(spark, options.source)
    warehouse = Warehouse(spark, options.target)
    return tables.rebuild_tables(sources, warehouse, options.select, service)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    loading.incremental_daily_metrics(spark, options.source, options.target)


def _resolve_specs(options: argparse.Namespace) -> list[ModelSpec]:
    return [
        replace(spec, variables={**spec.variables, **dict(options.var)})
        for spec in (load_specs(options.specs) if options.specs else catalog.ALL_SPECS)
    ]


def _run_models(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return models.run_model_specs(
        spark,
        options.source,
        options.target,
        name=options.name,
        lifecycle=options.lifecycle,
        steps=options.steps,
        specs=_resolve_specs(options),
        predict_min_year=options.predict_min_year,
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = JOBS[options.name]
    available_kwargs = {
        "target": options.target,
        "predict_min_year": options.predict_min_year,
        "text_service": _build_text_service(options),
        "pacing": TriggerConfig(
            options.files_per_batch, options.interval, options.keep_versions
        ),
    }
    if options.model:
        available_kwargs |= {
            "name": options.model[0],
            "names": options.model,
            "specs": _resolve_specs(options),
        }
    accepted_params = available_kwargs.keys() & inspect.signature(job).parameters.keys()
    result_df = job(
        spark,
        options.source,
        **{name: available_kwargs[name] for name in accepted_params},
    )
    if not options.store_as:
        return result_df
    output_table = Warehouse(spark, options.target).table(options.store_as)
    output_table.replace(result_df)
    return output_table.read()


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    publishing.publish_to_session(
        Warehouse(spark, options.target), _get_sources(spark, options)
    )
    return spark.sql(options.query)


def _print_unused_paths(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.target)
    for name in warehouse.table_names():
        for path in warehouse.table(name).unused_paths(options.keep_versions):
            print(path)


def _get_sources(spark: SparkSession, options: argparse.Namespace) -> Sources | None:
    return Sources(spark, options.source) if getattr(options, "source", None) else None


def _build_text_service(options: argparse.Namespace) -> TextService:
    return TextService(options.text_client, options.text_endpoint, options.text_calls)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="demandcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("jobs", help="list the jobs that 'job' can run")

    def add_command(
        name, handler, help_text, *option_groups
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for add_options in (*option_groups, _add_session_options):
            add_options(subparser)
        return subparser

    add_command(
        "check", _run_check, "fail if any request lacks a key", _add_source_option
    )

    io_options = (_add_source_option, _add_target_options)
    build_parser = add_command(
        "build",
        _run_build,
        "replace all tables, or some",
        *io_options,
        _add_text_options,
    )
    build_parser.add_argument(
        "--select", nargs="+", choices=TABLES, metavar="TABLE", help="%(choices)s"
    )
    build_parser.add_argument(
        "--stop-on-null-keys", action="store_true", help="run 'check' first"
    )

    add_command(
        "load",
        _load,
        "add the log's new files to the agency daily metrics",
        *io_options,
    )

    for step in STEPS:
        step_parser = add_command(
            step,
            _run_models,
            f"run one model's {step} step",
            *io_options,
            _add_model_options,
        )
        step_parser.add_argument("name", help="the model's name")
        step_parser.set_defaults(lifecycle=None, steps=[step])
    run_parser = add_command(
        "run-models",
        _run_models,
        "run all matching models",
        *io_options,
        _add_model_options,
    )
    run_parser.add_argument("--name", help="only the model of this name")
    run_parser.add_argument(
        "--lifecycle", help="only the models of this lifecycle, such as prod"
    )
    run_parser.add_argument("--steps", nargs="+", choices=STEPS, default=STEPS)

    job_parser = add_command(
        "job",
        _run_job,
        "run a report, study or stream by name",
        *io_options,
        _add_text_options,
    )
    job_parser.add_argument("name", choices=JOBS, metavar="NAME", help="see 'jobs'")
    job_parser.add_argument(
        "--model", nargs="+", metavar="NAME", help="the model(s) for a study"
    )
    _add_model_options(job_parser)
    job_parser.add_argument(
        "--store-as", metavar="TABLE", help="replace this table with the result"
    )
    job_parser.add_argument(
        "--files-per-batch", type=int, help="limit a stream's micro-batches"
    )
    job_parser.add_argument(
        "--interval", help="keep a stream running, and look this often for files"
    )
    job_parser.add_argument(
        "--keep-versions",
        type=int,
        default=TriggerConfig.keep_versions,
        help="that a stream leaves",
    )

    sql_parser = add_command(
        "sql", _run_sql, "query the stored tables", _add_target_options
    )
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--source", help="also offer the staged views of this source"
    )
    unused_parser = add_command(
        "unused",
        _print_unused_paths,
        "list the files of replaced versions",
        _add_target_options,
    )
    unused_parser.add_argument(
        "--keep-versions", type=int, default=1, help="the newest to leave out"
    )
    return parser


def _add_source_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="a folder of tables, or catalog:DATABASE"
    )


def _add_target_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--target", required=True, help="the warehouse folder")
    parser.add_argument(
        "--database", help="publish lasting views here, kept current from now on"
    )


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--specs", metavar="FILE", help="TOML model specs; default: the built-in"
    )
    parser.add_argument("--predict-min-year", type=int, help="score from this year on")
    _add_key_value_option(parser, "--var", "a value for :NAME in the specs' queries")


def _add_text_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("text generation")
    group.add_argument(
        "--text-client",
        type=pkgutil.resolve_name,
        default=OfflineClient,
        metavar="MODULE:CLASS",
    )
    group.add_argument(
        "--text-endpoint", default=TextService.endpoint, help="given to the client"
    )
    group.add_argument(
        "--text-calls",
        type=int,
        default=TextService.max_concurrent_calls,
        help="calls in flight",
    )


def _add_session_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    _add_key_value_option(parser, "--conf", "a Spark setting")


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )
