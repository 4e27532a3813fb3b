"""Command-line interface for running pipeline stages on raw CSV exports or a single job on a Parquet directory."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs import (
    charts,
    cohort,
    diagnoses,
    icu,
    ingest,
    items,
    labs,
    matrix,
    models,
    recipes,
    streams,
)
from wardlens.plans.runs import describe_outputs, export_to_matrix, run_pipeline
from wardlens.plans.store import FeatureStore
from wardlens.runtime.session import get_or_create_session
from wardlens.settings import DEFAULTS, Settings
from wardlens.sources.tables import CsvTables, ParquetTables

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        ingest,
        cohort,
        labs,
        diagnoses,
        charts,
        items,
        icu,
        matrix,
        models,
        streams,
        recipes,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_SCALAR_SETTINGS = {
    name: value
    for name, value in vars(DEFAULTS).items()
    if isinstance(value, int | float | str)
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the command. Exceptions propagate to the caller."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return
    settings = Settings(
        input_files={**DEFAULTS.input_files, **dict(options.input)},
        null_tokens=(*DEFAULTS.null_tokens, *options.null),
        lab_panel={int(itemid): name for itemid, name in options.lab}
        or DEFAULTS.lab_panel,
        **{name: getattr(options, name) for name in _SCALAR_SETTINGS},
    )
    handler = _run_stages if options.command == "run" else _run_job
    result = handler(get_or_create_session(), options, settings)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)


def _run_stages(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    lookups = ParquetTables(spark, options.lookups or options.raw_dir)
    if options.stage in ("all", "matrix"):
        run = run_pipeline if options.stage == "all" else export_to_matrix
        return run(
            spark, options.raw_dir, options.out_dir, lookups, settings, options.force
        )
    tables = CsvTables(spark, options.raw_dir, lookups, settings)
    store = FeatureStore(spark, tables, options.out_dir, settings, options.force)
    run_stage = (
        store.run_hospital_stage if options.stage == "hospital" else store.run_icu_stage
    )
    run_stage()
    return describe_outputs(store)


def _run_job(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    job = JOBS[options.name]
    available_kwargs = {"out_dir": options.out_dir, "settings": settings}
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    return job(spark, options.data_dir, **job_kwargs)


def _assignment(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not (name and value):
        raise argparse.ArgumentTypeError(
            f"{text!r} needs something on both sides of an equals sign"
        )
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder instead of showing it",
    )
    for name, default in _SCALAR_SETTINGS.items():
        flag = "--" + name.replace("_", "-")
        common.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )
    add_repeatable = partial(common.add_argument, action="append", default=[])
    add_repeatable(
        "--input",
        type=_assignment,
        metavar="TABLE=PATH",
        help="where a table or crosswalk lies as CSV",
    )
    add_repeatable(
        "--null",
        metavar="TEXT",
        help="a further spelling of a missing value in the CSV inputs",
    )
    add_repeatable(
        "--lab",
        type=_assignment,
        metavar="ITEMID=NAME",
        help="a lab test; together these replace the panel",
    )

    parser = argparse.ArgumentParser(prog="wardlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name all jobs")

    run_parser = subparsers.add_parser(
        "run",
        parents=[common],
        help="from raw CSV exports to features, models and report",
    )
    run_parser.add_argument("raw_dir", help="folder that holds hosp/ and icu/")
    run_parser.add_argument(
        "out_dir", help="folder for the stored outputs; finished ones are reused"
    )
    run_parser.add_argument(
        "--lookups",
        help="folder with word vectors and crosswalks as Parquet; default: raw_dir",
    )
    run_parser.add_argument(
        "--stage", choices=["hospital", "icu", "matrix", "all"], default="all"
    )
    run_parser.add_argument(
        "--force", action="store_true", help="rebuild finished outputs too"
    )

    job_parser = subparsers.add_parser(
        "job", parents=[common], help="run one job on a folder of Parquet tables"
    )
    job_parser.add_argument(
        "name", choices=JOBS, metavar="name", help="see the list command"
    )
    job_parser.add_argument("data_dir")
    job_parser.add_argument("--out-dir", help="where the job stores and reuses outputs")
    return parser
