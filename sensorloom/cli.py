"""Command-line interface to run a job, rebuild the service's outputs, or run the live service."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from sensorloom import plans, service
from sensorloom.config import ConfigError, ServiceConfig
from sensorloom.session import build_session
from sensorloom.sources.datasets import DatasetError
from sensorloom.sources.registry import RegistryError
from sensorloom.sources.tables import get_job_dataset, save


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `sensorloom.plans` that take `(spark, data_dir)`, by name."""
    jobs = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module.name)).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.name
            )
            if is_module_function and not name.startswith("_"):
                if list(inspect.signature(member).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = member
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting with a short message on configuration or input errors."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sensorloom").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (ConfigError, DatasetError, RegistryError) as error:
        raise SystemExit(f"sensorloom: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sensorloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list)
    run = add_command("run", _run)
    run.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="a name from the list command",
    )
    run.add_argument("data_dir", help="the folder that holds the input tables")
    run.add_argument(
        "--out", help="where to write (default: a new folder in the shared one)"
    )
    run.add_argument("--zone", help="the time zone of clocks, for jobs that take one")
    run.add_argument(
        "--days-per-load", type=int, help="for upsert jobs: the size of one load"
    )
    run.add_argument(
        "--last-day",
        type=date.fromisoformat,
        help="for upsert jobs: the last finished UTC day",
    )
    add_command("rebuild", _rebuild).add_argument(
        "config", help="the service's TOML file"
    )
    serve = add_command("serve", _serve)
    serve.add_argument("config", help="the service's TOML file")
    serve.add_argument(
        "--interval", default="5 seconds", help="the time between micro-batches"
    )
    serve.add_argument(
        "--once", action="store_true", help="catch up with the input, then stop"
    )
    serve.add_argument(
        "--flow", action="append", help="run only this flow; may be repeated"
    )
    add_command("redrive", _redrive).add_argument(
        "config", help="the service's TOML file"
    )
    return parser


def _list(_: argparse.Namespace) -> None:
    """List the available jobs and their descriptions."""
    for name, job in discover_jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run a job, save its result and show the first rows."""
    job = discover_jobs()[arguments.job]
    job_params = inspect.signature(job).parameters
    options = {
        name: getattr(arguments, name) for name in ("zone", "days_per_load", "last_day")
    }
    options = {name: value for name, value in options.items() if value is not None}
    if unsupported := options.keys() - job_params.keys():
        raise ConfigError(f"{arguments.job} takes no {', '.join(sorted(unsupported))}")

    spark = build_session()
    output_root = get_job_dataset(spark, arguments.out)
    if "out_dir" in job_params:
        result_df = job(spark, arguments.data_dir, output_root.location, **options)
    else:
        result_df = save(
            job(spark, arguments.data_dir, **options), output_root / arguments.job
        )
    result_df.show()
    print(f"The tables are in {output_root.location}")


def _rebuild(arguments: argparse.Namespace) -> None:
    """Rebuild the service's four outputs from stored feeds and show their control totals."""
    outputs = service.rebuild(build_session(), ServiceConfig.load(arguments.config))
    totals_df = (
        service.compute_control_totals(outputs)
        .groupBy("dataset")
        .sum("n_rows", "total")
    )
    totals_df.toDF("dataset", "n_rows", "total").orderBy("dataset").show(truncate=False)


def _serve(arguments: argparse.Namespace) -> None:
    """Run the service's flows until the process is stopped, restarting any that fail."""
    live_service = service.LiveService(
        build_session(), ServiceConfig.load(arguments.config)
    )
    if arguments.once:
        live_service.catch_up(arguments.flow or ())
    else:
        live_service.serve(arguments.interval, arguments.flow or ())


def _redrive(arguments: argparse.Namespace) -> None:
    """Retry the live service's dead letters, for example after registering a schema version."""
    live_service = service.LiveService(
        build_session(), ServiceConfig.load(arguments.config)
    )
    print(
        f"Recovered {live_service.redrive()} messages; {live_service.dead_letters().count()} remain"
    )
