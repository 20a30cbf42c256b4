"""Command-line interface: ``python -m learnscope JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame

from learnscope import plans
from learnscope.session import build_session
from learnscope.sources.csv_files import write_csv


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions of all ``jobs`` modules and return them keyed by name."""
    packages = [
        pkg.name for pkg in pkgutil.iter_modules(plans.__path__, "plans.") if pkg.ispkg
    ]
    modules = [
        import_module(f"learnscope.{pkg}.jobs") for pkg in (*packages, "streaming")
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="learnscope", description="Customer analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.add_argument(
            "data_dir", help="folder with the tables, as Parquet or CSV"
        )
        subparser.add_argument(
            "--save", help="new folder for the result; CSV if it ends in .csv"
        )
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help=None if parameter.default is None else "default: %(default)s",
                **_argparse_options_for(type_hints[parameter.name]),
            )
    return parser


def _argparse_options_for(type_hint: object) -> dict[str, object]:
    """Return argparse options for a parameter annotated ``T``, ``T | None`` or ``Sequence[T]``."""
    value_type = (typing.get_args(type_hint) or (type_hint,))[0]
    return {
        "type": date.fromisoformat if value_type is date else value_type,
        "nargs": "*" if typing.get_origin(type_hint) is Sequence else None,
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = jobs()[options.pop("job")]
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("learnscope").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"learnscope: {error}") from error
    if output_path is None:
        result_df.show(truncate=40)
    elif output_path.endswith(".csv"):
        write_csv(result_df, output_path)
    else:
        result_df.write.parquet(output_path)
