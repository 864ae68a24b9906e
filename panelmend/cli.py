"""Run one job: ``python -m panelmend JOB DATA_DIR OUTPUT_DIR [NAME=VALUE ...]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import is_dataclass, replace
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from panelmend.plans import (
    checks,
    corrections,
    correlations,
    experiments,
    features,
    imputation,
    loading,
    outliers,
    production,
    profiling,
    report,
    scoring,
    selection,
    submissions,
)
from panelmend.session import build_session
from panelmend.sources.outputs import open_output
from panelmend.sources.tables import DataFolder, list_tables
from panelmend.streaming import feed, filings

type Job = Callable[..., DataFrame]

_KINDS = {
    bool: "true or false",
    int | float: "a number",
    list | tuple: "a list",
    dict: "a mapping",
}

_JOB_MODULES = (
    production,
    imputation,
    loading,
    corrections,
    features,
    experiments,
    selection,
    scoring,
    submissions,
    checks,
    profiling,
    outliers,
    correlations,
    report,
    filings,
    feed,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public ``(spark, data_dir, ...)`` functions in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(*_JOB_MODULES)


def parse_settings(job: Job, assignments: Sequence[str]) -> dict:
    """Parse ``name=value`` and ``name.field=value`` into keyword arguments for ``job``."""
    _, _, *parameters = inspect.signature(job).parameters.values()
    defaults = {
        param.name: param.default for param in parameters if param.name != "output_dir"
    }
    settings = {}
    for assignment in assignments:
        key, separator, raw_value = assignment.partition("=")
        name, _, field = key.partition(".")
        if not separator or name not in defaults:
            raise ValueError(
                f"cannot set {assignment!r}; settings: {_format_names(defaults)}"
            )
        current = settings.get(name, defaults[name])
        fields = list(vars(current)) if is_dataclass(current) else [""]
        if field not in fields:
            raise ValueError(f"cannot set {key!r}; its fields: {_format_names(fields)}")
        value = _parse_value(
            raw_value, like=getattr(current, field) if field else current
        )
        settings[name] = replace(current, **{field: value}) if field else value
    arguments = defaults | settings
    missing = [
        name for name, value in arguments.items() if value is inspect.Parameter.empty
    ]
    if missing:
        raise ValueError(f"{job.__name__} needs a value for {_format_names(missing)}")
    return settings


def run_job(
    spark: SparkSession, job: Job, data_dir: str, output_dir: str, **settings
) -> DataFrame:
    """Run ``job``, saving it as ``result`` in ``output_dir`` unless it writes its own output."""
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, output_dir=output_dir, **settings)
    inputs = list_tables(spark, data_dir)
    output = open_output(spark, output_dir, job.__name__, data_dir, inputs, **settings)
    return output.table("result", lambda: job(spark, data_dir, **settings))


def main(
    argv: Sequence[str] | None = None,
    jobs: dict[str, Job] = JOBS,
    description: str = "Estimate, check and report on the gaps of a monthly panel.",
) -> None:
    """Run the job named on the command line and show its first rows."""
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="panelmend",
        description=description,
        epilog="jobs:\n" + "\n".join(summaries).replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", help="one of the jobs listed below")
    parser.add_argument("data_dir", help="folder with the input tables")
    parser.add_argument(
        "output_dir", help="folder for the results; name it again to resume"
    )
    parser.add_argument("settings", nargs="*", help="such as tier=40 or spec.rounds=50")
    parser.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="read a table from PATH",
    )
    args = parser.parse_intermixed_args(argv)
    if args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; --help lists them")
    job = jobs[args.job]
    try:
        settings = parse_settings(job, args.settings)
        data_dir = DataFolder(args.data_dir, **dict(map(_parse_table, args.table)))
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("panelmend").setLevel(logging.INFO)
    try:
        result = run_job(build_session(), job, data_dir, args.output_dir, **settings)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    result.show()


def _format_names(names: Iterable[str]) -> str:
    return ", ".join(names) or "none"


def _parse_table(assignment: str) -> tuple[str, str]:
    name, _, path = assignment.partition("=")
    if not path:
        raise ValueError(f"--table takes NAME=PATH, not {assignment!r}")
    return name, path


def _parse_value(text: str, like):
    """Parse ``text`` by the type of the default ``like``; with no default, as JSON or a string."""
    if isinstance(like, date):
        return date.fromisoformat(text)
    if isinstance(like, str):
        return text
    try:
        value = json.loads(text)
    except ValueError:
        value = text
    for expected_type, type_label in _KINDS.items():
        if isinstance(like, expected_type) and not isinstance(value, expected_type):
            raise ValueError(f"{text!r} is not {type_label}")
    if isinstance(like, tuple) and like and is_dataclass(like[0]):
        try:
            return tuple(type(like[0])(**fields) for fields in value)
        except TypeError as error:
            valid_fields = _format_names(vars(like[0]))
            raise ValueError(
                f"each item takes the fields {valid_fields}: {error}"
            ) from None
    return value
