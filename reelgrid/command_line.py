"""Command-line interface for running a job on a directory of raw tables."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import SparkSession

from reelgrid.sources.sinks import overwrite_table
from reelgrid.sources.text import overwrite_csv, overwrite_dump

_WRITERS = {"parquet": overwrite_table, "csv": overwrite_csv, "dump": overwrite_dump}


def _parse_value(raw_value: str, default: Any) -> Any:
    """Parse a value based on its default: strings as is, dataclass overrides as a JSON object, others as JSON."""
    if isinstance(default, str):
        return raw_value
    if dataclasses.is_dataclass(default):
        return dataclasses.replace(default, **json.loads(raw_value))
    try:
        return json.loads(raw_value)
    except json.JSONDecodeError:
        if default is None:
            return raw_value
        raise ValueError(
            f"expected a JSON value like {json.dumps(default)}, got {raw_value!r}"
        ) from None


def _parse_parameters(job: Callable, overrides: Sequence[str]) -> dict[str, Any]:
    defaults = job.__kwdefaults__ or {}
    job_kwargs = {}
    for override in overrides:
        name, separator, raw_value = override.partition("=")
        if not separator or name not in defaults:
            raise ValueError(
                f"expected name=value with a name from {list(defaults)}, got {override!r}"
            )
        job_kwargs[name] = _parse_value(raw_value, defaults[name])
    return job_kwargs


def run_command(
    program: str, jobs: Mapping[str, Callable], argv: Sequence[str] | None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog=program,
        description="Run one job on a folder of raw tables.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder that holds <table>.parquet")
    parser.add_argument(
        "parameters",
        nargs="*",
        metavar="name=value",
        help="the job's keyword arguments",
    )
    parser.add_argument(
        "--save", metavar="PATH", help="replace PATH with the result, not show it"
    )
    parser.add_argument(
        "--format", choices=_WRITERS, default="parquet", help="how to save it"
    )
    args = parser.parse_args(argv)

    job = jobs[args.job]
    try:
        job_kwargs = _parse_parameters(job, args.parameters)
    except ValueError as error:
        parser.error(str(error))
    spark = SparkSession.builder.appName(f"reelgrid {args.job}").getOrCreate()
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.save:
        _WRITERS[args.format](result_df, args.save)
    else:
        result_df.show(truncate=60)
