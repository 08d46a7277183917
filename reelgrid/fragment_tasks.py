"""Load, partition, append to and audit a stored ratings table.

usage: python -m reelgrid.fragment_tasks FOLDER TASK [PARAMETER ...] [TASK [PARAMETER ...] ...]

    load       FILE                         overwrite the dataset with FILE as the base table
    partition  range|round_robin N [FILE]   split the base table, or FILE as a new one, into N fragments
    insert     FILE | USER MOVIE RATING     append ratings to the base table and their fragments
    audit                                   reconcile the fragments with the base table

Tasks run in order and can be split across invocations. Task names are case-insensitive. Input lines
have the format userid::movieid::rating::ts; malformed lines go to the rejects table. The exit status
is 1 if an audit finds a missing, duplicate or misrouted row.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelgrid.functions.buckets import require_positive_int
from reelgrid.operators.layouts import LAYOUTS, load_base, load_layout
from reelgrid.runtime import scratch_scope
from reelgrid.sources.dataset import Dataset
from reelgrid.sources.loaders import RatingFile
from reelgrid.tasks import split_task_args

Task = Callable[[Dataset], DataFrame | None]


def _load(path: str, dataset: Dataset) -> None:
    rating_file = RatingFile(dataset.spark, path)
    load_base(dataset, rating_file.ratings)
    rating_file.report_rejects(dataset)


def _partition_ratings(
    kind: str, fragments: int, path: str | None, dataset: Dataset
) -> None:
    if path is None:
        LAYOUTS[kind](dataset).split_base(fragments)
    else:
        rating_file = RatingFile(dataset.spark, path)
        LAYOUTS[kind](dataset).create(rating_file.ratings, fragments)
        rating_file.report_rejects(dataset)


def _insert_file(path: str, dataset: Dataset) -> None:
    layout = load_layout(dataset)
    rating_file = RatingFile(dataset.spark, path)
    layout.insert(rating_file.ratings)
    rating_file.report_rejects(dataset)


def _insert_one(userid: int, movieid: int, rating: float, dataset: Dataset) -> None:
    load_layout(dataset).insert_one(userid, movieid, rating)


def _read_audit_report(dataset: Dataset) -> DataFrame:
    report_df = load_layout(dataset).verify()
    with dataset.change() as transaction:
        transaction.replace("audit", report_df)
    return dataset.read("audit")


def _parse_task(name: str, args: Sequence[str]) -> Task:
    match [name.lower(), *args]:
        case ["load", path]:
            return partial(_load, path)
        case ["partition", kind, fragments, *paths] if (
            kind in LAYOUTS and len(paths) <= 1
        ):
            require_positive_int(int(fragments), "the number of fragments")
            return partial(
                _partition_ratings, kind, int(fragments), paths[0] if paths else None
            )
        case ["insert", path]:
            return partial(_insert_file, path)
        case ["insert", userid, movieid, rating]:
            return partial(_insert_one, int(userid), int(movieid), float(rating))
        case ["audit"]:
            return _read_audit_report
    raise ValueError(f"{name} doesn't take the parameters {list(args)}")


def parse_tasks(task_args: Sequence[str]) -> list[Task]:
    """Parse task names and parameters into tasks, raising ``ValueError`` if any is invalid."""
    return [
        _parse_task(*task)
        for task in split_task_args(task_args, ["load", "partition", "insert", "audit"])
    ]


def run_tasks(dataset: Dataset, task_args: Sequence[str]) -> list[DataFrame]:
    """Validate all tasks up front, run them in order, and return the audit reports."""
    reports = []
    for task in parse_tasks(task_args):
        with scratch_scope(dataset.spark):
            reports.append(task(dataset))
    return [report_df for report_df in reports if report_df is not None]


def main(argv: Sequence[str]) -> None:
    if len(argv) < 2:
        sys.exit(__doc__)
    dataset_dir, *task_args = argv
    try:
        parse_tasks(task_args)
    except ValueError as error:
        sys.exit(str(error))
    spark = SparkSession.builder.appName("reelgrid fragment tasks").getOrCreate()
    reports = run_tasks(Dataset(spark, dataset_dir), task_args)
    for report_df in reports:
        report_df.orderBy("fragment").show(report_df.count())
    if any(
        report_df.filter("missing_rows + duplicate_rows + misrouted_rows > 0").take(1)
        for report_df in reports
    ):
        sys.exit("the fragments don't agree with the base table")


if __name__ == "__main__":
    main(sys.argv[1:])
