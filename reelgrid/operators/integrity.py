"""Integrity constraints: audits, validated loads and cascading deletes.

Parquet enforces no constraints, so they are declared here as data and checked by jobs.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from graphlib import TopologicalSorter
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from reelgrid.operators.ordering import flag_first_row_per_key
from reelgrid.operators.ratings import MAX_RATING, MIN_RATING
from reelgrid.operators.relational import union_by_name
from reelgrid.operators.skew import lookup_join
from reelgrid.runtime import run_in_parallel
from reelgrid.sources.dataset import Dataset

Tables = Mapping[str, DataFrame]

REJECT_REASONS = ("null", "range", "orphan", "duplicate")


@dataclass(frozen=True)
class TableConstraints:
    """Constraints for one table, in addition to the implicit NOT NULL on every column.

    ``parents`` maps a foreign key column to the table it references, and ``ranges`` maps a column to
    its inclusive bounds. A load deduplicates on ``key``, keeping the first row ordered by ``keep_least``.
    """

    key: Sequence[str]
    parents: Mapping[str, str] = field(default_factory=dict)
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    keep_least: Sequence[str] = ()

    def out_of_range(self) -> dict[str, Column]:
        return {
            column: ~col(column).between(*bounds)
            for column, bounds in self.ranges.items()
        }


ConstraintsByTable = Mapping[str, TableConstraints]

MOVIE_CONSTRAINTS: ConstraintsByTable = {
    "users": TableConstraints(key=["userid"]),
    "movies": TableConstraints(key=["movieid"]),
    "taginfo": TableConstraints(key=["tagid"]),
    "genres": TableConstraints(key=["genreid"]),
    "ratings": TableConstraints(
        key=["userid", "movieid"],
        parents={"userid": "users", "movieid": "movies"},
        ranges={"rating": (MIN_RATING, MAX_RATING)},
        keep_least=["ts", "rating"],
    ),
    "tags": TableConstraints(
        key=["userid", "movieid", "tagid"],
        parents={"userid": "users", "movieid": "movies", "tagid": "taginfo"},
        keep_least=["ts"],
    ),
    "hasagenre": TableConstraints(
        key=["genreid", "movieid"], parents={"movieid": "movies", "genreid": "genres"}
    ),
}


def _union_with_table_name(reports: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.select(lit(name).alias("table_name"), "*") for name, df in reports.items()
    )


def _any(conditions) -> Column:
    return reduce(or_, conditions, lit(False))


def _topological_levels(constraints: ConstraintsByTable) -> Iterator[Sequence[str]]:
    """Yield table names in topological levels, each depending only on earlier levels."""
    sorter = TopologicalSorter(
        {name: spec.parents.values() for name, spec in constraints.items()}
    )
    sorter.prepare()
    while sorter.is_active():
        level = sorter.get_ready()
        yield level
        sorter.done(*level)


def row_violations(
    tables: Tables, constraints: ConstraintsByTable = MOVIE_CONSTRAINTS
) -> DataFrame:
    """Return one row per violation, with ``rule_name`` set to ``<column>_null`` or ``<column>_range``."""
    reports = {}
    for name, df in tables.items():
        checks = {f"{column}_null": isnull(column) for column in df.columns}
        checks |= {
            f"{column}_range": failed
            for column, failed in constraints[name].out_of_range().items()
        }
        failed_rules = array_compact(
            array([when(failed, rule) for rule, failed in checks.items()])
        )
        reports[name] = df.filter(_any(checks.values())).withColumn(
            "rule_name", explode(failed_rules)
        )
    return _union_with_table_name(reports)


def repeated_keys(
    tables: Tables, constraints: ConstraintsByTable = MOVIE_CONSTRAINTS
) -> DataFrame:
    """Return duplicate primary keys with their row count in ``copies``, ignoring keys with nulls."""
    return _union_with_table_name(
        {
            name: df.dropna(subset=constraints[name].key)
            .groupBy(*constraints[name].key)
            .agg(count("*").alias("copies"))
            .filter("copies > 1")
            for name, df in tables.items()
        }
    )


def orphans(
    tables: Tables, constraints: ConstraintsByTable = MOVIE_CONSTRAINTS
) -> DataFrame:
    """Return each row once per non-null foreign key (``column_name``) missing from its parent table."""
    return union_by_name(
        lookup_join(
            tables[name].filter(isnotnull(column)),
            tables[parent].select(column),
            [column],
            "left_anti",
        ).withColumns({"table_name": lit(name), "column_name": lit(column)})
        for name, spec in constraints.items()
        for column, parent in spec.parents.items()
    )


def add_reject_reason(
    df: DataFrame, spec: TableConstraints, parent_tables: Tables
) -> DataFrame:
    """Add a ``reason`` column with the first applicable ``REJECT_REASONS`` value, or null if valid.

    The ``parent_tables`` must already satisfy their primary key constraints.
    """
    columns = df.columns
    for column, parent in spec.parents.items():
        parent_keys_df = parent_tables[parent].select(
            column, lit(True).alias(f"_has_{column}")
        )
        df = lookup_join(df, parent_keys_df, [column], "left")
    violation = (
        when(_any(map(isnull, columns)), "null")
        .when(_any(spec.out_of_range().values()), "range")
        .when(_any(isnull(f"_has_{column}") for column in spec.parents), "orphan")
    )
    df = df.select(*columns, violation.alias("reason"))
    sort_cols = dict.fromkeys([*spec.keep_least, *columns])
    df = flag_first_row_per_key(df, [*spec.key, "reason"], list(sort_cols), "_first")
    reason = coalesce("reason", when(~col("_first"), "duplicate"))
    return df.select(*columns, reason.alias("reason"))


def load_database(
    tables: Tables, target: Dataset, constraints: ConstraintsByTable = MOVIE_CONSTRAINTS
) -> DataFrame:
    """Atomically replace all tables in ``target`` with the rows that satisfy every constraint.

    Invalid rows are written to ``<table>_rejects``. Returns read, rejected and loaded counts per table.
    """
    with target.change(fresh=True) as txn:

        def load_table(name: str) -> None:
            parent_tables = {
                parent: txn.read(parent)
                for parent in constraints[name].parents.values()
            }
            columns = tables[name].columns
            txn.load(
                name,
                add_reject_reason(tables[name], constraints[name], parent_tables),
                columns,
                columns,
            )

        for level in _topological_levels(constraints):
            run_in_parallel(target.spark, load_table, level)

    count_exprs = [
        count("*").alias("read_rows"),
        *(
            count_if(col("reason") == reason).alias(f"{reason}_rows")
            for reason in REJECT_REASONS
        ),
        count_if(isnull("reason")).alias("loaded_rows"),
    ]
    return _union_with_table_name(
        {
            name: union_by_name(
                [target.read(name), target.read(f"{name}_rejects")]
            ).agg(*count_exprs)
            for name in constraints
        }
    )


def cascade_delete(
    tables: Tables,
    predicates: Mapping[str, Column],
    target: Dataset,
    constraints: ConstraintsByTable = MOVIE_CONSTRAINTS,
) -> DataFrame:
    """Write all tables to ``target``, deleting rows that match ``predicates`` and their dependents.

    ``predicates`` maps a table name to its delete condition. The tables may have been read from
    ``target`` itself. Returns each table's row counts before and after the delete.
    """
    retained_tables, deleted_keys = {}, {}
    referenced_tables = {
        parent for spec in constraints.values() for parent in spec.parents.values()
    }
    for level in _topological_levels(constraints):
        for name in level:
            should_delete = coalesce(predicates.get(name, lit(False)), lit(False))
            df = tables[name].filter(~should_delete)
            deleted_dfs = (
                [tables[name].filter(should_delete)] if name in predicates else []
            )
            for column, parent in constraints[name].parents.items():
                if parent in deleted_keys:
                    if name in referenced_tables:
                        deleted_dfs.append(
                            lookup_join(df, deleted_keys[parent], [column], "left_semi")
                        )
                    df = lookup_join(df, deleted_keys[parent], [column], "left_anti")
            retained_tables[name] = df.select(*tables[name].columns)
            if deleted_dfs:
                deleted_keys[name] = union_by_name(deleted_dfs).select(
                    *constraints[name].key
                )

    with target.change() as txn:
        run_in_parallel(
            target.spark,
            lambda name: txn.replace(name, retained_tables[name]),
            retained_tables,
        )

    def compare_row_counts(name: str) -> DataFrame:
        before_df = tables[name].select(lit(True).alias("before"))
        combined_df = before_df.union(target.read(name).select(lit(False)))
        rows_before = count_if("before")
        rows_after = count_if(~col("before"))
        return combined_df.agg(
            rows_before.alias("rows_before"),
            (rows_before - rows_after).alias("rows_deleted"),
            rows_after.alias("rows_after"),
        )

    return _union_with_table_name(
        {name: compare_row_counts(name) for name in constraints}
    )
