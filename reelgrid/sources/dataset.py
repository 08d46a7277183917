"""Parquet datasets with atomic multi-table commits.

Each transaction writes to new folders. A small JSON manifest, published last, lists the
active folders, so an interrupted run leaves the previous snapshot readable::

    <path>/manifests/0000000002.json
    <path>/tables/fragments/segment=v2-<id>/fragment=3/part-....parquet

Appended folders are compacted periodically to keep the manifest small.
A dataset supports one writer at a time. Nothing is deleted, because readers may still be using
older snapshots; ``unused_folders`` lists the folders a retention job can remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import StructType

from reelgrid import files
from reelgrid.bucketing import BucketSpec

# Tiered compaction fan-in: this many folders in one tier are merged into one folder in the next.
MERGED_FOLDERS = 8


class Delivery(NamedTuple):
    """Identifies an input batch, so that duplicates can be detected and skipped.

    A single file needs only a ``name``. A stream uses a fixed name and an increasing ``number``.
    """

    name: str
    number: int = 0


@dataclass
class Manifest:
    version: int = 0
    schemas: dict[str, dict] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    settings: dict[str, Any] = field(default_factory=dict)
    deliveries: dict[str, int] = field(default_factory=dict)
    appends: dict[str, int] = field(default_factory=dict)
    buckets: dict[str, dict] = field(default_factory=dict)


def _manifest_file_name(version: int) -> str:
    return f"{version:010d}.json"


class Dataset:
    """The named tables and settings stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._known_version = 0

    def manifest(self) -> Manifest:
        """Return the latest committed manifest, or an empty one if there are no commits yet."""
        folder = f"{self.path}/manifests"
        # A stream commits thousands of versions, so list them once and then probe for newer ones.
        version = self._known_version
        if not version and (names := files.list_names(self.spark, folder)):
            version = int(names[-1].removesuffix(".json"))
        while files.exists(self.spark, f"{folder}/{_manifest_file_name(version + 1)}"):
            version += 1
        if not version:
            return Manifest()
        self._known_version = version
        return Manifest(
            **json.loads(
                files.read_text(self.spark, f"{folder}/{_manifest_file_name(version)}")
            )
        )

    def has_table(self, table: str) -> bool:
        return table in self.manifest().schemas

    def has_applied(self, batch_id: Delivery) -> bool:
        last_applied = self.manifest().deliveries.get(batch_id.name)
        return last_applied is not None and batch_id.number <= last_applied

    def read(self, table: str, manifest: Manifest | None = None) -> DataFrame:
        """Read a table snapshot as of ``manifest`` (default: latest), isolated from later commits."""
        manifest = manifest or self.manifest()
        if table not in manifest.schemas:
            raise FileNotFoundError(f"no table {table!r} is stored in {self.path}")
        return self.read_folders(table, manifest, manifest.folders[table])

    def read_folders(
        self, table: str, manifest: Manifest, relative_paths: Sequence[str]
    ) -> DataFrame:
        """Read a subset of a table's folders."""
        schema = StructType.fromJson(manifest.schemas[table])
        folders = [f"{self.path}/{relative_path}" for relative_path in relative_paths]
        if table in manifest.buckets:
            return BucketSpec(**manifest.buckets[table]).read(
                self.spark, folders, schema
            )
        reader = self.spark.read.schema(schema)
        if folders:
            reader = reader.option("basePath", folders[0].rpartition("/segment=")[0])
        return reader.parquet(*folders).select(*schema.names)

    @contextmanager
    def change(
        self, batch_id: Delivery | None = None, fresh: bool = False
    ) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits without an exception.

        With ``fresh``, the transaction replaces the whole dataset instead of updating it.
        """
        latest = self.manifest()
        draft = Manifest() if fresh else latest
        draft.version = latest.version + 1
        if batch_id is not None:
            draft.deliveries[batch_id.name] = batch_id.number
        yield Transaction(self, draft)
        file_name = _manifest_file_name(draft.version)
        files.publish_text(
            self.spark, f"{self.path}/manifests", file_name, json.dumps(asdict(draft))
        )

    def unused_folders(self) -> list[str]:
        """List folders orphaned by table rewrites or failed runs. Call only while no writer is running."""
        active_segments = {
            "/".join(folder.split("/")[:3])
            for folders in self.manifest().folders.values()
            for folder in folders
        }
        return [
            f"{self.path}/tables/{table}/{segment}"
            for table in files.list_names(self.spark, f"{self.path}/tables")
            for segment in files.list_names(self.spark, f"{self.path}/tables/{table}")
            if f"tables/{table}/{segment}" not in active_segments
        ]


class Transaction:
    """Staged writes that are not visible to readers until committed."""

    def __init__(self, dataset: Dataset, draft: Manifest):
        self._dataset = dataset
        self._draft = draft
        self.number = draft.version
        self.settings = draft.settings

    def read(self, table: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted writes."""
        return self._dataset.read(table, self._draft)

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        self._start(table, df, [self._write(table, df, partition_by)])

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append ``df``, cast to the table's schema. Existing rows are preserved."""
        retained_folders, df = self._with_due_folders(table, df)
        self._declare(
            table, df, [*retained_folders, self._write(table, df, partition_by)]
        )

    def append_bucketed(
        self,
        table: str,
        df: DataFrame,
        bucket_spec: BucketSpec,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Append to a bucketed table, keeping its original bucket spec. ``combine`` merges rows by key."""
        bucket_spec = BucketSpec(
            **self._draft.buckets.setdefault(table, asdict(bucket_spec))
        )
        retained_folders, df = self._with_due_folders(table, df)
        folder = self._new_folder(table)
        combined_df = combine(df.repartition(bucket_spec.count, *bucket_spec.key)).to(
            df.schema.toNullable()
        )
        bucket_spec.write(combined_df, f"{self._dataset.path}/{folder}")
        self._declare(table, df, [*retained_folders, folder])

    def _with_due_folders(
        self, table: str, df: DataFrame
    ) -> tuple[list[str], DataFrame]:
        """Return the folders to retain, and ``df`` unioned with the folders due for compaction.

        After n appends, both the table's folder count and the number of times a row has been
        rewritten are O(log n).
        """
        count = self._draft.appends[table] = self._draft.appends.get(table, 0) + 1
        if table not in self._draft.schemas:
            return [], df
        schema = StructType.fromJson(self._draft.schemas[table])
        df = df.select([col(column.name).cast(column.dataType) for column in schema])
        folders = self._draft.folders[table]
        num_to_compact = 0
        while count % MERGED_FOLDERS == 0:
            count = count // MERGED_FOLDERS
            num_to_compact = num_to_compact + MERGED_FOLDERS - 1
        if not num_to_compact:
            return folders, df
        return folders[:-num_to_compact], self._dataset.read_folders(
            table, self._draft, folders[-num_to_compact:]
        ).union(df)

    def load(
        self, table: str, df: DataFrame, columns: Sequence[str], evidence: Sequence[str]
    ) -> None:
        """Replace ``table`` and ``<table>_rejects`` in one pass over ``df``.

        Rows with a null ``reason`` are written to the table with ``columns``. The rest go to the
        rejects table with their ``evidence`` columns and the reason.
        """
        required_columns = dict.fromkeys([*columns, *evidence, "reason"])
        flagged_df = df.select(*required_columns, isnull("reason").alias("accepted"))
        segment = self._write(table, flagged_df, ["accepted"])
        partitions = files.list_names(
            self._dataset.spark, f"{self._dataset.path}/{segment}"
        )
        for name, output_columns, partition in (
            (table, columns, "accepted=true"),
            (f"{table}_rejects", [*evidence, "reason"], "accepted=false"),
        ):
            self._start(
                name,
                df.select(*output_columns),
                [f"{segment}/{partition}"] if partition in partitions else [],
            )

    def _new_folder(self, table: str) -> str:
        return f"tables/{table}/segment=v{self._draft.version}-{uuid.uuid4().hex}"

    def _write(self, table: str, df: DataFrame, partition_by: Sequence[str]) -> str:
        segment = self._new_folder(table)
        df.write.partitionBy(*partition_by).parquet(f"{self._dataset.path}/{segment}")
        return segment

    def _start(self, table: str, df: DataFrame, folders: list[str]) -> None:
        self._draft.appends.pop(table, None)
        self._draft.buckets.pop(table, None)
        self._declare(table, df, folders)

    def _declare(self, table: str, df: DataFrame, folders: list[str]) -> None:
        self._draft.schemas[table] = df.schema.jsonValue()
        self._draft.folders[table] = folders
