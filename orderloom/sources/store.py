"""A folder of Parquet tables with atomic multi-table commits.

Overwriting in place deletes the old table before the new one is complete. Instead, a job writes to a new
folder and commits by creating a small versioned manifest that lists the folders making up each table.
Readers use the highest version. If a job stops before committing, the previous release stays current,
and readers of an older release are unaffected by new commits. A store supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from orderloom.operators.dedup import keep_last
from orderloom.operators.frames import empty_frame
from orderloom.operators.joins import merge_updates
from orderloom.sources import files

# Number of small parts an incrementally written table may accumulate before compaction.
MAX_PARTS = 32
# Lookups read whole Parquet pages, so tables sorted for lookups use small pages.
LOOKUP_PAGE_ROWS = 1_000

_RELEASES = "_releases"
_DATA = "data"


class ReleaseManifest:
    """The tables and metadata (``notes``) of one release."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: dict[str, dict],
        notes: dict[str, Any],
    ):
        self.spark = spark
        self.root = root
        self.tables = tables
        self.notes = notes

    def parts(self, table: str) -> list[str]:
        """Return the folders that make up a table, oldest first."""
        return [
            files.join(self.root, part)
            for part in self.tables.get(table, {}).get("parts", [])
        ]

    def schema(self, table: str) -> StructType:
        """Return a table's schema without opening any data files."""
        if table not in self.tables:
            raise FileNotFoundError(f"{self.root} holds no table {table}")
        return StructType.fromJson(self.tables[table]["schema"])

    def read(self, table: str) -> DataFrame:
        """Read a table, keeping only the latest row per key if its rows are versioned."""
        version_spec = self.versions(table)
        if not version_spec:
            return self.read_parts(table)
        base_df = self.read_parts(table, slice(1))
        updates_df = self.read_parts(table, slice(1, None))
        return merge_updates(
            base_df,
            updates_df,
            version_spec["keys"],
            partial(keep_last, **version_spec),
        )

    def versions(self, table: str) -> dict[str, list[str]] | None:
        """Return the ``keys`` and ``order_by`` used to deduplicate a table, or None if it has no updates to merge."""
        return (
            self.tables[table].get("versions") if len(self.parts(table)) > 1 else None
        )

    def read_parts(self, table: str, part_slice: slice = slice(None)) -> DataFrame:
        """Read the selected parts of a table as written, including superseded rows."""
        return self.spark.read.schema(self.schema(table)).parquet(
            *self.parts(table)[part_slice]
        )

    def read_or_empty(self, table: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(table)
            if table in self.tables
            else empty_frame(self.spark, schema)
        )


class Release(ReleaseManifest):
    """The uncommitted next version of a store. Each table can be written once per release."""

    def __init__(self, store: Store, folder: str):
        super().__init__(
            store.spark, store.root, deepcopy(store.tables), deepcopy(store.notes)
        )
        self._folder = folder

    def replace(
        self,
        table: str,
        df: DataFrame,
        write_fn: Callable[[DataFrameWriter, str], None] = DataFrameWriter.parquet,
        lookup_key: str | None = None,
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return a DataFrame over the written files.

        ``write_fn`` can customize the file layout. If ``lookup_key`` is set, each file is sorted by it so that
        filters on that column skip most Parquet pages.
        """
        part = files.join(self._folder, table)
        path = files.join(self.root, part)
        if lookup_key:
            writer = df.sortWithinPartitions(lookup_key).write.option(
                "parquet.page.row.count.limit", LOOKUP_PAGE_ROWS
            )
        else:
            writer = df.write
        write_fn(writer, path)
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        self.tables[table] = {"schema": stored_df.schema.jsonValue(), "parts": [part]}
        return stored_df

    def append(
        self,
        table: str,
        df: DataFrame,
        keep: int | None = None,
        lookup_key: str | None = None,
    ) -> None:
        """Append ``df``, which must have the table's columns, as a new part.

        If ``keep`` is set, only the first ``keep`` existing parts are retained.
        """
        retained_parts = self.tables.get(table, {}).get("parts", [])[:keep]
        if not retained_parts:
            self.replace(table, df, lookup_key=lookup_key)
            return
        entry = self.tables[table]
        schema = self.schema(table)
        if sorted(df.columns) != sorted(schema.names):
            raise ValueError(
                f"{table} has the columns {schema.names}, so rows with {df.columns} cannot be added"
            )
        self.replace(table, df.to(schema), lookup_key=lookup_key)
        self.tables[table] = entry | {
            "parts": retained_parts + self.tables[table]["parts"]
        }

    def add_columns(self, table: str, columns: StructType) -> None:
        """Add any missing ``columns`` to a table's schema. They are null in existing rows."""
        schema = self.schema(table)
        new_fields = [field for field in columns if field.name not in schema.names]
        self.tables[table]["schema"] = StructType([*schema, *new_fields]).jsonValue()

    def keep_newest(
        self, table: str, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        """Configure reads to keep only the last row per key by ``order_by``, until the table is replaced."""
        self.tables[table]["versions"] = {
            "keys": list(keys),
            "order_by": list(order_by),
        }

    def append_batch(
        self, table: str, df: DataFrame, lookup_key: str | None = None
    ) -> None:
        """Add a batch to an append-only table, compacting each run of small parts once to limit the part count."""
        num_compacted = self.notes.get(f"{table}_merged_parts", 0)
        if self.is_fragmented(table, num_compacted):
            self.append(
                table,
                self.read_parts(table, slice(num_compacted, None)).unionByName(df),
                num_compacted,
                lookup_key,
            )
            self.notes[f"{table}_merged_parts"] = num_compacted + 1
        else:
            self.append(table, df, lookup_key=lookup_key)

    def is_fragmented(self, table: str, num_compacted: int = 0) -> bool:
        """Return whether the number of uncompacted parts has reached the compaction threshold."""
        return len(self.parts(table)) - num_compacted >= MAX_PARTS


class Store(ReleaseManifest):
    """The current release of the tables under ``root``; empty if there is none yet.

    ``notes`` holds small JSON metadata values that are committed atomically with the tables, such as
    the last applied position in a feed.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, files.qualify_path(spark, root), {}, {})
        self.version = 0
        manifest_path = files.find_last_matching_path(
            spark, files.join(self.root, _RELEASES), "*.json"
        )
        if manifest_path:
            manifest = json.loads(files.read_text(spark, manifest_path))
            self.version = manifest["version"]
            self.tables = manifest["tables"]
            self.notes = manifest["notes"]

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Yield a new release and commit it when the ``with`` block exits, or roll it back if the block raises."""
        version = self.version + 1
        folder = files.ManagedFolder(self.spark, self.root, f"{_DATA}-{version:09d}")
        release = Release(self, folder.name)
        try:
            yield release
        except Exception:
            folder.remove()
            raise
        manifest_json = json.dumps(
            {"version": version, "tables": release.tables, "notes": release.notes}
        )
        files.create_text(
            self.spark,
            files.join(self.root, _RELEASES, f"{version:09d}.json"),
            manifest_json,
        )
        self.version, self.tables, self.notes = version, release.tables, release.notes

    def superseded(self) -> list[str]:
        """List the data folders of earlier releases that the current release no longer references.

        The library never deletes them. Expire them once no reader can still be using them.
        """
        referenced = {
            part.split("/")[0]
            for entry in self.tables.values()
            for part in entry["parts"]
        }
        next_prefix = f"{_DATA}-{self.version + 1:09d}"
        data_folders = files.list_matching_names(self.spark, self.root, f"{_DATA}-*")
        return [
            files.join(self.root, name)
            for name in data_folders
            if name < next_prefix and name not in referenced
        ]
