"""A stored table with one row per key that supports upserts without a full rewrite each time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderloom.operators.joins import filter_by_batch_keys, merge_updates
from orderloom.sources.store import ReleaseManifest, Release


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table, stored as a base part and a few update parts.

    ``combine`` reduces its input to one row per key. It must be commutative and associative, like
    keeping the latest record or summing. Files are sorted by the first key column, so a lookup of
    a few keys reads only the Parquet pages that contain them.
    """

    name: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    rewrite_share: float = 0.25

    def read(self, store: ReleaseManifest) -> DataFrame:
        """Return the current rows, merging any updates into the base."""
        base_df = store.read_parts(self.name, slice(1))
        if len(store.parts(self.name)) == 1:
            return base_df
        return merge_updates(
            base_df,
            store.read_parts(self.name, slice(1, None)),
            self.keys,
            self.combine,
        )

    def lookup(self, store: ReleaseManifest, batch_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``batch_df``.

        ``batch_df`` must have this table's columns and be cheap to count.
        """
        if self.name not in store.tables:
            return batch_df.limit(0)
        return self.combine(
            filter_by_batch_keys(store.read_parts(self.name), batch_df, *self.keys)
        )

    def upsert(self, release: Release, batch_df: DataFrame) -> None:
        """Upsert a batch with at most one row per key, at a cost proportional to the batch size.

        Once the table is fragmented, the update parts are compacted into one. The base is rewritten
        only when the updates have reached ``rewrite_share`` of its row count.
        """
        lookup_key = self.keys[0]
        if not release.is_fragmented(self.name):
            release.append(self.name, batch_df, lookup_key=lookup_key)
            return
        base_df = release.read_parts(self.name, slice(1))
        updates_df = release.read_parts(self.name, slice(1, None)).unionByName(batch_df)
        if updates_df.count() < self.rewrite_share * base_df.count():
            release.append(
                self.name, self.combine(updates_df), keep=1, lookup_key=lookup_key
            )
        else:
            release.replace(
                self.name,
                merge_updates(base_df, updates_df, self.keys, self.combine),
                lookup_key=lookup_key,
            )
