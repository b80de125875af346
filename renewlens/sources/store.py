"""Write-audit-publish storage for safely overwriting and upserting Parquet tables.

A job writes its tables to a new release folder, validates them, and then creates a commit marker:

    <root>/00000007-3fa91c2e/clean_live.parquet/          the full base table
    <root>/00000008-b07d55aa/clean_live_upserts.parquet/  updated or inserted rows
    <root>/00000023-5c0e19f4/clean_live_since_8.parquet/  compacted upserts of releases 8 to 23
    <root>/_published/00000007-3fa91c2e
    <root>/_published/...

Readers see only committed releases. A failed job leaves nothing visible, the tables of a release
appear atomically, and no file is overwritten or deleted under a running query. A store supports
one writer at a time.
"""

import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewlens.operators.aggregates import union_with_label
from renewlens.operators.dedup import dedup_by_order
from renewlens.operators.joins import join_null_safe
from renewlens.sources import files
from renewlens.sources.buckets import BucketedTable
from renewlens.sources.schemas import KEYED_TABLES, Table
from renewlens.sources.tables import read_table

log = logging.getLogger(__name__)

# Once a table has this many upsert layers, the newest are compacted to keep reads cheap.
MAX_UPSERTS = 16
# Compaction includes an older layer only if it has at most this many times the rows selected so far.
MERGE_RATIO = 4
# Up to this many keys are looked up with an IN filter, which lets the scan skip files and pages.
MAX_LISTED_KEYS = 1_000

_RELEASE_NAME = re.compile(r"\d{8}-[0-9a-f]{8}")
_LAYER_NAME = re.compile(r"(.+?)(?:(_upserts)|_since_(\d+))?\.parquet")


class _Layer(NamedTuple):
    """A table's data in one release: upserts from release `since` onward, or the base table if 0."""

    folder: str
    since: int

    def table(self, base_table: Table) -> Table:
        suffix = (
            "_upserts"
            if self.since == _parse_release_number(self.folder)
            else f"_since_{self.since}"
        )
        return (
            replace(base_table, name=base_table.name + suffix, bucketed=False)
            if self.since
            else base_table
        )


class Snapshot:
    """A view of a store's tables as of one release, isolated from later releases."""

    def __init__(self, spark: SparkSession, folders: list[str]):
        self.spark = spark
        self._folders = folders

    @property
    def folder(self) -> str:
        """The latest release's folder, which is also a data folder for the tables written to it."""
        return self._folders[-1]

    @property
    def number(self) -> int:
        """The latest release number."""
        return _parse_release_number(self.folder)

    def has(self, table: Table | str) -> bool:
        """Return whether the table exists in this snapshot."""
        return bool(self._layers(_resolve_table(table)))

    def read(self, table: Table | str) -> DataFrame:
        """Read the latest base table with all subsequent upserts applied."""
        table = _resolve_table(table)
        *upserts, base = self._require(table)
        return self._apply(read_table(self.spark, base.folder, table), table, upserts)

    def read_matching(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read rows whose non-null, single-column key is in `keys_df`, which should be materialized.

        A bucketed table is not shuffled, and for a small key set the scan skips most of its data.
        """
        (key,) = table.key
        *upserts, base = self._require(table)
        bucketed_table = BucketedTable(
            self.spark, table.path_in(base.folder), table.key
        )
        base_df = read_table(self.spark, base.folder, table)
        base_df = (
            bucketed_table.read(base_df.schema) if bucketed_table.buckets() else base_df
        )
        key_values = [
            value for (value,) in keys_df.select(key).take(MAX_LISTED_KEYS + 1)
        ]
        if len(key_values) <= MAX_LISTED_KEYS:
            return self._apply(base_df, table, upserts).filter(
                F.col(key).isin(key_values)
            )
        merged_df = self._apply(base_df.join(keys_df, key, "left_semi"), table, upserts)
        return merged_df.join(keys_df, key, "left_semi") if upserts else merged_df

    def _apply(
        self, base_df: DataFrame, table: Table, upserts: Sequence[_Layer]
    ) -> DataFrame:
        if not upserts:
            return base_df
        upserts_df = self._newest_rows(table, upserts)
        return join_null_safe(base_df, upserts_df, table.key, "left_anti").unionByName(
            upserts_df
        )

    def _newest_rows(self, table: Table, upserts: Sequence[_Layer]) -> DataFrame:
        if not table.key:
            raise ValueError(
                f"{table.name} has upserts, so it must be read as a Table with a key."
            )
        upserts_df = union_with_label(
            {layer.folder: self._rows(table, layer) for layer in upserts}, "_release"
        )
        if len(upserts) > 1:
            upserts_df = dedup_by_order(upserts_df, table.key, [F.desc("_release")])
        return upserts_df.drop("_release")

    def _rows(self, table: Table, layer: _Layer) -> DataFrame:
        return read_table(self.spark, layer.folder, layer.table(table))

    def _require(self, table: Table) -> list[_Layer]:
        if layers := self._layers(table):
            return layers
        raise FileNotFoundError(f"No release up to {self.folder} holds {table.name}.")

    def _layers(self, table: Table) -> list[_Layer]:
        """Return the table's layers, newest first and ending with the base table."""
        layers = []
        for folder in reversed(self._folders):
            covered_from = layers[-1].since if layers else self.number + 1
            if _parse_release_number(folder) > covered_from:
                continue
            layer_starts = [
                since
                for name, since in _iter_release_tables(self.spark, folder)
                if name == table.name
            ]
            since = min(set(layer_starts) - {None}, default=0)
            if since and _parse_release_number(folder) < covered_from:
                layers.append(_Layer(folder, since))
            if None in layer_starts:
                layers.append(_Layer(folder, 0))
        return layers


class Release(Snapshot):
    """An uncommitted release. Reads see its own writes on top of the published tables."""

    def write(self, table: Table | str, rows: DataFrame) -> DataFrame:
        """Replace the table with `rows` and return them read back from storage."""
        table = _resolve_table(table)
        path = table.path_in(self.folder)
        if table.bucketed:
            bucketed_table = BucketedTable(self.spark, path, table.key)
            bucketed_table.create()
            bucketed_table.append(rows)
        else:
            rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Upsert `rows`, which must be unique by key, and return them read back from storage.

        Only these rows are written, and small upserts are compacted only with each other, so the
        cost scales with the size of the change rather than the table.
        """
        if not self.has(table):
            return self.write(table, rows)
        written_df = self._write_upserts(table, self.number, rows)
        if len(layers := self._layers(table)) > MAX_UPSERTS:
            self._merge(table, layers)
        return written_df

    def _write_upserts(self, table: Table, since: int, rows: DataFrame) -> DataFrame:
        return self.write(_Layer(self.folder, since).table(table), rows)

    def _merge(self, table: Table, layers: Sequence[_Layer]) -> None:
        layer_dfs = {layer.since: self._rows(table, layer).select() for layer in layers}
        counts_by_layer = dict(
            union_with_label(layer_dfs, "since").groupBy("since").count().collect()
        )
        row_counts = [counts_by_layer.get(layer.since, 0) for layer in layers]
        num_selected = max(2, MAX_UPSERTS // 2)
        while num_selected < len(layers) and row_counts[
            num_selected
        ] <= MERGE_RATIO * sum(row_counts[:num_selected]):
            num_selected += 1
        if since := layers[num_selected - 1].since:
            self._write_upserts(
                table, since, self._newest_rows(table, layers[:num_selected])
            )
        else:
            self.write(table, self.read(table))
            # The marker records that the base table already includes this release's upserts.
            files.create_marker(
                self.spark, f"{self.folder}/{table.name}_since_0.parquet"
            )


class Store:
    """A versioned table store backed by a folder of numbered releases.

    A `sole_writer`, such as a stream, lists the releases once and then tracks them in memory.
    """

    def __init__(self, spark: SparkSession, root: str, sole_writer: bool = False):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self._known = (
            self._releases_in(f"{self.root}/_published") if sole_writer else None
        )

    def last_number(self) -> int:
        """Return the latest published release number, or 0 if there is none."""
        return _latest_release_number(self._published())

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the currently published tables."""
        published = self._published()
        if not published:
            raise FileNotFoundError(f"Nothing has been published in {self.root}.")
        return Snapshot(self.spark, self._paths(published))

    def read(self, table: Table | str) -> DataFrame:
        """Read a table from the current snapshot."""
        return self.snapshot().read(table)

    @contextmanager
    def publish(self) -> Iterator[Release]:
        """Open the next release and publish it if the block exits without an error."""
        published = self._published()
        name = f"{_latest_release_number(published) + 1:08d}-{uuid.uuid4().hex[:8]}"
        release = Release(self.spark, self._paths([*published, name]))
        yield release
        if self.last_number() != release.number - 1:
            raise RuntimeError(
                f"Another job published to {self.root} meanwhile; run this again."
            )
        files.create_marker(self.spark, f"{self.root}/_published/{name}")
        if self._known is not None:
            self._known.append(name)
        log.info("Published %s", release.folder)

    def obsolete_folders(self) -> list[str]:
        """Return release folders that no current table references, including aborted releases.

        The library never deletes tables; remove these once no query is using an older snapshot.
        """
        published = self._published()
        snapshot = Snapshot(self.spark, folders := self._paths(published))
        tables = {
            Table(name)
            for folder in folders
            for name, _ in _iter_release_tables(self.spark, folder)
        }
        referenced = {
            layer.folder for table in tables for layer in snapshot._layers(table)
        }
        latest_number = _latest_release_number(published)
        finished = (
            name
            for name in self._releases_in(self.root)
            if _parse_release_number(name) <= latest_number
        )
        return [
            folder for folder in self._paths(list(finished)) if folder not in referenced
        ]

    def _published(self) -> list[str]:
        return (
            self._releases_in(f"{self.root}/_published")
            if self._known is None
            else self._known
        )

    def _releases_in(self, folder: str) -> list[str]:
        return list(
            filter(_RELEASE_NAME.fullmatch, files.list_names(self.spark, folder))
        )

    def _paths(self, names: list[str]) -> list[str]:
        return [f"{self.root}/{name}" for name in names]


def _iter_release_tables(
    spark: SparkSession, release: str
) -> Iterator[tuple[str, int | None]]:
    """Yield each layer's table name and the first release its upserts cover (None for a base table)."""
    for match in filter(
        None, map(_LAYER_NAME.fullmatch, files.list_names(spark, release))
    ):
        table_name, upserts_suffix, since = match.groups()
        yield table_name, (
            _parse_release_number(release)
            if upserts_suffix
            else int(since) if since else None
        )


def _parse_release_number(release: str) -> int:
    return int(release.rpartition("/")[2].partition("-")[0])


def _latest_release_number(published: list[str]) -> int:
    return _parse_release_number(published[-1]) if published else 0


def _resolve_table(table: Table | str) -> Table:
    return KEYED_TABLES.get(table, Table(table)) if isinstance(table, str) else table
