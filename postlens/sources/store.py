"""A store of Parquet tables with atomic multi-table commits.

Every write goes to a new folder, ``<store>/<table>/<version>-<id>``. A commit then adds a small
manifest under ``<store>/_commits`` that lists each table's current folders. Readers use the
latest manifest, so an interrupted job leaves the previous tables intact and readable, and nothing is ever
overwritten or deleted. A store supports one writer at a time.

Large folders of keyed tables are hash-bucketed by key, so looking up a few
keys reads only the matching buckets.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, pmod, row_number, struct, xxhash64
from pyspark.sql.types import DataType, StructType

from postlens.errors import StoreError
from postlens.functions.shapes import union_with_tag, union_all
from postlens.plans.concurrency import map_concurrently
from postlens.plans.lookup import Lookup
from postlens.sources.filesystem import SharedPath

# Once a table exceeds this many folders, the newest ones are compacted.
MAX_FOLDERS = 16
BUCKET_BYTES_SETTING = "spark.postlens.bucketBytes"
_DEFAULT_BUCKET_BYTES = 128 << 20
# Approximate maximum bytes per write task; larger buckets are split across several files.
WRITER_BYTES = 16 << 20
_BUCKETED_SUFFIX = "-buckets"


def _column_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


def _bucket(key: Column, n_buckets: int) -> Column:
    return pmod(xxhash64(key), n_buckets).cast("int")


def _parse_bucket_count(folder: str) -> int:
    """Return the bucket count from the folder name's suffix, or 1 if the folder is not bucketed."""
    return int(folder.rpartition("/")[2].partition(_BUCKETED_SUFFIX)[2] or 1)


def _get_latest_records(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the latest record for each key, given ``tables`` ordered oldest to newest."""
    if len(tables) == 1:
        return tables[0]
    versions = union_with_tag("_age", {-i: df for i, df in enumerate(tables)})
    recency_rank = row_number().over(Window.partitionBy(*keys).orderBy("_age"))
    return (
        versions.withColumn("_age", recency_rank).filter(col("_age") == 1).drop("_age")
    )


class Snapshot:
    """A store's tables and metadata (``notes``) at a specific version."""

    def __init__(self, root: SharedPath, manifest: dict[str, Any]):
        self._root = root
        self._tables: dict[str, dict[str, Any]] = manifest["tables"]
        self.version: int = manifest["version"]
        self.notes: dict[str, Any] = manifest["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        """Return the sorted table names."""
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return a table's Parquet folders, oldest first."""
        if name not in self:
            raise StoreError(
                f"{self._root.uri} has no completely written table '{name}'"
            )
        return [
            (self._root / name / folder).uri for folder in self._tables[name]["folders"]
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table as of this version."""
        return self._combine(name, self.folders(name))

    def _combine(self, name: str, folders: Sequence[str]) -> DataFrame:
        keys = self._tables[name]["keys"]
        if not keys or len(folders) == 1:
            return self._scan(name, *folders)
        base_df, *deltas = (self._scan(name, folder) for folder in folders)
        delta_keys = union_all(deltas).select(struct(*keys).alias("_key"))
        return base_df.join(
            delta_keys, struct(*keys) == col("_key"), "left_anti"
        ).unionByName(_get_latest_records(deltas, keys))

    def rows_for(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the current rows of a keyed table for the keys in ``keys_df``, using null-safe equality.

        Each folder is pruned to the matching buckets and filtered by key before the folders are merged. As long as
        the keys fit within the broadcast threshold, non-matching rows are never shuffled.
        """
        folders = self.folders(name)
        keys = self._tables[name]["keys"]
        types = _column_types(self._schema(name))
        key = struct(
            *(col(column).cast(types[column]).alias(column) for column in keys)
        )
        lookup = Lookup.of(keys_df.select(key.alias("_key")).distinct(), ["_key"])
        max_buckets = max(map(_parse_bucket_count, folders))
        bucket_rows = (
            lookup.table.select(_bucket(col("_key"), max_buckets)).distinct().collect()
            if max_buckets > 1
            else []
        )
        lookup_df = broadcast(lookup.table) if lookup.fits_broadcast else lookup.table

        def read_matching_rows(folder: str) -> DataFrame:
            n_buckets = _parse_bucket_count(folder)
            buckets = (
                {bucket % n_buckets for (bucket,) in bucket_rows}
                if n_buckets > 1
                else None
            )
            return self._scan(name, folder, buckets=buckets).join(
                lookup_df, key == col("_key"), "left_semi"
            )

        return _get_latest_records(
            [read_matching_rows(folder) for folder in folders], keys
        )

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def _scan(
        self, name: str, *folders: str, buckets: set[int] | None = None
    ) -> DataFrame:
        schema = self._schema(name)
        df = self._root.spark.read.schema(schema).parquet(*folders)
        if buckets is not None:
            # Parsing one SQL expression is much faster than creating a literal for each bucket.
            df = df.filter(
                f"_bucket IN ({', '.join(map(str, sorted(buckets))) or 'NULL'})"
            )
        return df.select(*schema.names)


class Commit(Snapshot):
    """A pending store version. It can read its own writes; other readers see them only once it is committed."""

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a table's contents with ``df`` and return the data read back from storage."""
        return self._write(name, df, after=[], partition_by=partition_by)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several independent tables concurrently."""
        map_concurrently(
            self._root.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a table."""
        self._add(name, df, keys=[])

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` into a table, replacing rows with matching keys. ``df`` must be unique on ``keys``.

        Only the rows in ``df`` are written. Key comparison is null-safe.
        """
        self._add(name, df, list(keys))

    def _add(self, name: str, df: DataFrame, keys: list[str]) -> None:
        metadata = self._tables.get(name)
        if metadata and (
            _column_types(StructType.fromJson(metadata["schema"])),
            metadata["keys"],
        ) != (_column_types(df.schema), keys):
            raise StoreError(
                f"the rows added to '{name}' differ from it in columns or keys"
            )
        self._write(name, df, after=metadata["folders"] if metadata else [], keys=keys)
        if len(self.folders(name)) > MAX_FOLDERS:
            self._merge_newest(name)

    def _merge_newest(self, name: str) -> None:
        """Compact from the oldest folder no larger than all newer ones combined, so large ones are rarely rewritten."""
        folders = self.folders(name)
        metadata = self._tables[name]
        sizes = [SharedPath(self._root.spark, folder).size() for folder in folders]
        start = next(
            (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])), -2
        )
        self._write(
            name,
            self._combine(name, folders[start:]),
            after=metadata["folders"][:start],
            keys=metadata["keys"],
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        after: list[str],
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        folder = f"{self.version:06d}-{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(*partition_by).parquet((self._root / name / folder).uri)
        self._tables[name] = {
            "schema": df.schema.jsonValue(),
            "keys": [*keys],
            "folders": [*after, folder],
        }
        if keys:
            self._tables[name]["folders"][-1] = self._divide(name, folder, keys)
        return self._scan(name, self.folders(name)[-1])

    def _divide(self, name: str, folder: str, keys: Sequence[str]) -> str:
        """Return ``folder`` if it fits in one bucket, or else write and return a copy with a power-of-two bucket count."""
        source_path = self._root / name / folder
        bucket_bytes = int(
            source_path.spark.conf.get(BUCKET_BYTES_SETTING, str(_DEFAULT_BUCKET_BYTES))
        )
        size = source_path.size()
        n_buckets = 1 << (size // bucket_bytes).bit_length()
        if n_buckets == 1 or (df := self._scan(name, source_path.uri)).isEmpty():
            return folder
        bucketed_folder = f"{folder}{_BUCKETED_SUFFIX}{n_buckets}"
        # Assign partition IDs directly, as hash partitioning on bucket IDs would skew most buckets onto a few tasks.
        key = struct(*keys)
        n_partitions = max(n_buckets, 1 << (size // WRITER_BYTES).bit_length())
        df = df.repartitionById(n_partitions, _bucket(key, n_partitions)).withColumn(
            "_bucket", _bucket(key, n_buckets)
        )
        df.write.partitionBy("_bucket").parquet(
            (self._root / name / bucketed_folder).uri
        )
        return bucketed_folder

    def _manifest(self) -> str:
        return json.dumps(
            {"version": self.version, "tables": self._tables, "notes": self.notes}
        )


class Store:
    """A versioned store for a job's output tables."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = SharedPath(spark, location)

    def _manifest_file(self, version: int) -> SharedPath:
        return self.root / "_commits" / f"{version:012d}.json"

    def _latest_manifest(self) -> dict[str, Any]:
        """Load the latest manifest. Versions are contiguous, so exponential search avoids listing a long commit log."""
        upper_bound = 1
        while self._manifest_file(upper_bound).exists():
            upper_bound *= 2
        latest = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._manifest_file(version).exists(),
        )
        if not latest:
            return {"version": 0, "tables": {}, "notes": {}}
        return json.loads(self._manifest_file(latest).read_text())

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version, isolated from later commits."""
        return Snapshot(self.root, self._latest_manifest())

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Atomically commit all writes made in the ``with`` block. Nothing is committed if the block raises."""
        manifest = self._latest_manifest()
        commit = Commit(self.root, manifest | {"version": manifest["version"] + 1})
        yield commit
        if not self._manifest_file(commit.version).create(commit._manifest()):
            raise StoreError(
                f"another writer committed version {commit.version} of {self.root.uri} first"
            )

    def superseded_folders(self) -> list[str]:
        """List folders from superseded or failed writes, which a retention policy may delete once no job reads them."""
        snapshot = self.snapshot()
        candidates = [
            (self.root / name / folder).uri
            for name in snapshot.names()
            for folder in (self.root / name).names()
            if (version := folder.partition("-")[0]).isdigit()
            and int(version) <= snapshot.version
        ]
        return sorted(
            set(candidates).difference(*map(snapshot.folders, snapshot.names()))
        )
