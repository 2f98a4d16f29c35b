"""Transactional storage for job output: versioned Parquet tables with atomic multi-table commits.

A run writes new part folders under `<root>/<table>/`, then adds a small manifest to `<root>/_commits/` that lists each
table's parts and each log's watermark. Readers use the latest commit, so they never see a partial run, and a failed
run leaves only unreferenced folders. Nothing is overwritten or deleted, so earlier versions stay readable. Empty parts
are omitted from the manifest. A store supports one writer at a time.

Large state tables are hash-bucketed by key, with one subfolder per bucket in each part. A run then lists, reads and
rewrites only the buckets that contain its keys.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from itertools import chain, zip_longest

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    element_at,
    lit,
    pmod,
    split,
    xxhash64,
)
from pyspark.sql.types import StructType

from authrisk.runtime import empty_table, submit_in_background, union_all
from authrisk.sources.folder import AppendOnlyFolder

# Upserts write only the changed rows until a table or bucket has this many parts, at which point it is compacted.
MOST_UPSERT_PARTS = 16

BUCKET_COLUMN = "key_bucket"


@dataclass(frozen=True)
class Table:
    """Table metadata, with parts listed oldest first. If `key` is set, a part supersedes all earlier rows for its keys.

    For a bucketed table, `buckets` lists the parts that contain rows for each bucket.
    """

    schema: dict
    parts: list[str]
    key: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    buckets: list[list[str]] = field(default_factory=list)

    def histories(self) -> list[list[str]]:
        """Return the parts of each bucket. An unbucketed table is treated as a single bucket."""
        return self.buckets or [self.parts]

    def with_histories(self, parts_by_bucket: list[list[str]]) -> "Table":
        """Return a copy with the given parts. Part names are prefixed with their version, so they sort by commit."""
        if len(parts_by_bucket) == 1:
            return replace(self, parts=parts_by_bucket[0], buckets=[])
        return replace(
            self, parts=sorted(set(chain(*parts_by_bucket))), buckets=parts_by_bucket
        )

    def bucket(self) -> Column:
        """Return an expression that computes a row's bucket by hashing the first key column."""
        key_field = StructType.fromJson(self.schema)[self.key[0]]
        return pmod(
            xxhash64(col(key_field.name).cast(key_field.dataType)), len(self.buckets)
        ).alias(BUCKET_COLUMN)


@dataclass(frozen=True)
class Snapshot:
    """A read-only view of a store as of one commit.

    Attributes:
        version: The commit number, or 0 if the store has no commits.
        marks: The job's watermarks, usually the last `seq` applied from each log.
    """

    spark: SparkSession
    root: str
    version: int
    tables: dict[str, Table]
    marks: dict[str, int | None]

    def get(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist in this snapshot."""
        return self.read(name) if name in self.tables else None

    def read(self, name: str, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given `buckets`."""
        if name not in self.tables:
            raise LookupError(
                f"{self.root} has no table {name!r} at version {self.version}"
            )
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        parts_by_bucket = table.histories()

        def get_part_paths(bucket: int) -> list[str]:
            subfolder = f"/{BUCKET_COLUMN}={bucket}" if table.buckets else ""
            return [
                f"{self.root}/{name}/{part}{subfolder}"
                for part in parts_by_bucket[bucket]
            ]

        # Layer n contains the n-th oldest part of every bucket.
        padded_layers = zip_longest(
            *map(
                get_part_paths,
                range(len(parts_by_bucket)) if buckets is None else buckets,
            )
        )
        if not (layers := [list(filter(None, layer)) for layer in padded_layers]):
            return empty_table(self.spark, schema)
        # In a partitioned table, each part is a separate root for partition discovery.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        base_layer, *delta_layers = layers
        if not (table.key and delta_layers):
            return reader.parquet(*chain(*layers))

        changes_df = union_all(
            reader.parquet(*layer).withColumn("_part", lit(index))
            for index, layer in enumerate(delta_layers)
        )
        unchanged_df = reader.parquet(*base_layer).join(
            changes_df, table.key, "left_anti"
        )
        if len(delta_layers) > 1:
            latest_part = F.max("_part").over(Window.partitionBy(*table.key))
            changes_df = changes_df.withColumn("_newest", latest_part).where(
                "_part = _newest"
            )
        return changes_df.drop("_part", "_newest").unionByName(unchanged_df)

    def buckets_of(self, name: str, keys_df: DataFrame) -> list[int] | None:
        """Return the buckets that the keys in `keys_df` hash to, or None if the table is missing or unbucketed."""
        table = self.tables.get(name)
        if table is None or not table.buckets:
            return None
        return sorted(
            keys_df.dropna(subset=table.key[:1])
            .agg(collect_set(table.bucket()))
            .first()[0]
        )


class Transaction:
    """The pending changes of one run. Writes run concurrently, each producing a future of the written rows.

    Attributes:
        before: The snapshot at the start of the transaction.
        marks: The watermarks to save with the commit.
    """

    def __init__(self, before: Snapshot, pool: ThreadPoolExecutor) -> None:
        self.before = before
        self.marks = dict(before.marks)
        self.tables = dict(before.tables)
        self.writes: list[Future[DataFrame]] = []
        self._pool = pool
        self._filled_buckets: dict[str, set[int]] = {}

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Future[DataFrame]:
        """Overwrite the table with `df`, preserving any existing bucketing."""
        if name in self.tables and self.tables[name].buckets:
            return self.lay_out(
                name, df, self.tables[name].key, len(self.tables[name].buckets)
            )
        return self._write(name, df, kept=[[]], key=[], partition_by=partition_by)

    def lay_out(
        self, name: str, df: DataFrame, key: Sequence[str], buckets: int
    ) -> Future[DataFrame]:
        """Overwrite the table with `df`, hashed into the given number of `buckets` by the first `key` column."""
        return self._write(name, df, kept=[[]] * buckets, key=key)

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Future[DataFrame]:
        """Append `df` to the table. Reads that filter on the `partition_by` columns benefit from partition pruning."""
        return self._write(
            name, df, kept=self._histories(name), key=[], partition_by=partition_by
        )

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert `df` by `key`, replacing all stored rows for each matching key. Keys must not be null."""
        parts_by_bucket = self._histories(name)
        if buckets_to_compact := [
            bucket
            for bucket, parts in enumerate(parts_by_bucket)
            if len(parts) >= MOST_UPSERT_PARTS
        ]:
            df = df.unionByName(
                self.before.read(name, buckets_to_compact).join(
                    df, list(key), "left_anti"
                )
            )
        self._write(
            name,
            df,
            [
                parts if len(parts) < MOST_UPSERT_PARTS else []
                for parts in parts_by_bucket
            ],
            key,
        )

    def take_out(self, name: str, condition: Column) -> DataFrame:
        """Delete and return the committed rows that match `condition`. The table must not have a key.

        Only parts with matching rows are rewritten. The rest are skipped using Parquet statistics.
        """
        table, affected_parts = self.before.tables[name], set()
        if table.key:
            raise ValueError(
                f"rows can be taken out only of an appended table, but {name!r} has a key"
            )
        if table.parts:
            source_part = element_at(
                split("_metadata.file_path", "/"), -2 - len(table.partition_by)
            )
            affected_parts = set(
                self.before.read(name)
                .where(condition)
                .agg(collect_set(source_part))
                .first()[0]
            )
        affected_df = replace(
            self.before, tables={name: replace(table, parts=sorted(affected_parts))}
        ).read(name)
        if affected_parts:
            unaffected_parts = [
                part for part in self.tables[name].parts if part not in affected_parts
            ]
            self._write(
                name,
                affected_df.where(~condition.eqNullSafe(True)),
                [unaffected_parts],
                [],
                table.partition_by,
            )
        return affected_df.where(condition)

    def listing(self) -> dict[str, Table]:
        """Return the table metadata for the manifest, excluding empty parts. Call only after all writes finish."""

        def drop_empty_parts(bucket: int, parts: list[str]) -> list[str]:
            return [
                part
                for part in parts
                if bucket in self._filled_buckets.get(part, {bucket})
            ]

        return {
            name: table.with_histories(
                [drop_empty_parts(*entry) for entry in enumerate(table.histories())]
            )
            for name, table in self.tables.items()
        }

    def _histories(self, name: str) -> list[list[str]]:
        return self.tables[name].histories() if name in self.tables else [[]]

    def _write(
        self,
        name: str,
        df: DataFrame,
        kept: list[list[str]],
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> Future[DataFrame]:
        part = f"{self.before.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        spark = df.sparkSession
        path = f"{self.before.root}/{name}/{part}"
        table = Table(df.schema.jsonValue(), [], list(key), list(partition_by))
        self.tables[name] = table = table.with_histories(
            [[*parts, part] for parts in kept]
        )

        def write_part() -> DataFrame:
            if table.buckets:
                # Unlike repartitioning, rebalancing can split a hot key's bucket across multiple tasks.
                df.select("*", table.bucket()).hint(
                    "rebalance", BUCKET_COLUMN
                ).write.parquet(path, partitionBy=BUCKET_COLUMN)
                nonempty_buckets = {
                    int(folder.removeprefix(f"{BUCKET_COLUMN}="))
                    for folder in AppendOnlyFolder(spark, path).folder_names()
                }
            else:
                df.write.parquet(path, partitionBy=list(partition_by) or None)
                nonempty_buckets = (
                    {0} if AppendOnlyFolder(spark, path).has_rows() else set()
                )
            self._filled_buckets[part] = nonempty_buckets
            return spark.read.schema(df.schema).parquet(path).drop(BUCKET_COLUMN)

        self.writes.append(submit_in_background(self._pool, spark, write_part))
        return self.writes[-1]


class Store:
    """A set of versioned tables stored under `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._commits = AppendOnlyFolder(spark, f"{self.root}/_commits")

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, defaulting to the latest commit."""
        version = self._last_version() if version is None else version
        commit = (
            json.loads(self._commits.read(_commit_file_name(version)))
            if version
            else {"tables": {}, "marks": {}}
        )
        tables = {name: Table(**table) for name, table in commit["tables"].items()}
        return Snapshot(self.spark, self.root, version, tables, commit["marks"])

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit if anything changed and every write succeeded."""
        with ThreadPoolExecutor() as pool:
            txn = Transaction(self.snapshot(), pool)
            yield txn
        for future in txn.writes:
            future.result()
        if txn.listing() != txn.before.tables or txn.marks != txn.before.marks:
            commit = {
                "marks": txn.marks,
                "tables": {
                    name: asdict(table) for name, table in txn.listing().items()
                },
            }
            self._commits.add(
                _commit_file_name(txn.before.version + 1), json.dumps(commit).encode()
            )

    def compact(self) -> None:
        """Compact each multi-part table into a single part without changing its rows."""
        with self.transaction() as txn:
            for name, table in txn.before.tables.items():
                if len(table.parts) > 1:
                    txn.replace(name, txn.before.read(name), table.partition_by)

    def _last_version(self) -> int:
        """Find the latest version. Versions are contiguous, so a binary search avoids listing a long commit log."""
        upper_bound = 1
        while self._commits.exists(_commit_file_name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._commits.exists(_commit_file_name(version)),
        )


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"
