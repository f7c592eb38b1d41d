"""Named Parquet tables with atomic multi-table commits.

Spark cannot overwrite several folders atomically, so jobs never overwrite. They write new
folders under `data/` and then publish a small JSON manifest under `_commits/` that lists the
folders of each table. Readers use the latest commit and never see partial writes; a failed job
leaves only unreferenced folders behind. A single writer is assumed, and a commit fails if its
version already exists.

This layer only manages folder metadata. All reading, writing and merging is plain Spark.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwright.operators.frames import literal_frame, union_by_name
from tillwright.operators.key_filter import KeyBloomFilter
from tillwright.operators.ranking import first_per_group
from tillwright.session import PARQUET_CODEC, enable_concurrent_writers, scratch_folder
from tillwright.sources.files import Folder

log = logging.getLogger(__name__)

# Above this count, patches are compacted together. The base table is rewritten only once the
# patch rows exceed this fraction of its rows.
MAX_PATCHES = 8
MAX_PATCH_SHARE = 0.5
MAX_PARTS = 64
# Up to this many keys, Spark can broadcast them directly, without a Bloom filter.
SMALL_PATCH_MAX_KEYS = 10_000
# Minimum row count that justifies a separate task and output file.
MIN_ROWS_PER_TASK = 25_000

_REMOVED = "_removed"


class MissingTableError(LookupError):
    """Raised when a required table does not exist in the warehouse."""


def _commit_file(version: int) -> str:
    return f"_commits/{version:012d}.json"


@dataclass(frozen=True)
class Part:
    """A written Parquet folder that can be added to a table."""

    path: str
    row_count: int
    schema: StructType

    def select(self, *columns: str) -> Part:
        """Return a part over the same files, projected to `columns`."""
        return replace(self, schema=StructType([self.schema[name] for name in columns]))


@dataclass
class Table:
    """Table metadata stored in a commit. `parts` and `patches` map folders to row counts."""

    schema: dict
    run_id: str
    generation: str
    parts: dict[str, int] = field(default_factory=dict)
    patches: dict[str, int] = field(default_factory=dict)
    key: str | list[str] | None = None


class Warehouse:
    """A table store under `root`, which defaults to a new scratch folder.

    Tables are named `<layer>.<table>`. All writes through this object are tagged with `run_id`.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, run_id: str | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, root or scratch_folder(spark, "warehouse"))
        self.run_id = run_id or uuid.uuid4().hex
        self._known_version = 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of all tables at `version`, by default the latest."""
        return Snapshot(self, version)

    def newest_version(self) -> int:
        """Find the latest version by exponential search; contiguous versions need no listing."""
        version, step = self._known_version, 1
        while step:
            found = self.folder.exists(_commit_file(version + step))
            version, step = (
                (version + step, step * 2) if found else (version, step // 2)
            )
        self._known_version = version
        return version

    def read(self, name: str, fallback_schema: str | None = None) -> DataFrame:
        return self.snapshot().read(name, fallback_schema)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit, or is discarded if the block raises."""
        tx = Transaction(self)
        yield tx
        tx.commit()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace one table, and return it as stored."""
        with self.transaction() as tx:
            tx.replace(name, df)
        return tx.read(name)

    def write_folder(
        self, path: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Write a new data folder. All data writes in a transaction go through this method."""
        writer = df.write.partitionBy(*partition_by)
        writer.parquet(self.folder.path(path), compression=PARQUET_CODEC)


class Snapshot:
    """A consistent view of all tables and job progress markers (`marks`)."""

    def __init__(self, warehouse: Warehouse, version: int | None = None):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.version = version = (
            warehouse.newest_version() if version is None else version
        )
        commit = (
            json.loads(warehouse.folder.read_text(_commit_file(version)))
            if version
            else {}
        )
        self.marks: dict = commit.get("marks", {})
        self.tables = {
            name: Table(**entry) for name, entry in commit.get("tables", {}).items()
        }

    def read(
        self,
        name: str,
        fallback_schema: str | None = None,
        screen: KeyBloomFilter | None = None,
    ) -> DataFrame:
        """Read a table. A missing table raises, or reads as empty if `fallback_schema` is given.

        If given, the Bloom filter `screen` prefilters rows in one scan, regardless of patch size.
        """
        if name not in self.tables:
            if fallback_schema:
                return literal_frame(self.spark, [], fallback_schema)
            raise MissingTableError(f"No table {name} in {self.warehouse.folder.root}")
        table = self.tables[name]
        df = self._scan(table.parts, StructType.fromJson(table.schema))
        df = screen.possible(df) if screen else df
        if not table.patches:
            return df
        unpatched = self._unpatched(table, df, screened=screen is not None)
        patches = self._folded(table, table.patches)
        patches = screen.possible(patches) if screen else patches
        return union_by_name([unpatched, patches.filter(~F.col(_REMOVED))]).select(
            *df.columns
        )

    def read_layer(self, layer: str) -> dict[str, DataFrame]:
        """Read all tables in a layer, keyed by unqualified table name."""
        names = [name for name in self.tables if name.startswith(f"{layer}.")]
        if not names:
            raise MissingTableError(f"No {layer} layer in {self.warehouse.folder.root}")
        return {name.removeprefix(f"{layer}."): self.read(name) for name in names}

    def read_part(self, part: Part) -> DataFrame:
        """Read a part, whether or not a table references it."""
        return self._scan({part.path: part.row_count}, part.schema)

    def read_leftovers(self, part: Part) -> DataFrame:
        """Read a part made of many small files, coalescing partitions based on its row count."""
        return self.read_part(part).coalesce(
            max(part.row_count // MIN_ROWS_PER_TASK, 1)
        )

    def generation(self, name: str) -> str | None:
        """Return a token that changes when the table is replaced, but not on incremental writes."""
        return self.tables[name].generation if name in self.tables else None

    def folders(self, names: Iterable[str]) -> list[str]:
        """List the folders of the named tables that exist. Any data change alters this list."""
        tables = [self.tables[name] for name in names if name in self.tables]
        return [path for table in tables for path in (*table.parts, *table.patches)]

    def register_views(self) -> None:
        """Make every table a temporary view for SQL: `silver.orders` becomes `silver_orders`."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name.replace(".", "_"))

    def unlisted_folders(self) -> list[str]:
        """List data folders that no table references, for a retention job to expire."""
        folder = self.warehouse.folder
        used = {path.split("/")[1] for path in self.folders(self.tables)}
        return [
            folder.path(f"data/{name}")
            for name in folder.children("data")
            if name not in used
        ]

    def _unpatched(self, table: Table, df: DataFrame, screened: bool) -> DataFrame:
        """Return rows whose key is not in any patch, avoiding a full shuffle."""
        patch_keys = self._scan(table.patches, df.select(table.key).schema)
        if screened or sum(table.patches.values()) <= SMALL_PATCH_MAX_KEYS:
            return df.join(patch_keys, table.key, "left_anti")
        bloom_filter = KeyBloomFilter(patch_keys, table.key)
        false_positives = bloom_filter.possible(df).join(
            patch_keys, table.key, "left_anti"
        )
        return union_by_name([bloom_filter.ruled_out(df), false_positives])

    def _folded(self, table: Table, patches: dict[str, int]) -> DataFrame:
        """Return the latest row for each key across consecutive patches."""
        schema = StructType.fromJson(table.schema).add(_REMOVED, "boolean")
        df = union_by_name(
            self._scan({path: count}, schema).withColumn("_patch", F.lit(index))
            for index, (path, count) in enumerate(patches.items())
        )
        if len(patches) > 1:
            df = first_per_group(df, df.select(table.key).columns, [F.desc("_patch")])
        return df.drop("_patch")

    def _scan(self, folders: dict[str, int], schema: StructType) -> DataFrame:
        paths = [
            self.warehouse.folder.path(path) for path, count in folders.items() if count
        ]
        if not paths:
            return literal_frame(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths).selectExpr(*schema.names)


class Transaction(Snapshot):
    """Staged changes that are visible only to this transaction until `commit`.

    Different tables may be written from different threads.
    """

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> Part:
        """Write `df` to a new folder without adding it to a table."""
        path, (count,) = self._write(name, df, partition_by, [F.count("*")])
        return Part(path, count, df.schema.toNullable())

    def write_split(
        self, name: str, df: DataFrame, partition_col: str, values: Sequence[str]
    ) -> dict[str, Part]:
        """Write `df` in one pass, partitioned by `partition_col`, and return a part per value."""
        enable_concurrent_writers(df.sparkSession)
        counters = [F.count_if(F.col(partition_col) == value) for value in values]
        path, counts = self._write(name, df, [partition_col], counters)
        schema = StructType(
            [col for col in df.schema.toNullable() if col.name != partition_col]
        )
        return {
            value: Part(f"{path}/{partition_col}={value}", count, schema)
            for value, count in zip(values, counts, strict=True)
        }

    def replace(self, name: str, data: DataFrame | Part, *extra_parts: Part) -> None:
        """Create the table, or replace its data and schema. `extra_parts` must match the schema."""
        part = data if isinstance(data, Part) else self.write(name, data)
        self.tables[name] = Table(
            part.schema.jsonValue(),
            self.warehouse.run_id,
            generation=uuid.uuid4().hex,
            parts={p.path: p.row_count for p in (part, *extra_parts)},
        )
        log.info("%s: wrote %d rows", name, sum(self.tables[name].parts.values()))

    def append(self, name: str, data: DataFrame | Part) -> None:
        """Append rows by column name, creating the table if it does not exist.

        Existing files are rewritten only if the table has patches, which must not mask newer rows.
        """
        if name not in self.tables:
            self.replace(name, data)
            return
        table = self._matching_table(name, data.schema)
        if table.patches:
            self.compact(name)
        part = data if isinstance(data, Part) else self.write(name, data)
        if part.row_count:
            table.parts[part.path] = part.row_count
        table.run_id = self.warehouse.run_id
        log.info("%s: appended %d rows", name, part.row_count)

    def append_new(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Deduplicate by `key`, then append and return the rows whose key is not in the table."""
        new_rows = df.dropDuplicates([key])
        if name in self.tables:
            new_rows = new_rows.join(self.read(name), key, "left_anti")
        part = self.write(name, new_rows)
        self.append(name, part)
        return self.read_part(part)

    def merge(
        self,
        name: str,
        changes: DataFrame,
        key: str | list[str],
        remove: Column | None = None,
    ) -> None:
        """Upsert rows by a unique, non-null `key`, or delete them where `remove` is true.

        Only the changes are written, as a patch that readers apply (merge-on-read).
        """
        is_delete = F.lit(False) if remove is None else remove
        if name not in self.tables:
            self.replace(name, changes.filter(~is_delete))
            return
        columns = StructType.fromJson(self.tables[name].schema).names
        table = self._matching_table(name, changes.select(*columns).schema)
        patch = self.write(name, changes.select(*columns, is_delete.alias(_REMOVED)))
        log.info("%s: merged %d changes", name, patch.row_count)
        if not patch.row_count:
            return
        table.patches[patch.path] = patch.row_count
        table.key, table.run_id = key, self.warehouse.run_id
        if sum(table.patches.values()) > MAX_PATCH_SHARE * sum(table.parts.values()):
            self.compact(name)
        elif len(table.patches) > MAX_PATCHES:
            self._fold_newest_patches(name)

    def compact(self, name: str) -> None:
        """Rewrite a table's parts and patches as one part."""
        part = self.write(name, self.read(name))
        self.tables[name].parts, self.tables[name].patches = {
            part.path: part.row_count
        }, {}

    def combine_small_parts(self, name: str) -> None:
        """If a table has more than `MAX_PARTS` parts, compact the smaller half into one."""
        table = self.tables[name]
        if len(table.parts) > MAX_PARTS:
            smallest = sorted(table.parts, key=table.parts.get)[: MAX_PARTS // 2 + 1]
            folders = {path: table.parts.pop(path) for path in smallest}
            part = self.write(
                name, self._scan(folders, StructType.fromJson(table.schema))
            )
            table.parts[part.path] = part.row_count

    def drop(self, name: str) -> None:
        """Drop a table if it exists, leaving its folders unreferenced."""
        self.tables.pop(name, None)

    def commit(self) -> None:
        """Atomically publish all changes and progress markers as the next commit file."""
        version = self.version + 1
        tables = {name: asdict(table) for name, table in sorted(self.tables.items())}
        commit = json.dumps({"version": version, "marks": self.marks, "tables": tables})
        self.warehouse.folder.create_text(_commit_file(version), commit)

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        counters: Sequence[Column],
    ) -> tuple[str, list[int]]:
        path = f"data/{name}-{uuid.uuid4().hex}"
        observation = Observation()
        metrics = [
            counter.alias(f"count_{index}") for index, counter in enumerate(counters)
        ]
        self.warehouse.write_folder(
            path, df.observe(observation, *metrics), partition_by
        )
        return path, list(observation.get.values())

    def _fold_newest_patches(self, name: str) -> None:
        """Compact the newest patches into one, avoiding rewrites of large older patches.

        Start at the first patch no larger than all newer ones combined, or else take the last two.
        """
        table = self.tables[name]
        counts = list(table.patches.values())
        start = next(
            (i for i, count in enumerate(counts) if count <= sum(counts[i + 1 :])), -2
        )
        recent_patches = {
            path: table.patches.pop(path) for path in list(table.patches)[start:]
        }
        compacted = self.write(name, self._folded(table, recent_patches))
        table.patches[compacted.path] = compacted.row_count

    def _matching_table(self, name: str, schema: StructType) -> Table:
        table = self.tables[name]
        expected, actual = (
            {column.name: column.dataType.simpleString() for column in columns}
            for columns in (StructType.fromJson(table.schema), schema)
        )
        if actual != expected:
            raise ValueError(f"{name} has the columns {expected}, not {actual}")
        return table
