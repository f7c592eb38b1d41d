"""Read the raw inputs from a source folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.coercion import match_columns
from tillwright.schemas import SHEETS
from tillwright.session import run_concurrently
from tillwright.sources.csv_files import read_sheet_csv
from tillwright.sources.files import Folder


def read_input(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet`, which may be a single file or a folder."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def sheet_path(spark: SparkSession, source: str, name: str) -> str:
    """Resolve a worksheet's path, trying Parquet, a single CSV file, then a folder of CSV files."""
    folder = Folder(spark, source)
    candidates = [f"sheet_{name}.parquet", f"{name}.csv", name]
    for candidate in candidates:
        if folder.exists(candidate):
            return folder.path(candidate)
    raise FileNotFoundError(f"{source} has none of {candidates}")


def read_sheet(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a worksheet as `sheet_row` and string columns, matched to its schema by name."""
    path = sheet_path(spark, source, name)
    if path.endswith(".parquet"):
        return match_columns(spark.read.parquet(path), SHEETS[name])
    return read_sheet_csv(spark, path, SHEETS[name])


def read_sheets(
    spark: SparkSession, source: str, names: Iterable[str] = SHEETS
) -> dict[str, DataFrame]:
    """Read worksheets into a dict keyed by name. All headers are validated eagerly."""
    return run_concurrently(spark, lambda name: read_sheet(spark, source, name), names)


def sheets_fingerprint(spark: SparkSession, source: str) -> int:
    """Hash the worksheet files' paths, sizes and modification times without reading content."""
    paths = [sheet_path(spark, source, name) for name in SHEETS]
    files = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    return files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
