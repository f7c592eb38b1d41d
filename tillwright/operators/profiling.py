"""Statistics for summary tables, heat maps, histograms, density curves and box plots.

All numeric columns of all given tables are profiled together, in a fixed number of passes.
Null, NaN and infinite values are skipped. Only a few statistics per column are ever
collected or broadcast.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from tillwright.functions.cells import quote_identifier
from tillwright.operators.frames import literal_frame, union_by_name, union_tables
from tillwright.operators.order_statistics import SortedValues

GRID_POINTS = 200
WHISKER_LENGTH = 1.5
FENCE_TOLERANCE = 1e-7
MIN_DENSITY = 1e-30

_NAME_COLUMNS = ["table_name", "column_name"]
_DENSITY_PARAMS_SCHEMA = "n bigint, low double, spread double, bandwidth double"


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _finite_or_null_sql(name: str) -> str:
    value_sql = f"double({quote_identifier(name)})"
    return f"if(abs({value_sql}) < double('Infinity'), {value_sql}, NULL)"


def _inline_structs_sql(structs: Sequence[str], fields: str) -> str:
    """Build SQL that explodes structs into rows. The cast keeps an empty array typed."""
    return f"inline(cast(array({', '.join(structs)}) AS array<struct<{fields}>>))"


def overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, type, null count and table shape for every column, numeric or not."""

    def describe_columns(df: DataFrame) -> DataFrame:
        column_stats = []
        for position, field in enumerate(df.schema):
            value = F.col(quote_identifier(field.name))
            if isinstance(field.dataType, (FloatType, DoubleType)):
                value = F.nanvl(value, F.lit(None))
            non_null_count = F.count(value)
            is_numeric = (non_null_count > 0) & F.lit(
                isinstance(field.dataType, NumericType)
            )
            column_stats.append(
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.lit(position).alias("position"),
                    F.lit(field.dataType.simpleString()).alias("inferred_type"),
                    is_numeric.alias("is_numeric"),
                    F.count("*").alias("row_count"),
                    F.lit(len(df.schema)).alias("column_count"),
                    non_null_count.alias("non_null_count"),
                )
            )
        stats_df = df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )
        return stats_df.selectExpr("*", "row_count - non_null_count AS null_count")

    return union_tables({name: describe_columns(df) for name, df in tables.items()})


def correlations(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of numeric columns.

    Only rows with both values are used, and the result is null if either column is constant on
    those rows. Constant columns are detected by comparing min and max, because a variance merged
    from several tasks may not be exactly 0.
    """
    names = numeric_columns(df)
    pairs = list(itertools.combinations_with_replacement(range(len(names)), 2))
    labels = {
        (pair_id, names[a], names[b])
        for pair_id, pair in enumerate(pairs)
        for a, b in (pair, pair[::-1])
    }
    pair_structs = [
        f"struct({i} AS pair, _{a} AS x, _{b} AS y)" for i, (a, b) in enumerate(pairs)
    ]
    pearson_sql = "try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))"
    correlations_df = (
        df.selectExpr(
            *(f"{_finite_or_null_sql(name)} AS _{i}" for i, name in enumerate(names))
        )
        .selectExpr(_inline_structs_sql(pair_structs, "pair int, x double, y double"))
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("pair")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(
                F.expr("min(x) < max(x) AND min(y) < max(y)"),
                F.expr(f"greatest(-1D, least(1D, {pearson_sql}))"),
            ).alias("correlation"),
        )
    )
    all_pairs_df = literal_frame(
        df.sparkSession, sorted(labels), "pair int, column_a string, column_b string"
    )
    return all_pairs_df.join(correlations_df, "pair", "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(pair_count, 0) AS pair_count",
        "if(column_a = column_b, sign(correlation), correlation) AS correlation",
    )


def iqr_fences(q1: float, q3: float) -> tuple[float, float]:
    """Return the lower and upper IQR fences. Values outside them are outliers."""
    return q1 - WHISKER_LENGTH * (q3 - q1), q3 + WHISKER_LENGTH * (q3 - q1)


@dataclass(frozen=True)
class ColumnSummary:
    """Summary statistics for a column with at least one value."""

    value_count: int
    mean: float
    std_dev: float | None
    min_value: float
    q1: float
    median: float
    q3: float
    max_value: float

    @property
    def spread(self) -> float:
        return self.max_value - self.min_value

    @property
    def bins(self) -> int:
        """The Freedman-Diaconis bin count, capped at 2 * sqrt(n) but never below Sturges' rule."""
        if not self.spread:
            return 1
        n, iqr = self.value_count, self.q3 - self.q1
        fd_bins = self.spread * n ** (1 / 3) / (2 * iqr) if iqr else math.inf
        return math.ceil(max(math.log2(n) + 1, min(2 * math.sqrt(n), fd_bins)))


class Profile:
    """Statistics for the numeric columns of named tables.

    Exact statistics scan the tables once and share the resulting sorted distinct values.
    `outliers` scans the tables again, as does each pass of the approximate statistics.
    """

    def __init__(self, tables: Mapping[str, DataFrame]):
        self.tables = tables
        self.spark = next(iter(tables.values())).sparkSession
        self.columns = [
            (table, name)
            for table, df in tables.items()
            for name in numeric_columns(df)
        ]

    @cached_property
    def sorted_values(self) -> SortedValues:
        return SortedValues(self._values())

    @cached_property
    def summaries(self) -> dict[int, ColumnSummary]:
        """The summary of each non-empty column, keyed by its index in `columns`."""
        by_series = self.sorted_values.rows.groupBy("series")
        stats = by_series.agg(
            F.sum("copies").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.expr("sum(value * copies) / sum(copies) AS mean"),
        ).collect()
        means = {row.series: min(max(row.mean, row.low), row.high) for row in stats}
        sums_of_squares = dict(
            self._beside(self.sorted_values.rows, "mean double", means.items())
            .groupBy("series")
            .agg(F.expr("sum(copies * pow(value - mean, 2))"))
            .collect()
        )
        rank_ranges = {row.series: range(row.n) for row in stats}
        quartiles = self.sorted_values.quantiles(rank_ranges, [0.25, 0.5, 0.75])
        return {
            series: ColumnSummary(
                n,
                means[series],
                math.sqrt(sums_of_squares[series] / (n - 1)) if n > 1 else None,
                low,
                *quartiles[series],
                high,
            )
            for series, n, low, high, _ in stats
        }

    def describe(self) -> DataFrame:
        """Return count, mean, sample stddev, min, max and exact quartiles per numeric column."""
        stat_names = ["mean", "std_dev", "min_value", "q1", "median", "q3", "max_value"]
        summaries = [self.summaries.get(series) for series in range(len(self.columns))]
        rows = [
            (
                series,
                s.value_count if s else 0,
                *(getattr(s, name, None) for name in stat_names),
            )
            for series, s in enumerate(summaries)
        ]
        schema = ", ".join(
            ["value_count bigint", *(f"{name} double" for name in stat_names)]
        )
        return self._figures(schema, rows).drop("series")

    def histogram(self) -> DataFrame:
        """Count values in equal-width bins, keeping empty bins. The last bin includes the max."""
        schema = "low double, spread double, bins int"
        params = [
            (series, s.min_value, s.spread, s.bins)
            for series, s in self.summaries.items()
        ]
        bin_sql = (
            "int(least(floor(try_divide((value - low) * bins, spread)), bins - 1))"
        )
        counts_df = (
            self._beside(self.sorted_values.rows, schema, params)
            .groupBy("series", F.expr(f"{bin_sql} AS bin"))
            .agg(F.sum("copies").alias("copies"))
        )
        bin_indices = F.expr("explode(sequence(0, bins - 1))")
        bins_df = self._figures(schema, params).withColumn("bin", bin_indices)
        return bins_df.join(counts_df, ["series", "bin"], "left").selectExpr(
            *_NAME_COLUMNS,
            "bin",
            "low + bin * spread / bins AS lower_edge",
            "low + (bin + 1) * spread / bins AS upper_edge",
            "coalesce(copies, 0) AS value_count",
        )

    def density(self) -> DataFrame:
        """Compute the exact Gaussian KDE, both as a density and scaled to histogram counts."""
        non_constant = {series: s for series, s in self.summaries.items() if s.spread}
        kde_params = [
            (
                series,
                s.value_count,
                s.min_value,
                s.spread,
                _bandwidth(s.std_dev, s.value_count),
            )
            for series, s in non_constant.items()
        ]
        scales = [
            (series, s.value_count * s.spread / s.bins)
            for series, s in non_constant.items()
        ]
        density_df = self._kernel_sums(self.sorted_values.rows, kde_params).drop(
            *_NAME_COLUMNS
        )
        return self._beside(density_df, "scale double", scales).selectExpr(
            *_NAME_COLUMNS, "point", "x", "density", "density * scale AS scaled_count"
        )

    def approximate_density(self, bins_per_bandwidth: int = 32) -> DataFrame:
        """Compute a binned KDE in two passes, without sorting or shuffling individual values.

        Values are aggregated to their mean within bins much narrower than the bandwidth. Bin
        width is based on the bandwidth rather than the range, so an extreme value does not
        coarsen the bins.
        """
        by_series = self._values().groupBy("series")
        kde_params = [
            (series, n, low, high - low, _bandwidth(std_dev, n))
            for series, n, low, high, std_dev in by_series.agg(
                F.count("*"), F.min("value"), F.max("value"), F.stddev_samp("value")
            ).collect()
            if low < high
        ]
        binned_df = (
            self._beside(self._values(), _DENSITY_PARAMS_SCHEMA, kde_params)
            .groupBy(
                "series",
                F.expr(f"floor((value - low) / bandwidth * {bins_per_bandwidth})"),
            )
            .agg(F.avg("value").alias("value"), F.count("*").alias("copies"))
        )
        return self._kernel_sums(binned_df, kde_params).drop("series")

    def approximate_quantiles(
        self, percents: Sequence[int], accuracy: int = 10_000
    ) -> DataFrame:
        """Estimate quantiles in one pass with mergeable sketches (rank error <= 1 / `accuracy`)."""
        probabilities = [percent / 100 for percent in percents]
        by_series = self._values().groupBy("series")
        estimates_df = by_series.agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", probabilities, accuracy).alias("estimates"),
        )
        by_percent = F.map_from_arrays(F.lit(list(percents)), "estimates")
        return (
            self._beside(
                estimates_df, "", [(series,) for series in range(len(self.columns))]
            )
            .select(
                *_NAME_COLUMNS,
                "value_count",
                F.explode(by_percent).alias("percent", "estimate"),
            )
            .select(*_NAME_COLUMNS, "percent", "value_count", "estimate")
        )

    def box(self) -> DataFrame:
        """Return quartiles, fences, whiskers at the most extreme inliers, and outlier counts."""
        inlier_value = F.when(F.isnull("side"), F.col("value"))
        return (
            self._against_fences(self.sorted_values.rows)
            .groupBy(*_NAME_COLUMNS, "q1", "median", "q3", "lower_fence", "upper_fence")
            .agg(
                F.least(F.min(inlier_value), "q1").alias("lower_whisker"),
                F.greatest(F.max(inlier_value), "q3").alias("upper_whisker"),
                F.expr("sum(if(side = 'low', copies, 0)) AS low_outliers"),
                F.expr("sum(if(side = 'high', copies, 0)) AS high_outliers"),
            )
        )

    def outliers(self, key_columns: Mapping[str, str]) -> DataFrame:
        """Return each IQR outlier with its row key. `key_columns` maps each table to its key."""
        flagged_df = self._against_fences(self._values(key_columns))
        return flagged_df.filter("side IS NOT NULL").select(
            *_NAME_COLUMNS, "row_key", "value", "side"
        )

    def iterated_fences(self) -> DataFrame:
        """Remove outliers iteratively until none remain, and summarize the remaining values.

        The remaining values always form a contiguous range of the sorted values. Each iteration
        takes two small lookups for all columns together, and no scan of the data.
        """
        kept = {series: range(s.value_count) for series, s in self.summaries.items()}
        rounds = dict.fromkeys(kept, 0)
        pending = dict(kept)
        while pending:
            trimmed = self._within_fences(pending)
            pending = {
                series: ranks
                for series, ranks in trimmed.items()
                if ranks != kept[series]
            }
            kept.update(pending)
            for series in pending:
                rounds[series] += 1

        trim_stats = [
            (
                series,
                rounds[series],
                len(r),
                self.summaries[series].value_count - len(r),
                r.start,
            )
            for series, r in kept.items()
        ]
        schema = "rounds int, kept_count bigint, removed_count bigint, start bigint"
        return (
            self._beside(self.sorted_values.rows, schema, trim_stats)
            .filter("below >= start AND below < start + kept_count")
            .groupBy(*_NAME_COLUMNS, "rounds", "kept_count", "removed_count")
            .agg(
                F.min("value").alias("kept_min"),
                F.max("value").alias("kept_max"),
                F.expr("sum(value * copies) / sum(copies) AS kept_mean"),
            )
        )

    def _within_fences(self, rank_ranges: Mapping[int, range]) -> dict[int, range]:
        """Trim each rank range to the values within its own IQR fences."""
        bounds = {}
        for series, quartiles in self.sorted_values.quantiles(
            rank_ranges, [0.25, 0.75]
        ).items():
            lower, upper = iqr_fences(*quartiles)
            upper_exclusive = math.nextafter(upper + FENCE_TOLERANCE, math.inf)
            bounds[series] = (lower - FENCE_TOLERANCE, upper_exclusive)
        ranks = self.sorted_values.first_rank(
            (s, b) for s, pair in bounds.items() for b in pair
        )
        return {
            series: range(
                max(rank_range.start, ranks[series, bounds[series][0]]),
                min(
                    rank_range.stop,
                    ranks.get((series, bounds[series][1]), rank_range.stop),
                ),
            )
            for series, rank_range in rank_ranges.items()
        }

    def _values(self, key_columns: Mapping[str, str] | None = None) -> DataFrame:
        """Unpivot the numeric columns to one row per value, with the column index as `series`."""

        def unpivot(table: str, df: DataFrame) -> DataFrame:
            structs = [
                f"struct({series} AS series, {_finite_or_null_sql(name)} AS value)"
                for series, (source_table, name) in enumerate(self.columns)
                if source_table == table
            ]
            return df.selectExpr(
                f"string({quote_identifier(key_columns[table]) if key_columns else 'NULL'}) AS row_key",
                _inline_structs_sql(structs, "series int, value double"),
            )

        return union_by_name(itertools.starmap(unpivot, self.tables.items())).filter(
            "value IS NOT NULL"
        )

    def _figures(self, schema: str, rows: Iterable[Sequence]) -> DataFrame:
        """Build a DataFrame from `(series, *stats)` tuples, adding table and column names."""
        return literal_frame(
            self.spark,
            [(series, *self.columns[series], *stats) for series, *stats in rows],
            f"series int, table_name string, column_name string, {schema}".rstrip(", "),
        )

    def _beside(
        self, values_df: DataFrame, schema: str, rows: Iterable[Sequence]
    ) -> DataFrame:
        """Broadcast join one row of statistics per column onto that column's values."""
        return values_df.join(F.broadcast(self._figures(schema, rows)), "series")

    def _against_fences(self, values_df: DataFrame) -> DataFrame:
        box_stats = [
            (series, s.q1, s.median, s.q3, *iqr_fences(s.q1, s.q3))
            for series, s in self.summaries.items()
        ]
        schema = "q1 double, median double, q3 double, lower_fence double, upper_fence double"
        return self._beside(values_df, schema, box_stats).withColumn(
            "side", _outlier_side()
        )

    def _kernel_sums(
        self, values_df: DataFrame, kde_params: Sequence[Sequence]
    ) -> DataFrame:
        """Evaluate the density at each grid point, weighting each value by `copies`.

        A value contributes only to points within a cutoff radius. Its contribution beyond that
        is below the rounding error of the smallest density reported.
        """
        last_idx = GRID_POINTS - 1
        x_sql = f"low + point * spread / {last_idx}"
        radius_sql = (
            f"bandwidth * sqrt(2 * greatest(ln({1e17 / MIN_DENSITY}D / bandwidth), 0))"
        )
        sums_df = (
            self._beside(values_df, _DENSITY_PARAMS_SCHEMA, kde_params)
            .selectExpr(
                "*",
                f"int(greatest(floor((value - {radius_sql} - low) / spread * {last_idx}), 0)) AS first",
                f"int(least(ceil((value + {radius_sql} - low) / spread * {last_idx}), {last_idx})) AS last",
            )
            .selectExpr("*", "explode(sequence(first, last)) AS point")
            .groupBy("series", "point")
            .agg(
                F.expr(
                    f"sum(copies * exp(-pow(({x_sql} - value) / bandwidth, 2) / 2)) AS mass"
                )
            )
        )
        point_indices = F.expr(f"explode(sequence(0, {last_idx}))")
        grid_df = self._figures(_DENSITY_PARAMS_SCHEMA, kde_params).withColumn(
            "point", point_indices
        )
        density_sql = "mass / (n * bandwidth * sqrt(2 * pi()))"
        return grid_df.join(sums_df, ["series", "point"], "left").selectExpr(
            "series",
            *_NAME_COLUMNS,
            "point",
            f"{x_sql} AS x",
            f"if({density_sql} >= {MIN_DENSITY}D, {density_sql}, 0D) AS density",
        )


def _bandwidth(std_dev: float, count: int) -> float:
    """Compute the KDE bandwidth using Scott's rule."""
    return std_dev * count ** (-1 / 5)


def _outlier_side() -> Column:
    value = F.col("value")
    return F.when(value < F.col("lower_fence") - FENCE_TOLERANCE, "low").when(
        value > F.col("upper_fence") + FENCE_TOLERANCE, "high"
    )
