"""Exact ranks and quantiles for a small number of numeric series, each too large for one task."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillwright.operators.frames import union_by_name
from tillwright.operators.ranking import scan_in_order
from tillwright.session import checkpoint_table

# The code generated for a longer filter is too large for the JVM to compile.
_CONDITIONS_PER_FILTER = 24


class SortedValues:
    """A sorted, checkpointed frequency table of the non-null `value`s in each integer `series`.

    `rows` has one row per distinct value, with its frequency (`copies`), the next smaller value
    (`previous`), and exclusive (`below`) and inclusive (`through`) cumulative counts. The table is
    stored in value order, so a lookup by rank or value reads only the row groups that can match.
    """

    def __init__(self, values_df: DataFrame):
        counts_df = values_df.groupBy("series", "value").agg(
            F.count("*").alias("copies")
        )
        ranked_df = scan_in_order(
            counts_df,
            ["series"],
            ["value"],
            totals={"through": "copies"},
            previous={"previous": "value"},
        )
        self.rows = checkpoint_table(
            ranked_df.selectExpr("*", "through - copies AS below")
        )

    def at(self, ranks: Iterable[tuple[int, int]]) -> dict[tuple[int, int], float]:
        """Return the value at each `(series, rank)`, using zero-based ranks."""
        ranks = set(ranks)
        matches = self._find(
            f"series = {s} AND below <= {r} AND through > {r}" for s, r in ranks
        )
        return {
            (series, rank): row.value
            for series, rank in ranks
            for row in matches
            if row.series == series and row.below <= rank < row.through
        }

    def first_rank(
        self, bounds: Iterable[tuple[int, float]]
    ) -> dict[tuple[int, float], int]:
        """Return the rank of the first value >= `bound` for each `(series, bound)`, if one exists."""
        bounds = set(bounds)
        matches = self._find(
            f"series = {s} AND value >= {b!r}D AND (below = 0 OR previous < {b!r}D)"
            for s, b in bounds
        )
        return {
            (series, bound): row.below
            for series, bound in bounds
            for row in matches
            if row.series == series and row.value >= bound
            if row.below == 0 or row.previous < bound
        }

    def quantiles(
        self, rank_ranges: Mapping[int, range], probabilities: Sequence[float]
    ) -> dict[int, list[float]]:
        """Compute linearly interpolated quantiles of each series within its rank range."""
        positions = {
            series: [
                rank_range.start + p * (len(rank_range) - 1) for p in probabilities
            ]
            for series, rank_range in rank_ranges.items()
        }
        values = self.at(
            (series, round_fn(position))
            for series in rank_ranges
            for position in positions[series]
            for round_fn in (math.floor, math.ceil)
        )

        def interpolate(series: int, position: float) -> float:
            low = values[series, math.floor(position)]
            high = values[series, math.ceil(position)]
            return low + position % 1 * (high - low)

        return {
            series: [interpolate(series, position) for position in positions[series]]
            for series in rank_ranges
        }

    def _find(self, conditions: Iterable[str]) -> list[Row]:
        """Collect the rows matching any of the conditions, each of which matches at most one row."""
        conditions = sorted(conditions)
        filtered_dfs = [
            self.rows.filter(
                " OR ".join(conditions[start : start + _CONDITIONS_PER_FILTER])
            )
            for start in range(0, len(conditions), _CONDITIONS_PER_FILTER)
        ]
        return union_by_name(filtered_dfs).collect() if filtered_dfs else []
