"""Mix sources to target weights on a low-discrepancy schedule, using only built-in functions.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count.
Slot k is assigned to the source whose cumulative share interval contains the golden-ratio point
{k / phi}, and a source's n-th slot holds its n-th block. This keeps every contiguous range of the
mix close to the target proportions, not just the mix as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.frames import (
    document_key,
    prepare_hash_join_side,
    materialize_and_cleanup,
)
from tillwright.operators.frames import repeat_rows
from tillwright.operators.joins import lookup_join, annotate_hot_keys
from tillwright.operators.ranking import scan_in_order

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# 1 / phi in fixed point, scaled by 2^62. Integer arithmetic avoids floating-point drift.
_TURN, _GOLDEN_STEP = 1 << 62, 2850178704830799621

WeightFunction = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that assigns weights by source name. Unlisted sources get weight 0."""
    weight = F.lit(0.0)
    for name, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(name), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(pattern: Sequence[float]) -> WeightFunction:
    """Return a function that cycles `pattern` over the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = scan_in_order(sources, [], ["source_key"], totals={"place": F.lit(1)})
        weights = F.lit([float(weight) for weight in pattern])
        weight = weights[((F.col("place") - 1) % len(pattern)).cast("int")]
        return ranked.withColumn("weight", weight).drop("place")

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix. Contains no document text.

    `sources` has each source's `source_size`, `weight` and `target` word count. `pieces` is the
    schedule: ordered by `slot` and `slot_offset`, each row selects `n_words` words from document
    `doc`, starting at `first_word`. Slot numbers may have gaps.
    """

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's `doc`, `size`, source stats and sampled word count (`taken`)."""
        sampled_words = self.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
        rows = self.sizes.join(sampled_words, "row", "left").fillna(0, ["taken"])
        sources = self.sources.select("source_key", "source_size", "target")
        return lookup_join(rows, sources, "source_key", "inner", salt_by="row").select(
            "doc", "source", "size", "source_size", "target", "taken"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs`, each repeated as many times as it is sampled.

        Texts are never truncated: the document that crosses a source's quota is included if at
        least half of it is sampled. Duplicate rows get the mean of their repeat counts.
        """
        n_repeats = (
            F.round(F.try_divide(F.sum("taken"), F.sum("size")))
            .cast("int")
            .alias("times")
        )
        counts = self.usage().groupBy("doc").agg(n_repeats)
        repeated_keys = prepare_hash_join_side(
            counts.select(F.explode(F.array_repeat("doc", "times")).alias("doc"))
        )
        return docs.join(
            repeated_keys, document_key(docs) == repeated_keys["doc"]
        ).select(docs["*"])


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `docs` by `source`, with a budget of `budget_share` times the total word count.

    `weight_fn` adds a `weight` column to the sources table. Each source is capped at `max_epochs`
    times its size, and the excess is redistributed to the others by weight. Each source contributes
    its target, rounded to the nearest word, and is sampled without replacement within each epoch.

    Null is treated as a separate source. Null and empty texts have size 0 and are never sampled.
    Duplicate rows are separate documents. The mix is deterministic for the same rows and `seed`.
    """
    source = F.col("source").cast("string")
    sizes = docs.select(
        document_key(docs).alias("doc"),
        F.monotonically_increasing_id().alias("row"),
        source.alias("source"),
        F.coalesce(F.concat(F.lit("0"), source), F.lit("1")).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
    )
    sizes = annotate_hot_keys(materialize_and_cleanup(sizes), ["source_key"])
    source_sizes = sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = _with_targets(
        materialize_and_cleanup(weight_fn(source_sizes)), budget_share, max_epochs
    )
    quotas = sources.select(
        "source_key", "source_size", F.round("target").cast("long").alias("quota")
    ).filter("quota > 0")
    pieces = _split_into_pieces(sizes, quotas, block_words, seed)
    scheduled = pieces.join(
        _schedule_blocks(quotas, block_words), ["source_key", "block"]
    )
    return MixPlan(sizes, sources, scheduled)


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling, adding `target` = min(cap, level * weight).

    Sources reach their caps in order of cap / weight. Assuming only the first i are capped gives
    a lower bound on the level that is exact for some i, so the level is the maximum over all i.
    """
    cap = F.col("source_size") * max_epochs
    has_weight = F.col("weight") > 0
    total_words, total_cap = sources.agg(
        F.sum("source_size"), F.sum(F.when(has_weight, cap))
    ).first()
    uncapped_totals = scan_in_order(
        sources.filter(has_weight),
        [],
        [(cap / F.col("weight")).desc(), "source_key"],
        totals={"free_caps": cap, "free_weight": "weight"},
    )
    remaining_budget = F.lit(budget_share * (total_words or 0)) - (
        F.lit(total_cap or 0) - F.col("free_caps")
    )
    level = (
        uncapped_totals.agg(F.max(remaining_budget / F.col("free_weight"))).first()[0]
        or 0.0
    )
    allocation = F.when(has_weight, F.col("weight") * level).otherwise(0.0)
    return sources.withColumn("target", F.least(cap.cast("double"), allocation))


def _schedule_blocks(quotas: DataFrame, block_words: int) -> DataFrame:
    """Assign a `slot` to each `block` of each source.

    The unit interval has one cell per block. Gaps between m golden-ratio points are below 2 / m,
    so using twice as many points as cells guarantees enough slots for even the smallest source.
    """
    block_counts = quotas.select(
        "source_key",
        F.expr(f"(quota + {block_words - 1}) DIV {block_words}").alias("n_blocks"),
    )
    n_cells = block_counts.agg(F.sum("n_blocks")).first()[0] or 0
    cumulative = scan_in_order(
        block_counts, [], ["source_key"], totals={"last_cell": "n_blocks"}
    )
    cells = repeat_rows(cumulative, "n_blocks").selectExpr(
        "source_key", "last_cell - copy AS cell"
    )
    point_expr = f"(CAST(id + 1 AS DECIMAL(18)) * {_GOLDEN_STEP}BD) % {_TURN}BD"
    slots = quotas.sparkSession.range(2 * n_cells).selectExpr(
        "id AS slot", f"({point_expr}) * {n_cells}BD DIV {_TURN}BD AS cell"
    )
    source_slots = slots.join(cells, "cell").drop("cell")
    ranked = scan_in_order(
        source_slots, ["source_key"], ["slot"], totals={"rank": F.lit(1)}
    )
    return ranked.selectExpr("source_key", "rank - 1 AS block", "slot")


def _split_into_pieces(
    sizes: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota and split at block boundaries."""
    epochs = F.expr("explode(sequence(0L, (quota - 1) DIV source_size))")
    rows = lookup_join(
        sizes.filter("size > 0"), quotas, "source_key", "inner", salt_by="row"
    )
    with_offsets = scan_in_order(
        rows.withColumn("epoch", epochs),
        ["source_key"],
        ["epoch", F.xxhash64(F.lit(seed), "epoch", "doc"), "doc", "row"],
        totals={"end": "size"},
    )
    spans = with_offsets.withColumns(
        {"start": F.col("end") - F.col("size"), "end": F.least("end", "quota")}
    ).filter("start < end")
    blocks = F.expr(
        f"explode(sequence(start DIV {block_words}, (end - 1) DIV {block_words}))"
    )
    block_start = F.col("block") * block_words
    piece_start = F.greatest("start", block_start)
    return spans.withColumn("block", blocks).select(
        "source_key",
        "block",
        "source",
        "doc",
        "row",
        "epoch",
        (piece_start - block_start).alias("slot_offset"),
        (piece_start - F.col("start")).alias("first_word"),
        (F.least("end", block_start + block_words) - piece_start).alias("n_words"),
    )
