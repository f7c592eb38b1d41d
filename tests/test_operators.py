"""Tests comparing generic operators with brute-force results on data with skewed keys and nulls."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_table, sorted_table_rows
from tillwright.operators.components import connected_components
from tillwright.operators.cooccurrence import distinct_baskets, pair_counts
from tillwright.operators.date_guessing import infer_dates
from tillwright.operators.frames import literal_frame, repeat_rows
from tillwright.operators.joins import lookup_join
from tillwright.operators.ranking import scan_in_order


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("salt_by", "find_hot_keys"), [(None, False), (None, True), ("id", True)]
)
def test_lookup_join_matches_native_join(spark, how, salt_by, find_hot_keys):
    df = spark.range(9000).selectExpr(
        "nullif(if(id % 4 > 0, id % 4, id % 50), 3) AS key", "id"
    )
    labels = [(1, "hot"), (1, "hot again"), (8, "rare"), (None, "null")]
    lookup_df = literal_frame(spark, labels, "key bigint, label string")
    joined_df = lookup_join(
        df, lookup_df, "key", how, salt_by=salt_by, find_hot_keys=find_hot_keys
    )
    assert_same_table(joined_df, df.join(lookup_df, "key", how))


@pytest.mark.parametrize("group", [["g"], []])
def test_scan_in_order_matches_native_window_functions(spark, group):
    df = spark.range(3000).selectExpr(
        "CASE WHEN id % 10 < 6 THEN 5 WHEN id % 10 < 9 THEN NULL ELSE id % 97 END AS g",
        "xxhash64(id) AS at",
        "id",
        "if(id % 2 = 0, NULL, string(id)) AS label",
    )
    window = Window.partitionBy(*group).orderBy(F.desc("at"))
    expected_df = df.withColumns(
        {
            "total": F.sum("id").over(window),
            "before": F.lag("label").over(window),
            "after": F.lead("label").over(window),
        }
    )
    actual_df = scan_in_order(
        df,
        group,
        [F.desc("at")],
        totals={"total": "id"},
        previous={"before": "label"},
        following={"after": "label"},
    )
    assert_same_table(actual_df, expected_df)


def test_repeat_rows_numbers_copies_across_chunks(spark):
    df = literal_frame(spark, [(1,), (4,), (9,)], "times bigint")
    expected = [
        (times, copy_index + 1) for times in (1, 4, 9) for copy_index in range(times)
    ]
    assert sorted_table_rows(repeat_rows(df, "times", chunk=4)) == expected


def test_connected_components_handles_chain_star_and_cycle_graphs(spark):
    chain = range(1000)
    star = range(1000, 1500)
    cycle = [2000, 2001, 2002]
    edges = [
        *itertools.pairwise(chain),
        *((star[-1], leaf) for leaf in star),
        *itertools.permutations(cycle, 2),
    ]
    nodes_by_component = defaultdict(list)
    for row in connected_components(
        literal_frame(spark, edges, "a int, b int")
    ).collect():
        nodes_by_component[row.component].append(row.node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(chain),
        list(star),
        cycle,
    ]


@pytest.mark.parametrize("tile", [3, 128])
def test_pair_counts_are_independent_of_tile_size(spark, tile):
    rng = random.Random(3)
    baskets = {
        owner: rng.choices(range(20), k=rng.randint(1, 5)) for owner in range(200)
    }
    baskets[0] = list(range(20))
    rows = [(owner, item) for owner, items in baskets.items() for item in items]
    baskets_df = distinct_baskets(
        literal_frame(spark, rows, "owner int, item int"), "owner", "item"
    )
    expected = Counter(
        pair
        for items in baskets.values()
        for pair in itertools.combinations(sorted(set(items)), 2)
    )
    assert {
        (a, b): count
        for a, b, count in sorted_table_rows(pair_counts(baskets_df, tile))
    } == expected


def test_infer_dates_resolves_ambiguity_from_formats_in_same_column(spark):
    expected = {
        ("us", "12/25/2020"): (date(2020, 12, 25), "month_first", "declared"),
        ("us", "1-31-2021"): (date(2021, 1, 31), "month_first", "recovered"),
        ("us", "March 3rd, 2021 4:05 PM"): (
            date(2021, 3, 3),
            "month_first",
            "recovered",
        ),
        ("us", "31/12/2020"): (date(2020, 12, 31), "day_first", "recovered"),
        ("us", "5/6/21"): (date(2021, 5, 6), "month_first", "ambiguous"),
        ("eu", "13.04.2019"): (date(2019, 4, 13), "day_first", "recovered"),
        ("eu", "7 Sept 99"): (date(1999, 9, 7), "day_first", "recovered"),
        ("eu", "20210203"): (date(2021, 2, 3), "year_first", "recovered"),
        ("eu", "5/6/21"): (date(2021, 6, 5), "day_first", "ambiguous"),
        ("eu", "2022-06"): (None, None, "unreadable"),
        ("eu", "30.02.2021"): (None, None, "unreadable"),
        ("eu", "not so soon"): (None, None, "unreadable"),
        ("eu", "12 junk 2020"): (None, None, "unreadable"),
        ("eu", "3 Marbles 21"): (None, None, "unreadable"),
        ("iso", "2021-01-11"): (date(2021, 1, 11), "year_first", "declared"),
        ("iso", "2021-01-12"): (date(2021, 1, 12), "year_first", "declared"),
        ("iso", "2021-01-13"): (date(2021, 1, 13), "year_first", "declared"),
        ("iso", "12/25/2020"): (date(2020, 12, 25), "month_first", "declared"),
        ("iso", "11/12/21"): (date(2021, 11, 12), "month_first", "ambiguous"),
        ("iso", "25.12.2020"): (date(2020, 12, 25), "day_first", "recovered"),
        ("iso", "26.12.2020"): (date(2020, 12, 26), "day_first", "recovered"),
        ("iso", "11.12.21"): (date(2021, 12, 11), "day_first", "ambiguous"),
    }
    df = literal_frame(spark, expected, "sheet string, cell string")
    assert {
        row[:2]: row[2:]
        for row in sorted_table_rows(infer_dates(df, ["sheet"], "cell"))
    } == expected
