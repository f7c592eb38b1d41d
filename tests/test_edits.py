"""Tests for applying CDC feeds to stored tables: full, incremental and repeated loads."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import shops
from tests.helpers import run_crosscheck_sql, assert_same_table, sorted_table_rows
from tests.shops import make_customer, make_edit, order
from tillwright.plans.audit import AUDIT_TABLE
from tillwright.plans.change_feed import store_change_feed
from tillwright.plans.history import customer_history
from tillwright.plans.release import quarantine_release
from tillwright.plans.silver import silver_load
from tillwright.schemas import SHEETS
from tillwright.sources.warehouse import Transaction, Warehouse


@pytest.fixture
def half_the_edits(shop):
    tables = shops.make_fuzzed_tables(seed=7)
    partial_feeds = {
        feed: tables[feed][::2] for feed in ("order_edits", "customer_edits")
    }
    return shop(**{**tables, **partial_feeds})


@pytest.mark.parametrize("job", [customer_history])
def test_incremental_load_matches_full_load_and_is_idempotent(
    spark, half_the_edits, hostile_shop, target, job
):
    expected = run_crosscheck_sql(hostile_shop, f"FROM {job.__name__}")
    job(spark, half_the_edits, target)
    for _ in range(2):
        assert_same_table(job(spark, hostile_shop, target), expected)


def test_history_has_one_version_per_contiguous_unchanged_period(spark, shop):
    edits = [
        make_edit(1, make_customer("C1", email="changes@nothing.example")),
        make_edit(2, make_customer("C1", city="Overruled")),
        make_edit(2, make_customer("C1", city=None, age=None)),
        make_edit(3, make_customer("C1"), "delete"),
        make_edit(4, make_customer("C1", city=None, age=None)),
    ]
    edit_times = [None, *(datetime(2025, 9, day) for day in range(1, 5))]
    source = shop(customers=[make_customer("C1")], customer_edits=edits)
    assert sorted_table_rows(customer_history(spark, source)) == [
        ("C1", 1, "Ashby", 30, None, edit_times[2]),
        ("C1", 2, None, None, edit_times[2], edit_times[3]),
        ("C1", 3, None, None, edit_times[4], None),
    ]


def test_merging_change_feed_into_old_snapshot_reproduces_new_snapshot(
    spark, shop, target
):
    sources = [
        shop(
            customers=[
                make_customer("C1"),
                make_customer("C2"),
                make_customer("C3", age=None),
            ],
            orders=[order("O1"), order("O2", "C2")],
        ),
        shop(
            customers=[
                make_customer(" C3", age=" "),
                make_customer("C1", city="ashby", age=None),
            ],
            orders=[order("O1", total_amount="10.00"), order("O2", "C2"), order("O3")],
        ),
    ]
    warehouse = Warehouse(spark, target)
    snapshots = []
    for source in sources:
        silver_load(spark, source, target)
        snapshots.append(Transaction(warehouse))
    earlier, later = snapshots
    assert sorted_table_rows(store_change_feed(earlier, later, warehouse)) == [
        ("customers", "C1", "update", "city,age"),
        ("customers", "C2", "delete", None),
        ("orders", "O2", "delete", None),
        ("orders", "O3", "insert", None),
    ]
    for name, sheet in SHEETS.items():
        changes_df = warehouse.read(f"changes.{name}")
        earlier.merge(
            f"silver.{name}", changes_df, sheet.key, remove=F.col("change") == "delete"
        )
        assert_same_table(earlier.read(f"silver.{name}"), later.read(f"silver.{name}"))
    assert store_change_feed(earlier, later, warehouse).isEmpty()
