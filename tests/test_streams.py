"""Tests that streams process each row exactly once, wherever they are interrupted."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import run_crosscheck_sql, assert_same_table, sorted_table_rows
from tests.shops import make_arrow_table, make_customer, order
from tillwright import jobs
from tillwright.plans.audit import AUDIT_TABLE
from tillwright.plans.silver import silver_customers, silver_load
from tillwright.sources.warehouse import Transaction, Warehouse
from tillwright.streaming import runner
from tillwright.streaming.live import start_live

STREAMING_JOBS = {
    name: job
    for name, job in jobs.discover_jobs().items()
    if name.startswith("stream_")
}


@pytest.fixture
def crashes(monkeypatch):
    """Crash a replay just after its first commit and just before the next, restarting each time."""
    commit = Transaction.commit
    replay = runner.replay
    commit_counter = count(1)
    failures = []

    def flaky_commit(tx):
        attempt = next(commit_counter)
        if attempt != 2:
            commit(tx)
        if attempt <= 2:
            raise InterruptedError

    def replay_with_restarts(spark, start, feeds, **options):
        def run_until_complete(**streams):
            query = start(**streams)
            try:
                query.awaitTermination()
            except StreamingQueryException as error:
                assert "InterruptedError" in str(error)
                failures.append(error)
                return run_until_complete(**streams)
            return query

        monkeypatch.setattr(Transaction, "commit", flaky_commit)
        replay(spark, run_until_complete, feeds, **options)

    monkeypatch.setattr(runner, "replay", replay_with_restarts)
    return failures


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_crashes_before_and_after_commit_do_not_change_result(
    spark, hostile_shop, crashes, name
):
    assert_same_table(
        STREAMING_JOBS[name](spark, hostile_shop),
        run_crosscheck_sql(hostile_shop, f"FROM {name}"),
    )
    assert len(crashes) == 2


def test_live_orders_are_routed_to_silver_audit_and_quarantine(
    spark, shop, target, tmp_path
):
    silver_customers(spark, shop(customers=[make_customer("C1")]), target)
    warehouse = Warehouse(spark, target)
    inbox = Path(tmp_path, "inbox", "orders")
    inbox.mkdir(parents=True)
    rows = [
        order("O1"),
        order("O2", total_amount="1e30"),
        order("O3", "C9"),
        order(" O1"),
        order("O2"),
        order("O3"),
        order(None),
    ]
    sheet = make_arrow_table("orders", rows)
    for i, batch in enumerate([sheet[:3], sheet[3:]]):
        pq.write_table(batch, inbox / f"{i}.parquet")
        start_live(warehouse, "order_validation", str(inbox.parent)).awaitTermination()

    assert sorted_table_rows(warehouse.read("silver.orders").select("order_id")) == [
        ("O1",),
        ("O2",),
    ]
    assert sorted_table_rows(warehouse.read("quarantine.orders").drop("cells")) == [
        (2, "over limit"),
        (4, "repeated key"),
        (6, "repeated key"),
    ]
    audit_rows = sorted_table_rows(warehouse.read(AUDIT_TABLE)["id", "reason"])
    assert [reason for _, reason in audit_rows] == [
        "Invalid customer_id FK",
        "NULL order_id",
    ]


def test_live_orders_are_deduplicated_against_batch_loaded_orders(
    spark, shop, target, tmp_path
):
    existing_orders = [order("O1 "), order("O2", total_amount="0")]
    silver_load(
        spark, shop(customers=[make_customer("C1")], orders=existing_orders), target
    )
    warehouse = Warehouse(spark, target)
    inbox = Path(tmp_path, "inbox", "orders")
    inbox.mkdir(parents=True)
    pq.write_table(
        make_arrow_table("orders", map(order, ["O1", "O2", "O3"])), inbox / "0.parquet"
    )
    query = start_live(warehouse, "order_validation", str(inbox.parent))
    query.awaitTermination()

    assert sorted_table_rows(warehouse.read("silver.orders").select("order_id")) == [
        ("O1",),
        ("O3",),
    ]
    assert [row[1] for row in sorted_table_rows(warehouse.read("bronze.orders"))] == [
        "O1 ",
        "O2",
        "O3",
    ]
    assert (
        warehouse.read("quarantine.orders").filter("reason = 'repeated key'").count()
        == 2
    )
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics


def test_backlog_is_processed_in_multiple_micro_batches(spark, target, tmp_path):
    Path(tmp_path, "inbox").mkdir()
    for i in range(3):
        pq.write_table(
            make_arrow_table("orders", [order("O1")]), f"{tmp_path}/inbox/{i}.parquet"
        )
    warehouse = Warehouse(spark, target)
    stream = runner.read_inbox(
        spark, f"{tmp_path}/inbox", "order_id string", batch_bytes=1
    )
    query = runner.start_stream(
        warehouse, "copy", stream, lambda tx, batch_df: tx.append("t.a", batch_df)
    )
    query.awaitTermination()
    assert (warehouse.snapshot().version, warehouse.read("t.a").count()) == (3, 3)
