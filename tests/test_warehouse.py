"""Tests for atomic commits, appends and merges."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import sorted_table_rows
from tillwright.operators.frames import literal_frame
from tillwright.session import scratch_folder, shared_folder
from tillwright.sources.files import Folder, temporary_folder
from tillwright.sources.warehouse import MAX_PATCHES, MissingTableError, Warehouse


@pytest.fixture
def warehouse(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.publish("t.a", spark.range(100).selectExpr("id", "'old' AS label"))
    return warehouse


def test_changes_are_isolated_until_commit(spark, warehouse):
    initial_snapshot = warehouse.snapshot()
    with warehouse.transaction() as tx:
        tx.replace("t.a", spark.range(1))
        tx.replace("t.b", spark.range(2))
        assert tx.read("t.a").count() == 1
        assert list(warehouse.snapshot().tables) == ["t.a"]
        assert warehouse.read("t.a").count() == 100
    assert [sorted_table_rows(warehouse.read(name)) for name in ("t.a", "t.b")] == [
        [(0,)],
        [(0,), (1,)],
    ]
    assert initial_snapshot.read("t.a").count() == 100


def test_failed_transaction_leaves_only_an_orphaned_folder(spark, warehouse):
    with pytest.raises(InterruptedError), warehouse.transaction() as tx:
        tx.replace("t.b", spark.range(1))
        raise InterruptedError
    with pytest.raises(MissingTableError):
        warehouse.read("t.b")
    (orphaned_folder,) = warehouse.snapshot().unlisted_folders()
    assert Path(orphaned_folder).name.startswith("t.b-")


def test_second_concurrent_commit_fails(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction() as tx:
        tx.replace("t.a", spark.range(1))
        warehouse.publish("t.a", spark.range(2))
    assert warehouse.read("t.a").count() == 2


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.append(
            "t.a", literal_frame(spark, [("new", 100)], "label string, id bigint")
        )
        with pytest.raises(ValueError, match="has the columns"):
            tx.append(
                "t.a", literal_frame(spark, [(101, "new")], "id bigint, other string")
            )
    assert sorted_table_rows(warehouse.read("t.a"))[-2:] == [(99, "old"), (100, "new")]


def test_merges_match_dict_updates_before_and_after_compaction(spark, warehouse):
    expected = dict.fromkeys(range(100), "old")
    for step in range(MAX_PATCHES + 2):
        changes = [(step, f"back {step}"), (step + 1, None), (500, f"new {step}")]
        changes_df = literal_frame(spark, changes, "id bigint, label string")
        with warehouse.transaction() as tx:
            tx.merge("t.a", changes_df, "id", remove=F.isnull("label"))
        expected.update(changes)
        assert sorted_table_rows(warehouse.read("t.a")) == [
            row for row in expected.items() if row[1]
        ]
    assert len(warehouse.snapshot().tables["t.a"].patches) == 2


def test_small_merges_defer_table_rewrite_until_threshold(spark, warehouse):
    base_parts = warehouse.snapshot().tables["t.a"].parts
    with warehouse.transaction() as tx:
        for key in range(50):
            tx.merge(
                "t.a",
                literal_frame(spark, [(key, "new")], "id bigint, label string"),
                "id",
            )
            assert len(tx.tables["t.a"].patches) <= MAX_PATCHES
        assert tx.tables["t.a"].parts == base_parts
        assert [label for _, label in sorted_table_rows(tx.read("t.a"))] == [
            "new"
        ] * 50 + ["old"] * 50
        tx.merge(
            "t.a", literal_frame(spark, [(50, "new")], "id bigint, label string"), "id"
        )
        assert tx.tables["t.a"].parts != base_parts and not tx.tables["t.a"].patches


def test_latest_commit_is_found_without_linear_scan(spark, target, monkeypatch):
    Path(target, "_commits").mkdir(parents=True)
    for version in range(1, 1_001):
        Path(target, "_commits", f"{version:012d}.json").write_text("{}")
    exists, probes = Folder.exists, []
    monkeypatch.setattr(
        Folder, "exists", lambda *args: probes.append(args) or exists(*args)
    )
    assert Warehouse(spark, target).snapshot().version == 1_000
    assert len(probes) < 40


def test_row_appended_after_key_deletion_is_visible(spark, warehouse):
    df = literal_frame(spark, [(0, "again")], "id bigint, label string")
    with warehouse.transaction() as tx:
        tx.merge("t.a", df, "id", remove=F.lit(True))
        tx.append("t.a", df)
    assert sorted_table_rows(warehouse.read("t.a"))[:2] == [(0, "again"), (1, "old")]


def test_small_parts_are_compacted_without_rewriting_large_part(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tillwright.sources.warehouse.MAX_PARTS", 3)
    (large_part,) = warehouse.snapshot().tables["t.a"].parts
    with warehouse.transaction() as tx:
        for key in range(100, 106):
            tx.append(
                "t.a", literal_frame(spark, [(key, "new")], "id bigint, label string")
            )
            tx.combine_small_parts("t.a")
    assert large_part in tx.tables["t.a"].parts
    assert len(tx.tables["t.a"].parts) == 3
    assert [key for key, _ in sorted_table_rows(warehouse.read("t.a"))] == list(
        range(106)
    )


def test_temporary_folder_is_deleted_without_affecting_siblings(spark):
    sibling_df = Warehouse(spark).publish("t.a", spark.range(1))
    with temporary_folder(spark) as path:
        Folder(spark, path).create_text("note", "text")
    assert not Folder(spark, path).exists("")
    assert sibling_df.count() == 1


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = scratch_folder(spark, "test")
    second = scratch_folder(spark, "test")
    assert first != second
    assert first.startswith(
        spark.conf.get("spark.checkpoint.dir", None) or shared_folder(spark)
    )
