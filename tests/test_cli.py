"""Test the CLI end to end, from generated worksheets to reports."""

from tests.shops import make_customer
from tillwright.cli import main


def test_rejected_load_and_missing_layer_exit_with_error(spark, shop, target, caplog):
    source = shop(customers=[make_customer("C1"), make_customer("C1")])
    assert main(["bronze", source, target, "--strict"]) == 1
    assert "customers has 1 bad rows (row 2: repeated key)" in caplog.text
    assert main(["run", "bronze_load_strict", source]) == 1
    assert main(["silver", target]) == 1
    assert main(["apply-edits", source, target]) == 1


def test_dashboard_filters_override_saved_slices(spark, shop, target):
    source = shop(
        customers=[make_customer("C1"), make_customer("C2", city="Elsewhere")]
    )
    filters = ["--cities", "Ashby", "Nowhere", "--years", "2020"]
    assert (
        main(["run", "dashboard_new_customers", source, *filters, "--output", target])
        == 0
    )
    assert spark.read.parquet(target).first().new_customers == 1
    assert main(["run", "key_violations", source, *filters]) == 1


def test_jobs_are_listed_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "Replace the customer aggregate" in capsys.readouterr().out
