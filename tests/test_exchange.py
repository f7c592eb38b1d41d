"""Tests for reading and writing CSV directories and ingesting CSV exports stored in table rows."""

import csv
from pathlib import Path

import pytest

from tests.helpers import (
    run_crosscheck_sql,
    assert_same_table,
    sorted_table_rows,
    settings,
)
from tests.shops import make_customer, make_payment, write_input_tables
from tillwright.operators.coercion import HeaderError
from tillwright.operators.frames import literal_frame
from tillwright.plans import bronze, export_files
from tillwright.reports.profiles import eda_report
from tillwright.schemas import PAYMENTS, SHEETS
from tillwright.sources.csv_files import read_csv, read_sheet_csv, write_csv
from tillwright.sources.csv_records import CsvFormatError
from tillwright.sources.warehouse import Warehouse

# Synthetic values that exercise CSV quoting, escaping and encoding.
EDGE_CASE_VALUES = [
    *("a,b", '"', '""x', "\\", '\\"', "\\N", "#1"),
    *("a\rb", "a\r\nb", "\n", " padded ", "Zoë", None),
]
HEADER = "payment_id,paymnt_date,refund_flag"


def read_with_python(directory) -> list[list[str]]:
    records = []
    for path in Path(directory).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += list(csv.reader(file))[1:]
    return records


def test_csv_round_trips_with_spark_and_python_readers(spark, target):
    df = literal_frame(
        spark,
        zip(EDGE_CASE_VALUES, EDGE_CASE_VALUES[::-1], strict=True),
        "a string, b string",
    )
    write_csv(df, target)
    assert_same_table(read_csv(spark, target, df.schema), df)
    assert sorted(read_with_python(target)) == [
        [a or "", b or ""] for a, b in sorted_table_rows(df)
    ]


def test_bronze_load_normalizes_csv_header_order_case_and_whitespace(
    spark, hostile_shop, tmp_path
):
    for name in SHEETS:
        sheet = run_crosscheck_sql(hostile_shop, f"FROM sheet_{name}")
        (tmp_path / name).mkdir()
        for file_index in range(3):
            columns = sheet.column_names[file_index:] + sheet.column_names[:file_index]
            path = tmp_path / name / f"part {file_index}.csv"
            with path.open("w", newline="", encoding="utf-8") as file:
                writer = csv.writer(file, lineterminator="\n", quoting=csv.QUOTE_ALL)
                writer.writerow(" " * file_index + column.title() for column in columns)
                writer.writerows(
                    map(row.get, columns) for row in sheet.to_pylist()[file_index::3]
                )
    warehouse = Warehouse(spark)
    bronze.bronze_load(spark, str(tmp_path), warehouse.folder.root)
    for name in SHEETS:
        expected = run_crosscheck_sql(hostile_shop, f"FROM bronze_{name}")
        assert_same_table(warehouse.read(f"bronze.{name}"), expected)


def test_rows_without_sheet_row_are_numbered_by_file_name_and_position(spark, tmp_path):
    (tmp_path / "payments").mkdir()
    (tmp_path / "payments" / "a.csv").write_text(f"{HEADER}\nY1,,1\nY1,,0\n")
    (tmp_path / "payments" / "b.csv").write_text(
        f"{HEADER}\nY2,,1\n" + "Y1,,0\nY2,,0\n" * 99
    )
    bronze_df = bronze.bronze_payments(spark, str(tmp_path))
    assert sorted_table_rows(bronze_df["payment_id", "refund_flag"]) == [
        ("Y1", True),
        ("Y2", True),
    ]


def test_reads_csv_with_bom_and_crlf_line_endings(spark, tmp_path):
    text = f'sheet_row,{HEADER}\r\n7,"a\r\nb",,1\r\n'
    (tmp_path / "a.csv").write_bytes(text.encode("utf-8-sig"))
    raw_df = read_sheet_csv(spark, str(tmp_path), PAYMENTS)
    assert sorted_table_rows(raw_df) == [(7, "a\r\nb", None, None, None, None, "1")]


# Synthetic CSV files, each intentionally malformed.
MALFORMED_FILES = {
    "unknown column": f"{HEADER},note\nY1,,,x\n",
    "no header": "Y1,,\n",
    "header after a record": f"Y1,,\n{HEADER}\nY2,,\n",
    "quote never closed": f'{HEADER}\nY1,,"1\nY2,,\nY3,,\n',
    "stray quotes": f'{HEADER}\nY"1,,\nY2,,\nY"3,,\n',
    "surplus after an empty field": f"{HEADER}\nY1,,1,,LOST,LOST2\n",
    "empty surplus": f"{HEADER}\nY1,,1,\n",
    "cut off": f"{HEADER}\nY1,,\nY2,2021-0",
    "blank position": f"sheet_row,{HEADER}\n1,Y1,,\n,Y1,,\n",
    "repeated position": f"sheet_row,{HEADER}\n1,Y1,,\n1,Y1,,\n",
    "other encoding": f"{HEADER}\nYé,,\n",
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    warehouse = Warehouse(spark)
    source = write_input_tables(
        tmp_path_factory.mktemp("shop"), payments=[make_payment("Y0")]
    )
    bronze.bronze_payments(spark, source, warehouse.folder.root)
    return warehouse


@pytest.mark.parametrize("fault", MALFORMED_FILES)
def test_malformed_csv_fails_load_with_file_name_in_error(
    spark, tmp_path, loaded, fault
):
    (tmp_path / "payments.csv").write_bytes(MALFORMED_FILES[fault].encode("latin-1"))
    with pytest.raises((HeaderError, CsvFormatError), match="payments.csv"):
        bronze.bronze_payments(spark, str(tmp_path), loaded.folder.root)
    assert loaded.snapshot().version == 1


def test_csv_split_across_partitions_preserves_values_and_row_order(spark, tmp_path):
    values = [*EDGE_CASE_VALUES, '"\n' * 300, "\r\n\r\n"] * 5
    with (tmp_path / "a.csv").open("w", newline="", encoding="utf-8") as file:
        records = ([value, None, index] for index, value in enumerate(values))
        csv.writer(file).writerows([[], HEADER.split(","), *records, []])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        raw_df = read_sheet_csv(spark, str(tmp_path), PAYMENTS)
    assert sorted_table_rows(raw_df["sheet_row", "payment_id"]) == list(
        enumerate(values, 1)
    )


def test_validates_export_files_and_quarantines_invalid_data(
    spark, shop, target, caplog
):
    expected = {
        f'{HEADER}\r\n\r\n"Y""\n1",,1\nY2,,': ("ok", 2),
        "Refund_Flag, PAYMENT_ID ,paymnt_date\n0, Y2,\n0,Y0123456789,\n": ("ok", 2),
        f"{HEADER}\n"
        + '"'
        + 'x""' * 100_000
        + '",,\n'
        + ",,\n" * 50_000: ("ok", 50_001),
        "\n": ("empty", 0),
        "no,header\n": ("empty", 0),
        f'{HEADER}\nY"3,,\n': ("malformed", None),
        f'{HEADER}\n"Y3" ,,\n': ("malformed", None),
        f"{HEADER}\nY3,,\rY4,,": ("malformed", None),
        f"{HEADER}\nY3,\n": ("malformed", None),
        "payment_id,paymnt_date\nY3,\n": ("bad header", 1),
    }
    source = shop(
        export_files=[{"sheet_name": "payments", "content": text} for text in expected]
    )
    check_results = sorted_table_rows(export_files.export_file_check(spark, source))
    assert [row[2:] for row in check_results] == list(expected.values())

    export_files.export_file_ingest(spark, source, target)
    snapshot = Warehouse(spark, target).snapshot()
    ingested_df = snapshot.read("ingested.payments").filter("payment_id IS NOT NULL")
    assert sorted_table_rows(ingested_df["payment_id", "refund_flag"]) == [
        ('Y"\n1', True),
        ("Y2", False),
    ]
    assert sorted_table_rows(
        snapshot.read("quarantine.ingested_payments").drop("cells")
    ) == [
        (2, 1, "repeated key"),
        (2, 2, "over limit"),
        (3, 1, "over limit"),
    ]
    assert snapshot.read("quarantine.ingested_files").count() == 5
    assert "2 export files are empty" in caplog.text


def test_profiling_does_not_infer_text_as_numeric_and_preserves_keys(
    spark, shop, target
):
    raw_values = [("1D", "1"), ("2F", "2"), ("3d", "3"), ("4", "5000"), ("5", "4")]
    customers = [
        make_customer(f"00{index}", city=city, loyalty_points=points)
        for index, (city, points) in enumerate(raw_values, 1)
    ]
    report_df = eda_report(spark, shop(customers=customers), target)
    is_numeric = dict(sorted_table_rows(report_df["column_name", "is_numeric"]))
    assert [is_numeric[name] for name in ("city", "signup_date", "age")] == [
        False,
        False,
        True,
    ]
    outliers_df = Warehouse(spark, target).read("profile.outliers")
    assert sorted_table_rows(outliers_df["column_name", "row_key"]) == [
        ("loyalty_points", "004")
    ]
