"""Generate the five worksheets at any scale, with foreign keys and a share of invalid rows.

Every cell is a deterministic function of the seed, table, row number and column, so the output is
independent of partitioning and retries. Child rows recompute their parent's date instead of
joining to the parent table, so no shuffle is needed. Labels are numbered, as in "category 07".
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.schemas import SHEET_ROW, SHEETS
from tillwright.session import run_concurrently

# Cardinality of each kind of label.
LABEL_COUNTS = {
    **dict.fromkeys(["first", "last", "city", "category", "brand"], 10),
    "article": 8_000,
    "method": 5,
    "carrier": 4,
    "grade": 4,
}

# Status values recognized by the reports, and the placeholder used in invalid rows.
ORDER_STATUSES = ("Delivered", "Pending", "Cancelled")
PAYMENT_STATUSES = ("Success", "Failed", "Pending")
DELIVERY_STATUSES = ("Delivered", "In Transit", "Delayed", "Returned")
PLACEHOLDER = "***"

# Normal and outlier ranges for prices and amounts.
VALID_AMOUNT_RANGE = (299, 4_999)
INVALID_AMOUNT_RANGE = (10_000, 99_999)

KEY_PREFIXES = {
    "customers": "CUST",
    "products": "PROD",
    "orders": "ORD",
    "payments": "PAY",
    "delivery": "DEL",
}
# Keys are limited to ten characters, leaving six digits after the longest prefix.
_KEY_DIGITS = 6


@dataclass(frozen=True)
class SheetGenerator:
    """Generates `rows` rows per worksheet, of which a fraction of about `clean_share` is valid."""

    rows: int = 52_000
    clean_share: float = 0.9
    seed: int = 0
    first_day: date = date(2015, 1, 1)
    last_day: date = date(2025, 8, 31)

    def __post_init__(self) -> None:
        if not 0 < self.rows < 36**_KEY_DIGITS:
            raise ValueError(
                f"Keys have room for 1 to {36**_KEY_DIGITS - 1} rows, not {self.rows}"
            )

    def sheets(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Generate all worksheets as `sheet_row` and string columns, ready for the bronze load."""
        builders = [
            self._customer,
            self._product,
            self._order,
            self._payment,
            self._delivery,
        ]
        generated = {}
        for (name, sheet), build in zip(SHEETS.items(), builders, strict=True):
            row = _RowSampler(self, name, F.col("id"))
            valid, invalid = build(row)
            cells = [
                F.when(row.is_sound, valid[column].cast("string"))
                .otherwise(F.lit(invalid.get(column)).cast("string"))
                .alias(column)
                for column in sheet.columns[1:]
            ]
            generated[name] = spark.range(1, self.rows + 1).select(
                row.number.alias(SHEET_ROW), row.key.alias(sheet.key), *cells
            )
        return generated

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the worksheets as Parquet to a new source folder."""
        sheets = self.sheets(spark)
        run_concurrently(
            spark,
            lambda name: sheets[name].write.parquet(f"{folder}/sheet_{name}.parquet"),
            sheets,
        )

    def _customer(self, row: _RowSampler) -> tuple[dict, dict]:
        first_name = row.label("first")
        last_name = row.label("last")
        email = F.format_string(
            "%s.%s.%d@shop.example", first_name, last_name, row.number
        )
        valid = {
            "first_name": first_name,
            "last_name": last_name,
            "email": F.replace(email, F.lit(" ")),
            "city": row.label("city"),
            "signup_date": row.day,
            "age": row.integer("age", 18, 70),
            "customer_satisfaction_score": row.integer("score", 1, 10),
            "loyalty_points": row.integer("points", 0, 5_000),
        }
        invalid_email = F.when(row.chance("email", 0.5), "no-address@@")
        return valid, {"email": invalid_email, "age": row.integer("age", 100, 999)}

    def _product(self, row: _RowSampler) -> tuple[dict, dict]:
        valid = {
            "name": row.label("article"),
            "category": row.label("category"),
            "price": row.decimal("price", *VALID_AMOUNT_RANGE, places=2),
            "stock": row.integer("stock", 0, 500),
            "rating": row.decimal("rating", 1, 5, places=1),
            "discount_percent": row.integer("discount", 0, 50),
            "return_rate": row.decimal("returns", 0, 10, places=1),
            "brand": row.label("brand"),
        }
        return valid, {
            "name": PLACEHOLDER,
            "price": row.decimal("price", *INVALID_AMOUNT_RANGE, places=2),
        }

    def _order(self, row: _RowSampler) -> tuple[dict, dict]:
        valid = {
            "customer_id": row.pick("customers").key,
            "product_id": row.pick("products").key,
            "order_date": row.day,
            "total_amount": row.decimal("amount", *VALID_AMOUNT_RANGE, places=2),
            "payment_type": row.label("method"),
            "order_status": row.choice("status", ORDER_STATUSES),
            "repeat_customer": row.chance("repeat", 0.3).cast("int"),
            "cancellation_flag": row.chance("cancelled", 0.1).cast("int"),
        }
        invalid_amount = row.decimal("amount", *INVALID_AMOUNT_RANGE, places=2)
        return valid, {"order_status": PLACEHOLDER, "total_amount": invalid_amount}

    def _payment(self, row: _RowSampler) -> tuple[dict, dict]:
        valid = {
            "order_id": row.same_row("orders").key,
            "paymnt_date": row.day,
            "payment_type": row.label("method"),
            "payment_status": row.choice("status", PAYMENT_STATUSES),
            "refund_flag": row.chance("refund", 0.05).cast("int"),
        }
        return valid, {"payment_type": PLACEHOLDER}

    def _delivery(self, row: _RowSampler) -> tuple[dict, dict]:
        valid = {
            "order_id": row.same_row("orders").key,
            "deliver_date": row.day,
            "delivery_partner": row.label("carrier"),
            "delivery_status": row.choice("status", DELIVERY_STATUSES),
            "customer_feedback": row.label("grade"),
        }
        return valid, {"delivery_status": PLACEHOLDER}


@dataclass(frozen=True)
class _RowSampler:
    """Generates deterministic pseudorandom values for row `number` of `table`."""

    settings: SheetGenerator
    table: str
    number: Column

    @property
    def key(self) -> Column:
        """The primary key, in base 10 if the row count fits the key width and base 36 otherwise."""
        base = 10 if self.settings.rows < 10**_KEY_DIGITS else 36
        digits = F.conv(self.number.cast("string"), 10, base)
        padded = F.when(self.number < base**2, F.lpad(digits, 3, "0")).otherwise(digits)
        return F.concat(F.lit(KEY_PREFIXES[self.table]), padded)

    @property
    def is_sound(self) -> Column:
        return self.chance("sound", self.settings.clean_share)

    @property
    def day(self) -> Column:
        """A date between the parent row's date and `last_day`, or null if either row is invalid."""
        return F.date_sub(F.lit(self.settings.last_day), self._days_left().cast("int"))

    def integer(self, salt: str, low: int, high: int | Column) -> Column:
        hash_value = F.xxhash64(
            F.lit(f"{self.settings.seed} {self.table} {salt}"), self.number
        )
        return F.pmod(hash_value, F.lit(high - low + 1)) + low

    def chance(self, salt: str, probability: float) -> Column:
        return self.integer(salt, 0, 10**9 - 1) < probability * 10**9

    def decimal(self, salt: str, low: int, high: int, places: int) -> Column:
        unscaled = self.integer(salt, low * 10**places, high * 10**places)
        return (unscaled / 10**places).cast(f"decimal(18,{places})")

    def choice(self, salt: str, values: Sequence[str]) -> Column:
        return F.get(
            F.lit(list(values)), self.integer(salt, 0, len(values) - 1).cast("int")
        )

    def label(self, kind: str) -> Column:
        return F.format_string(
            f"{kind} %02d", self.integer(kind, 1, LABEL_COUNTS[kind])
        )

    def pick(self, table: str) -> _RowSampler:
        """Return a sampler for a random row of another table. The row may be invalid."""
        return _RowSampler(
            self.settings, table, self.integer(table, 1, self.settings.rows)
        )

    def same_row(self, table: str) -> _RowSampler:
        return _RowSampler(self.settings, table, self.number)

    def _days_left(self) -> Column:
        match self.table:
            case "customers":
                max_days = (self.settings.last_day - self.settings.first_day).days
            case "orders":
                max_days = self.pick("customers")._days_left()
            case "payments":
                max_days = self.same_row("orders")._days_left()
            case _:
                max_days = self.same_row("payments")._days_left()
        return F.when(self.is_sound, self.integer("day", 0, max_days))
