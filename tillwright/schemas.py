"""Schemas of the shop's five worksheets: column names, SQL types and text widths."""

from __future__ import annotations

from dataclasses import dataclass

SHEET_ROW = "sheet_row"

TEXT = "string"
DATE = "date"
INTEGER = "int"
FLAG = "boolean"
MONEY = "decimal(18,2)"


@dataclass(frozen=True)
class Field:
    """A worksheet column. `width` is the maximum trimmed length in code points (None: no limit)."""

    name: str
    sql_type: str
    width: int | None = None

    @property
    def is_number(self) -> bool:
        return self.sql_type not in (TEXT, DATE, FLAG)


@dataclass(frozen=True)
class Sheet:
    """The schema of a worksheet and of the typed table loaded from it.

    The first field is the primary key, and `references` lists the foreign key columns.
    """

    name: str
    fields: tuple[Field, ...]
    references: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        """The columns a source must provide: the primary key and all non-text columns."""
        return [
            self.key,
            *(field.name for field in self.fields if field.sql_type != TEXT),
        ]

    def columns_of(self, sql_type: str) -> list[str]:
        """Return the names of the columns with the given SQL type."""
        return [field.name for field in self.fields if field.sql_type == sql_type]


CUSTOMERS = Sheet(
    "customers",
    (
        Field("customer_id", TEXT, 10),
        Field("first_name", TEXT, 50),
        Field("last_name", TEXT, 50),
        Field("email", TEXT, 100),
        Field("city", TEXT, 50),
        Field("signup_date", DATE),
        Field("age", INTEGER),
        Field("customer_satisfaction_score", INTEGER),
        Field("loyalty_points", INTEGER),
    ),
)

PRODUCTS = Sheet(
    "products",
    (
        Field("product_id", TEXT, 10),
        Field("name", TEXT, 150),
        Field("category", TEXT, 50),
        Field("price", MONEY),
        Field("stock", INTEGER),
        Field("rating", "decimal(2,1)"),
        Field("discount_percent", "decimal(5,2)"),
        Field("return_rate", "decimal(5,2)"),
        Field("brand", TEXT, 50),
    ),
)

ORDERS = Sheet(
    "orders",
    (
        Field("order_id", TEXT, 10),
        Field("customer_id", TEXT, 10),
        Field("product_id", TEXT, 10),
        Field("order_date", DATE),
        Field("total_amount", MONEY),
        Field("payment_type", TEXT, 50),
        Field("order_status", TEXT, 50),
        Field("repeat_customer", FLAG),
        Field("cancellation_flag", FLAG),
    ),
    references=("customer_id", "product_id"),
)

PAYMENTS = Sheet(
    "payments",
    (
        Field("payment_id", TEXT, 10),
        Field("order_id", TEXT, 10),
        Field("paymnt_date", DATE),  # Misspelling matches the worksheet header
        Field("payment_type", TEXT, 50),
        Field("payment_status", TEXT, 50),
        Field("refund_flag", FLAG),
    ),
    references=("order_id",),
)

DELIVERY = Sheet(
    "delivery",
    (
        Field("delivery_id", TEXT, 10),
        Field("order_id", TEXT, 10),
        Field("deliver_date", DATE),
        Field("delivery_partner", TEXT, 50),
        Field("delivery_status", TEXT, 50),
        Field("customer_feedback", TEXT),
    ),
    references=("order_id",),
)

# In dependency order: parent tables precede the tables that reference them.
SHEETS = {
    sheet.name: sheet for sheet in (CUSTOMERS, PRODUCTS, ORDERS, PAYMENTS, DELIVERY)
}
