"""Table specifications: the raw tables as delivered, the raw tables as loaded,
and the star schema, each with its declared constraints.

Parquet tables do not enforce keys, uniqueness or NOT NULL, so the specs carry
them and ``martlake.operators.checks`` enforces them as data-quality jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DOUBLE = T.DoubleType()
DATE = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(18, 2)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    not_null: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: str | None = None
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def required(self) -> list[str]:
        """Columns declared NOT NULL, the primary key included."""
        return [c.name for c in self.columns if c.not_null or c.name == self.primary_key]

    def bounded_strings(self) -> list[tuple[str, int]]:
        return [(c.name, c.max_length) for c in self.columns if c.max_length]

    def money_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.dtype == MONEY]


def _c(name, dtype, not_null=False, max_length=None):
    return Column(name, dtype, not_null, max_length)


# ---------------------------------------------------------------------------
# Raw tables as delivered (the input files). Money arrives as double; derived
# columns (total_amount, unit_price, stock_status, shipment dates and status)
# are not delivered.
# ---------------------------------------------------------------------------

PRODUCT_CATALOG_SCHEMA = T.StructType([
    T.StructField("category", STR),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("item_name", STR),
        T.StructField("base_price", DOUBLE),
    ]))),
])

INPUT_SPECS: dict[str, TableSpec] = {
    "customers": TableSpec(
        "customers",
        (_c("customer_id", LONG, True), _c("customer_name", STR, True, 255),
         _c("email", STR, True, 255), _c("city", STR, False, 255),
         _c("registration_date", DATE), _c("customer_type", STR, False, 100)),
        primary_key="customer_id", unique=("email",)),
    "stores": TableSpec(
        "stores",
        (_c("store_id", LONG, True), _c("store_name", STR, True, 255),
         _c("city", STR, False, 255), _c("region", STR, False, 255),
         _c("opening_date", DATE)),
        primary_key="store_id"),
    "products": TableSpec(
        "products",
        (_c("product_id", LONG, True), _c("product_name", STR, True, 255),
         _c("category", STR, False, 255), _c("price", DOUBLE)),
        primary_key="product_id"),
    "order_headers": TableSpec(
        "order_headers",
        (_c("order_id", LONG, True), _c("customer_id", LONG, True), _c("store_id", LONG),
         _c("order_date", TS, True), _c("channel", STR, False, 50),
         _c("payment_method", STR, False, 50), _c("discount", DOUBLE)),
        primary_key="order_id",
        foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),
                      ForeignKey("store_id", "stores", "store_id"))),
    "order_items": TableSpec(
        "order_items",
        (_c("order_item_id", LONG, True), _c("order_id", LONG, True),
         _c("product_id", LONG, True), _c("quantity", INT, True)),
        primary_key="order_item_id",
        foreign_keys=(ForeignKey("order_id", "order_headers", "order_id"),
                      ForeignKey("product_id", "products", "product_id"))),
    "inventory": TableSpec(
        "inventory",
        (_c("inventory_id", LONG, True), _c("store_id", LONG, True), _c("product_id", LONG, True),
         _c("quantity_on_hand", INT, True), _c("reorder_level", INT, True),
         _c("last_updated", TS, True)),
        primary_key="inventory_id",
        foreign_keys=(ForeignKey("store_id", "stores", "store_id"),
                      ForeignKey("product_id", "products", "product_id"))),
    "shipments": TableSpec(
        "shipments",
        (_c("shipment_id", LONG, True), _c("order_id", LONG, True),
         _c("dispatch_lag_days", INT), _c("transit_days", INT)),
        primary_key="shipment_id",
        foreign_keys=(ForeignKey("order_id", "order_headers", "order_id"),)),
    "web_logs": TableSpec(
        "web_logs",
        (_c("web_log_id", LONG, True), _c("customer_id", LONG, True), _c("product_id", LONG, True),
         _c("view_date", TS, True), _c("action", STR, True, 50), _c("session_id", STR, True, 255)),
        primary_key="web_log_id",
        foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),
                      ForeignKey("product_id", "products", "product_id"))),
}

RAW_INPUT_TABLES = list(INPUT_SPECS)


# ---------------------------------------------------------------------------
# Raw tables as loaded: the declared relational schema, money as DECIMAL(10,2)
# and derived columns filled in. ``order_headers`` loads as ``orders``.
# ---------------------------------------------------------------------------

LOADED_SPECS: dict[str, TableSpec] = {
    "customers": INPUT_SPECS["customers"],
    "stores": INPUT_SPECS["stores"],
    "products": TableSpec(
        "products",
        (_c("product_id", LONG, True), _c("product_name", STR, True, 255),
         _c("category", STR, False, 255), _c("price", MONEY)),
        primary_key="product_id"),
    "orders": TableSpec(
        "orders",
        (_c("order_id", LONG, True), _c("customer_id", LONG, True), _c("store_id", LONG),
         _c("order_date", TS, True), _c("channel", STR, False, 50), _c("total_amount", MONEY),
         _c("payment_method", STR, False, 50), _c("discount", MONEY)),
        primary_key="order_id",
        foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),
                      ForeignKey("store_id", "stores", "store_id"))),
    "order_items": TableSpec(
        "order_items",
        (_c("order_item_id", LONG, True), _c("order_id", LONG, True), _c("product_id", LONG, True),
         _c("quantity", INT, True), _c("unit_price", MONEY, True)),
        primary_key="order_item_id",
        foreign_keys=(ForeignKey("order_id", "orders", "order_id"),
                      ForeignKey("product_id", "products", "product_id"))),
    "inventory": TableSpec(
        "inventory",
        (_c("inventory_id", LONG, True), _c("store_id", LONG, True), _c("product_id", LONG, True),
         _c("quantity_on_hand", INT, True), _c("reorder_level", INT, True),
         _c("last_updated", TS, True), _c("stock_status", STR, False, 50)),
        primary_key="inventory_id",
        foreign_keys=(ForeignKey("store_id", "stores", "store_id"),
                      ForeignKey("product_id", "products", "product_id"))),
    "shipments": TableSpec(
        "shipments",
        (_c("shipment_id", LONG, True), _c("order_id", LONG, True), _c("shipment_date", DATE),
         _c("delivery_date", DATE), _c("status", STR, False, 50), _c("delivery_time_days", INT)),
        primary_key="shipment_id",
        foreign_keys=(ForeignKey("order_id", "orders", "order_id"),)),
    "web_logs": INPUT_SPECS["web_logs"],
}

# Load order: parents before children.
LOADED_TABLES = ["customers", "stores", "products", "orders", "order_items",
                 "inventory", "shipments", "web_logs"]


# ---------------------------------------------------------------------------
# Star schema: four dimensions and four facts.
# ---------------------------------------------------------------------------

STAR_SPECS: dict[str, TableSpec] = {
    "dim_date": TableSpec(
        "dim_date",
        (_c("date_id", INT, True), _c("full_date", DATE, True), _c("day", INT), _c("month", INT),
         _c("month_name", STR, False, 20), _c("quarter", INT), _c("year", INT)),
        primary_key="date_id", unique=("full_date",)),
    "dim_customers": TableSpec(
        "dim_customers",
        (_c("customer_id", LONG, True), _c("customer_name", STR), _c("email", STR),
         _c("city", STR), _c("registration_date", DATE), _c("customer_type", STR)),
        primary_key="customer_id"),
    "dim_products": TableSpec(
        "dim_products",
        (_c("product_id", LONG, True), _c("product_name", STR), _c("category", STR),
         _c("price", MONEY)),
        primary_key="product_id"),
    "dim_stores": TableSpec(
        "dim_stores",
        (_c("store_id", LONG, True), _c("store_name", STR), _c("city", STR), _c("region", STR),
         _c("opening_date", DATE)),
        primary_key="store_id"),
    "sales_fact": TableSpec(
        "sales_fact",
        (_c("sales_id", LONG, True), _c("order_id", LONG, True), _c("date_id", INT, True),
         _c("customer_id", LONG, True), _c("product_id", LONG, True), _c("store_id", LONG),
         _c("quantity", INT, True), _c("unit_price", MONEY), _c("revenue", MONEY)),
        primary_key="sales_id",
        foreign_keys=(ForeignKey("date_id", "dim_date", "date_id"),
                      ForeignKey("customer_id", "dim_customers", "customer_id"),
                      ForeignKey("product_id", "dim_products", "product_id"),
                      ForeignKey("store_id", "dim_stores", "store_id"))),
    "inventory_fact": TableSpec(
        "inventory_fact",
        (_c("inventory_id", LONG, True), _c("date_id", INT, True), _c("store_id", LONG, True),
         _c("product_id", LONG, True), _c("quantity_on_hand", INT), _c("reorder_level", INT),
         _c("stock_status", STR)),
        primary_key="inventory_id",
        foreign_keys=(ForeignKey("date_id", "dim_date", "date_id"),
                      ForeignKey("store_id", "dim_stores", "store_id"),
                      ForeignKey("product_id", "dim_products", "product_id"))),
    "shipments_fact": TableSpec(
        "shipments_fact",
        (_c("shipment_id", LONG, True), _c("order_id", LONG), _c("customer_id", LONG),
         _c("shipment_date_id", INT), _c("delivery_date_id", INT), _c("status", STR),
         _c("delivery_time_days", INT)),
        primary_key="shipment_id",
        foreign_keys=(ForeignKey("customer_id", "dim_customers", "customer_id"),
                      ForeignKey("shipment_date_id", "dim_date", "date_id"),
                      ForeignKey("delivery_date_id", "dim_date", "date_id"))),
    "web_activity_fact": TableSpec(
        "web_activity_fact",
        (_c("web_activity_id", LONG, True), _c("date_id", INT), _c("customer_id", LONG),
         _c("product_id", LONG), _c("action", STR), _c("session_id", STR)),
        primary_key="web_activity_id",
        foreign_keys=(ForeignKey("date_id", "dim_date", "date_id"),
                      ForeignKey("customer_id", "dim_customers", "customer_id"),
                      ForeignKey("product_id", "dim_products", "product_id"))),
}

DIMENSIONS = ["dim_date", "dim_customers", "dim_products", "dim_stores"]
FACTS = ["sales_fact", "inventory_fact", "shipments_fact", "web_activity_fact"]

# Physical layout of each fact in place of secondary indexes: the date key the
# month partition comes from, and the keys rows are sorted by within files.
FACT_LAYOUT: dict[str, tuple[str, tuple[str, ...]]] = {
    "sales_fact": ("date_id", ("customer_id", "product_id")),
    "inventory_fact": ("date_id", ("store_id", "product_id")),
    "shipments_fact": ("shipment_date_id", ("customer_id",)),
    "web_activity_fact": ("date_id", ("customer_id", "product_id")),
}
