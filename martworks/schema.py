"""Declared schemas and load rules of the shop tables.

A :class:`TableSpec` states everything a relational database would enforce on
insert: column types and text lengths, required columns, defaults, generated
columns, the key, unique columns, allowed values and references.  Spark's file
catalogs enforce none of these, so the loaders in :mod:`martworks.plans.loads`
check them with DataFrame operators before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_length: int | None = None
    required: bool = False
    # Default for an omitted column: a literal, or the string "now" for the load time.
    default: object = None


@dataclass(frozen=True)
class Reference:
    column: str
    parent_table: str
    parent_key: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: str
    unique: tuple[str, ...] = ()
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    references: tuple[Reference, ...] = ()
    # Generated column name -> (SQL expression over other columns).
    generated: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, c.name != self.key) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def lengths(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length is not None}


MONEY = T.DecimalType(10, 2)
# Largest value a decimal(10,2) column holds.
MONEY_MAX = "99999999.99"

# Allowed values, compared exactly.
LOYALTY_LEVELS = ("Gold", "Silver", "Bronze")
ORDER_STATUSES = ("Pending", "Completed", "Canceled")

USERS = TableSpec(
    name="shop_users",
    columns=(
        Column("user_id", T.LongType()),
        Column("first_name", T.StringType(), 50, required=True),
        Column("last_name", T.StringType(), 50, required=True),
        Column("email", T.StringType(), 100, required=True),
        Column("phone", T.StringType(), 15),
        Column("registration_date", T.TimestampNTZType(), default="now"),
        Column("loyalty_status", T.StringType(), 20),
    ),
    key="user_id",
    unique=("email", "phone"),
    domains={"loyalty_status": LOYALTY_LEVELS},
)

CATEGORIES = TableSpec(
    name="product_categories",
    columns=(
        Column("category_id", T.IntegerType()),
        Column("name", T.StringType(), 100, required=True),
        Column("parent_category_id", T.IntegerType()),
    ),
    key="category_id",
    references=(Reference("parent_category_id", "product_categories", "category_id"),),
)

PRODUCTS = TableSpec(
    name="products",
    columns=(
        Column("product_id", T.LongType()),
        Column("name", T.StringType(), 100, required=True),
        Column("description", T.StringType()),
        Column("category_id", T.IntegerType()),
        Column("price", MONEY, required=True),
        Column("stock_quantity", T.IntegerType(), default=0),
        Column("creation_date", T.TimestampNTZType(), default="now"),
    ),
    key="product_id",
    references=(Reference("category_id", "product_categories", "category_id"),),
)

ORDERS = TableSpec(
    name="shop_orders",
    columns=(
        Column("order_id", T.LongType()),
        Column("user_id", T.LongType()),
        Column("order_date", T.TimestampNTZType(), default="now"),
        Column("total_amount", MONEY, required=True),
        Column("status", T.StringType(), 20),
        Column("delivery_date", T.TimestampNTZType()),
    ),
    key="order_id",
    domains={"status": ORDER_STATUSES},
    references=(Reference("user_id", "shop_users", "user_id"),),
)

ORDER_DETAILS = TableSpec(
    name="order_details",
    columns=(
        Column("order_detail_id", T.LongType()),
        Column("order_id", T.LongType()),
        Column("product_id", T.LongType()),
        Column("quantity", T.IntegerType(), required=True),
        Column("price_per_unit", MONEY, required=True),
        Column("total_price", MONEY),
    ),
    key="order_detail_id",
    references=(
        Reference("order_id", "shop_orders", "order_id"),
        Reference("product_id", "products", "product_id"),
    ),
    generated={"total_price": "quantity * price_per_unit"},
)

# Parents before children: the order in which the initial load publishes.
SHOP_SPECS: tuple[TableSpec, ...] = (USERS, CATEGORIES, PRODUCTS, ORDERS, ORDER_DETAILS)
SHOP_TABLES: tuple[str, ...] = tuple(s.name for s in SHOP_SPECS)


def spec_for(name: str) -> TableSpec:
    for s in SHOP_SPECS:
        if s.name == name:
            return s
    raise KeyError(name)
