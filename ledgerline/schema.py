"""Declarative description of the six ledger tables.

One spec per table drives reading, table creation, loading and validation:
column names and Spark types in storage order, the key, the columns that may
not be null, the declared text limits, the defaults for omitted columns, the
foreign keys and the named value checks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


def spark_type(name: str) -> T.DataType:
    """The Spark type for a declared type name such as ``bigint`` or ``decimal(10,2)``."""
    simple = {
        "bigint": T.LongType(),
        "int": T.IntegerType(),
        "smallint": T.ShortType(),
        "string": T.StringType(),
        "boolean": T.BooleanType(),
        "timestamp_ntz": T.TimestampNTZType(),
        "date": T.DateType(),
    }
    if name in simple:
        return simple[name]
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    raise ValueError(f"unknown type {name!r}")


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    limits: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c, spark_type(t), c not in self.required) for c, t in self.columns])


# Tables in load order: parents before children.
CATEGORIES = TableSpec(
    name="categories",
    columns=(("category_id", "bigint"), ("category_name", "string"), ("description", "string")),
    key=("category_id",),
    required=("category_id", "category_name"),
    limits={"category_name": 15},
)

EMPLOYEES = TableSpec(
    name="employees",
    columns=(
        ("employee_id", "bigint"),
        ("last_name", "string"),
        ("first_name", "string"),
        ("job_title", "string"),
        ("courtesy_title", "string"),
        ("address", "string"),
        ("city", "string"),
        ("country", "string"),
        ("phone", "string"),
        ("supervisor_id", "bigint"),
    ),
    key=("employee_id",),
    required=("employee_id", "last_name", "first_name"),
    limits={
        "last_name": 20,
        "first_name": 10,
        "job_title": 30,
        "courtesy_title": 25,
        "address": 60,
        "city": 15,
        "country": 15,
        "phone": 24,
    },
)

CUSTOMERS = TableSpec(
    name="customers",
    columns=(
        ("customer_id", "string"),
        ("company_name", "string"),
        ("contact_name", "string"),
        ("contact_title", "string"),
        ("address", "string"),
        ("city", "string"),
        ("country", "string"),
        ("phone", "string"),
    ),
    key=("customer_id",),
    required=("customer_id", "company_name"),
    limits={
        "customer_id": 10,
        "company_name": 40,
        "contact_name": 30,
        "contact_title": 50,
        "address": 60,
        "city": 15,
        "country": 15,
        "phone": 24,
    },
)

PRODUCTS = TableSpec(
    name="products",
    columns=(
        ("product_id", "bigint"),
        ("product_name", "string"),
        ("category_id", "bigint"),
        ("list_price", "decimal(19,4)"),
        ("units_in_stock", "smallint"),
        ("discontinued", "boolean"),
    ),
    key=("product_id",),
    required=("product_id", "product_name", "discontinued"),
    limits={"product_name": 40},
    defaults={"list_price": "0", "units_in_stock": "0", "discontinued": "false"},
    foreign_keys=(ForeignKey("category_id", "categories", "category_id"),),
)

SALES_ORDERS = TableSpec(
    name="sales_orders",
    columns=(
        ("order_id", "bigint"),
        ("customer_id", "string"),
        ("employee_id", "bigint"),
        ("sold_at", "timestamp_ntz"),
        ("freight", "decimal(10,2)"),
    ),
    key=("order_id",),
    required=("order_id",),
    defaults={"freight": "0"},
    foreign_keys=(
        ForeignKey("customer_id", "customers", "customer_id"),
        ForeignKey("employee_id", "employees", "employee_id"),
    ),
)

ORDER_LINES = TableSpec(
    name="order_lines",
    columns=(
        ("order_id", "bigint"),
        ("product_id", "bigint"),
        ("unit_price", "decimal(10,2)"),
        ("quantity", "smallint"),
        ("discount", "decimal(5,4)"),
        ("arrived_at", "timestamp_ntz"),
    ),
    key=("order_id", "product_id"),
    required=("order_id", "product_id", "unit_price", "quantity", "discount"),
    defaults={"unit_price": "0", "quantity": "1", "discount": "0"},
    foreign_keys=(
        ForeignKey("order_id", "sales_orders", "order_id"),
        ForeignKey("product_id", "products", "product_id"),
    ),
)

LEDGER: dict[str, TableSpec] = {
    t.name: t for t in (CATEGORIES, EMPLOYEES, CUSTOMERS, PRODUCTS, SALES_ORDERS, ORDER_LINES)
}

# Load order: every parent precedes its children.
LOAD_ORDER: tuple[str, ...] = (
    "categories",
    "employees",
    "customers",
    "products",
    "sales_orders",
    "order_lines",
)

# The five named value checks: (table, rule name, SQL predicate that must hold).
# A NULL operand passes, as a SQL CHECK constraint does.
RULES: tuple[tuple[str, str, str], ...] = (
    ("products", "list_price_nonnegative", "list_price >= 0"),
    ("products", "stock_nonnegative", "units_in_stock >= 0"),
    ("order_lines", "discount_range", "discount >= 0 AND discount <= 1"),
    ("order_lines", "quantity_positive", "quantity > 0"),
    ("order_lines", "unit_price_nonnegative", "unit_price >= 0"),
)
