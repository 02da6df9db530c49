"""Declared schemas and readers for the raw basket tables.

The raw extracts are six tables: an order feed, two order-line files
(history and target baskets), a product catalogue and two lookups.  They are
read with declared schemas, so a type change in a delivery fails at read time
instead of silently changing results.

A data folder holds each table as Parquet (``basket_orders.parquet``) or as a
CSV extract under its usual name (``orders.csv``); see :data:`CSV_NAMES`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextcart.workspace import path_exists

ORDERS = "basket_orders"
PRIOR_LINES = "order_lines_prior"
TRAIN_LINES = "order_lines_train"
PRODUCTS = "products"
AISLES = "aisles"
DEPARTMENTS = "departments"

RAW_TABLES = (ORDERS, PRIOR_LINES, TRAIN_LINES, PRODUCTS, AISLES, DEPARTMENTS)

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("eval_set", T.StringType()),
        T.StructField("order_number", T.IntegerType()),
        T.StructField("order_dow", T.IntegerType()),
        T.StructField("order_hour_of_day", T.IntegerType()),
        T.StructField("days_since_prior_order", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("add_to_cart_order", T.IntegerType()),
        T.StructField("reordered", T.IntegerType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("aisle_id", T.IntegerType()),
        T.StructField("department_id", T.IntegerType()),
    ]
)

AISLES_SCHEMA = T.StructType(
    [T.StructField("aisle_id", T.IntegerType()), T.StructField("aisle", T.StringType())]
)

DEPARTMENTS_SCHEMA = T.StructType(
    [
        T.StructField("department_id", T.IntegerType()),
        T.StructField("department", T.StringType()),
    ]
)

SCHEMAS = {
    ORDERS: ORDERS_SCHEMA,
    PRIOR_LINES: LINES_SCHEMA,
    TRAIN_LINES: LINES_SCHEMA,
    PRODUCTS: PRODUCTS_SCHEMA,
    AISLES: AISLES_SCHEMA,
    DEPARTMENTS: DEPARTMENTS_SCHEMA,
}


#: File names of the CSV extracts.
CSV_NAMES = {
    ORDERS: "orders",
    PRIOR_LINES: "order_products__prior",
    TRAIN_LINES: "order_products__train",
    PRODUCTS: "products",
    AISLES: "aisles",
    DEPARTMENTS: "departments",
}

#: Columns that the CSV extracts lack: the feed adds the arrival time.
NOT_IN_CSV = ("ingested_at",)


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def csv_path(data_dir: str, name: str) -> str:
    """Path of the CSV extract of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{CSV_NAMES[name]}.csv"


def stored_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path of table ``name`` as ``data_dir`` holds it: its CSV extract if there is only that, else Parquet."""
    parquet = table_path(data_dir, name)
    if name in CSV_NAMES and not path_exists(spark, parquet) and path_exists(spark, csv_path(data_dir, name)):
        return csv_path(data_dir, name)
    return parquet


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one raw table from Parquet or, where the folder has only that, from its CSV extract.

    With ``declared=True`` the declared schema is applied, so only the known
    columns are read, with known types; otherwise the stored schema is used
    (profiling jobs want every stored column as it is).  CSV holds no types,
    so an extract is always read with the declared ones.
    """
    path = stored_path(spark, data_dir, name)
    if path.endswith(".csv"):
        return read_csv_table(spark, path, SCHEMAS[name], NOT_IN_CSV)
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)


def read_tables(spark: SparkSession, data_dir: str, names=RAW_TABLES, declared: bool = True) -> dict[str, DataFrame]:
    """Read several raw tables; returns ``{name: DataFrame}``."""
    return {n: read_table(spark, data_dir, n, declared) for n in names}


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, optional: tuple[str, ...] = ()) -> DataFrame:
    """Read a headed CSV extract with a declared schema.

    Columns are found by their header names, in any order, and further
    columns are ignored.  A declared column that the header lacks is an error,
    unless ``optional`` names it; then it is NULL.  Quotes inside fields are
    doubled (``"Pan 9"", round"``), and quoted fields may hold commas and line
    breaks.  Text keeps its white space; only an empty field is NULL.
    Malformed rows fail the read instead of becoming NULLs, and so do files
    under ``path`` whose headers differ.

    A file with text columns is read by one task, since a line break may be
    part of a field; large extracts should come as a folder of many files.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("mode", "FAILFAST")
    header = reader.option("multiLine", True).csv(path).columns
    missing = [f.name for f in schema if f.name not in header and f.name not in optional]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    declared = {f.name: f.dataType for f in schema}
    present = T.StructType([T.StructField(name, declared.get(name, T.StringType())) for name in header])
    has_text = any(isinstance(f.dataType, T.StringType) for f in present)
    rows = reader.option("multiLine", has_text).option("enforceSchema", False).schema(present).csv(path)

    def column(field: T.StructField):
        if field.name not in header:
            return F.lit(None).cast(field.dataType).alias(field.name)
        value = F.col(f"`{field.name}`")
        return F.nullif(value, F.lit("")).alias(field.name) if isinstance(field.dataType, T.StringType) else value

    return rows.select(*[column(f) for f in schema])
