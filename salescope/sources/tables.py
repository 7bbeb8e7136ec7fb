"""Declared schemas of the retail star schema and readers for a folder of Parquet tables.

Tables are read with an explicit schema, so types never depend on inference, and
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALES_SCHEMA = T.StructType([
    T.StructField("sales_id", T.LongType()),
    T.StructField("salesperson_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("discount", T.DecimalType(5, 2)),
    T.StructField("total_price", T.DecimalType(12, 2)),
    T.StructField("sales_date", T.TimestampNTZType()),
    T.StructField("transaction_number", T.StringType()),
])
SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]

# The landing feed keeps every business field as text; only the arrival columns are typed.
FEED_SCHEMA = T.StructType([
    T.StructField("feed_seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
] + [T.StructField(name, T.StringType()) for name in SALES_COLUMNS])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.DecimalType(12, 4)),
    T.StructField("category_id", T.LongType()),
    T.StructField("product_class", T.StringType()),
    T.StructField("modify_date", T.TimestampNTZType()),
    T.StructField("resistant", T.StringType()),
    T.StructField("is_allergic", T.StringType()),
    T.StructField("vitality_days", T.LongType()),
])

CATEGORIES_SCHEMA = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("category_name", T.StringType()),
])

EMPLOYEES_SCHEMA = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("middle_initial", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("birth_date", T.TimestampNTZType()),
    T.StructField("gender", T.StringType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("hire_date", T.TimestampNTZType()),
])

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("middle_initial", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("address", T.StringType()),
])

CITIES_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("country_id", T.LongType()),
])

COUNTRIES_SCHEMA = T.StructType([
    T.StructField("country_id", T.LongType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
])

# Table name in the folder -> declared schema.
TABLE_SCHEMAS = {
    "retail_sales": SALES_SCHEMA,
    "sale_feed": FEED_SCHEMA,
    "product_catalog": PRODUCTS_SCHEMA,
    "product_categories": CATEGORIES_SCHEMA,
    "sales_staff": EMPLOYEES_SCHEMA,
    "customer_accounts": CUSTOMERS_SCHEMA,
    "cities": CITIES_SCHEMA,
    "countries": COUNTRIES_SCHEMA,
}


# Headed CSV whose texts keep outer spaces and line breaks. An empty field is NULL and a
# quoted empty one an empty text; the reader tells them apart by a character no text holds.
CSV_TEXT_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
                    "ignoreTrailingWhiteSpace": "false"}
CSV_TEXT_READ_OPTIONS = CSV_TEXT_OPTIONS | {"multiLine": "true", "nullValue": "\ufdd0"}

# Reading headed CSV exports of the tables: times with or without fractions of a
# second, a space between date and time; unreadable values become NULL.
CSV_READ_OPTIONS = CSV_TEXT_READ_OPTIONS | {"mode": "PERMISSIVE",
                                            "timestampNTZFormat": "yyyy-MM-dd[ HH:mm:ss[.SSSSSS][.SSS]]"}


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table of the folder with its declared schema, from Parquet or headed CSV."""
    reader = spark.read.schema(TABLE_SCHEMAS[name])
    if fmt == "csv":
        return reader.options(**CSV_READ_OPTIONS).csv(table_path(tables_dir, name, "csv"))
    if fmt != "parquet":
        raise ValueError(f"unsupported table format {fmt!r}")
    return reader.parquet(table_path(tables_dir, name))


def dedupe_sales(raw_sales: DataFrame) -> DataFrame:
    """One row per sales_id.

    Repeated deliveries of a sale carry equal values in every column, so keeping any
    one of them is exact. The shuffle is keyed on sales_id, which has no hot value,
    and Catalyst prunes it to the columns the caller goes on to use.
    """
    return raw_sales.dropDuplicates(["sales_id"])


@dataclass(frozen=True)
class RetailTables:
    """The star schema of one folder, read lazily.

    Set ``sales_unique`` when ``retail_sales`` already holds one row per sales_id
    (for example the output of the deduplication job): jobs then skip their own
    deduplication shuffle. ``fmt`` is ``parquet`` (``<name>.parquet``) or ``csv``
    (headed CSV at ``<name>.csv``, a file or a folder of parts).
    """

    spark: SparkSession
    tables_dir: str
    sales_unique: bool = False
    fmt: str = "parquet"

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name, self.fmt)

    @property
    def raw_sales(self) -> DataFrame:
        return self.raw("retail_sales")

    @property
    def sales(self) -> DataFrame:
        """Sales history with one row per sales_id."""
        return self.raw_sales if self.sales_unique else dedupe_sales(self.raw_sales)

    @property
    def feed(self) -> DataFrame:
        return self.raw("sale_feed")

    @property
    def products(self) -> DataFrame:
        return self.raw("product_catalog")

    @property
    def categories(self) -> DataFrame:
        return self.raw("product_categories")

    @property
    def employees(self) -> DataFrame:
        return self.raw("sales_staff")

    @property
    def customers(self) -> DataFrame:
        return self.raw("customer_accounts")

    @property
    def cities(self) -> DataFrame:
        return self.raw("cities")

    @property
    def countries(self) -> DataFrame:
        return self.raw("countries")

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name, self.fmt)
