"""The modelling table: seller, product, location and time features per sale, and
the encodings that turn its text columns into numbers.

All lookups are left joins, so every sale keeps its row. The small dimensions
(catalogue, categories, staff, cities) are fixed-size and broadcast by Spark; the
customer table grows with the data and is joined by shuffle, with adaptive skew
handling for busy customers. Fitting (quartiles, label codes, category means) is
kept apart from applying, so a fit on training rows can be applied to new rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.expressions import (day_of_week, day_type, hour_of_day, round_half_even_ratio,
                                             whole_years)
from salescope.plans.outliers import outlier_flag
from salescope.plans.pricing import priced_sales
from salescope.plans.reference_sql import (FEATURES, LABELS, SALES, label_code_sql, one_hot_sql,
                                           whole_years_sql)
from salescope.session import stage

FEATURE_COLUMNS = [
    "sales_id", "product_id", "product_class", "resistant", "is_allergic", "category_id", "category_name",
    "quantity", "price", "discount", "amount", "is_outlier", "hour", "day_of_week", "day_type",
    "salesperson_id", "gender", "age_at_hire", "experience_at_sale", "city_id", "country_id",
]
ONE_HOT_COLUMNS = ["product_class", "resistant"]
LABEL_COLUMNS = ["gender", "day_type", "is_allergic"]
TARGET_COLUMN = "category_name"


def _seller_columns(sales: DataFrame, employees: DataFrame) -> DataFrame:
    staff = employees.select(F.col("employee_id").alias("salesperson_id"), "gender", "birth_date", "hire_date")
    return sales.join(staff, "salesperson_id", "left") \
        .withColumn("age_at_hire", whole_years("birth_date", "hire_date")) \
        .withColumn("experience_at_sale", whole_years("hire_date", "sales_date"))


def employee_features(sales: DataFrame, employees: DataFrame) -> DataFrame:
    """``sales_id, salesperson_id, gender, age_at_hire, experience_at_sale`` per sale.

    Years are whole years of 365.25 days, floored; a sale before the hire date gives
    a negative experience.
    """
    return _seller_columns(sales, employees).select(
        "sales_id", "salesperson_id", "gender", "age_at_hire", "experience_at_sale")


def employee_stats_by_gender(features: DataFrame) -> DataFrame:
    """Mean age at hire and experience per gender, weighted by sale, rounded to one
    decimal with ties to even (on the exact sum and count)."""
    g = features.where(F.col("gender").isNotNull()).groupBy("gender").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("age_at_hire").alias("_age_sum"), F.count("age_at_hire").alias("_age_n"),
        F.sum("experience_at_sale").alias("_exp_sum"), F.count("experience_at_sale").alias("_exp_n"))
    return g.select("gender", "sales",
                    round_half_even_ratio("_age_sum", "_age_n", 1).alias("mean_age_at_hire"),
                    round_half_even_ratio("_exp_sum", "_exp_n", 1).alias("mean_experience_at_sale"))


def _dimension_columns(sales: DataFrame, products: DataFrame, categories: DataFrame,
                       customers: DataFrame, cities: DataFrame) -> DataFrame:
    return sales \
        .join(products.select("product_id", "product_class", "resistant", "is_allergic", "category_id"),
              "product_id", "left") \
        .join(categories.select("category_id", "category_name"), "category_id", "left") \
        .join(customers.select("customer_id", "city_id"), "customer_id", "left") \
        .join(cities.select("city_id", "country_id"), "city_id", "left")


def enrich_dimensions(sales: DataFrame, products: DataFrame, categories: DataFrame,
                      customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Product attributes, category name and the customer's city and country per sale."""
    return _dimension_columns(sales, products, categories, customers, cities).select(
        "sales_id", "product_id", "product_class", "resistant", "is_allergic", "category_id",
        "category_name", "customer_id", "city_id", "country_id")


def feature_table(sales: DataFrame, products: DataFrame, categories: DataFrame, employees: DataFrame,
                  customers: DataFrame, cities: DataFrame, factor: float = 1.5) -> DataFrame:
    """The 21 modelling columns, one row per sale, in a fixed order."""
    priced = priced_sales(sales, products)
    flagged = priced.withColumn("is_outlier", outlier_flag(priced, factor))
    wide = _dimension_columns(flagged, products.drop("price"), categories, customers, cities)
    wide = _seller_columns(wide, employees)
    return wide.select(
        *[c for c in FEATURE_COLUMNS[:11]], "is_outlier",
        hour_of_day("sales_date").alias("hour"), day_of_week("sales_date").alias("day_of_week"),
        day_type("sales_date").alias("day_type"),
        "salesperson_id", "gender", "age_at_hire", "experience_at_sale", "city_id", "country_id")


# ------------------------------------------------------------------ encodings

def product_kinds(sales: DataFrame, products: DataFrame) -> DataFrame:
    """``sales_id`` and the columns that get indicators."""
    return sales.select("sales_id", "product_id") \
        .join(products.select("product_id", *ONE_HOT_COLUMNS), "product_id", "left").drop("product_id")


def label_inputs(sales: DataFrame, products: DataFrame, employees: DataFrame) -> DataFrame:
    """``sales_id`` and the columns that get label codes."""
    staff = employees.select(F.col("employee_id").alias("salesperson_id"), "gender")
    return sales.select("sales_id", "product_id", "salesperson_id", "sales_date") \
        .join(products.select("product_id", "is_allergic"), "product_id", "left") \
        .join(staff, "salesperson_id", "left") \
        .select("sales_id", "gender", day_type("sales_date").alias("day_type"), "is_allergic")


def category_amounts(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """``sales_id, category_name, amount`` per sale."""
    named = products.select("product_id", "category_id") \
        .join(categories.select("category_id", "category_name"), "category_id", "left").drop("category_id")
    return priced_sales(sales, products).join(named, "product_id", "left") \
        .select("sales_id", "category_name", "amount")


def one_hot_levels(features: DataFrame, columns: Sequence[str] = ONE_HOT_COLUMNS) -> dict[str, list[str]]:
    """The sorted distinct non-NULL levels of each column.

    They decide the output columns, so they are read on the driver, one row per level
    after a map-side distinct.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    distinct = features.select(F.explode(pairs).alias("_p")).select("_p.column_name", "_p.value") \
        .where(F.col("value").isNotNull()).distinct()
    out: dict[str, list[str]] = {c: [] for c in columns}
    for row in distinct.orderBy("column_name", "value").collect():
        out[row["column_name"]].append(row["value"])
    return out


def one_hot_columns(levels: dict[str, list[str]]) -> list:
    """``<column>_<level>`` indicator expressions: 1 on an exact match, else 0 (NULL gives 0)."""
    return [F.col(c).eqNullSafe(F.lit(v)).cast("int").alias(f"{c}_{v}")
            for c, values in levels.items() for v in values]


def one_hot_encode(features: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """``sales_id`` and one indicator column per level of each column."""
    return features.select("sales_id", *one_hot_columns(levels))


def label_mapping(features: DataFrame, columns: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """Fit the label codes: ``column_name, value, code``.

    Per column, distinct non-NULL values sorted by code point get 0, 1, 2, ...; NULL,
    when present, gets the next code. The distinct pass aggregates map-side, and the
    code window runs over the distinct values only.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    distinct = features.select(F.explode(pairs).alias("_p")).select("_p.column_name", "_p.value").distinct()
    w = Window.partitionBy("column_name").orderBy(F.asc_nulls_last("value"))
    return distinct.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def apply_label_codes(df: DataFrame, mapping: DataFrame, columns: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """Replace each column in place by its code (NULL-safe match; unseen values give NULL)."""
    out = df
    for c in columns:
        codes = mapping.where(F.col("column_name") == c).select(F.col("value").alias("_v"),
                                                               F.col("code").alias("_code"))
        out = out.join(codes, out[c].eqNullSafe(codes["_v"]), "left").drop(c, "_v") \
            .withColumnRenamed("_code", c)
    return out


def label_encode(features: DataFrame, columns: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """``sales_id`` and the code of each label column.

    The fitted codes are stored first, so the planner knows how small they are and the
    sales are never shuffled by label.
    """
    mapping = stage(label_mapping(features, columns), "label_codes")
    coded = apply_label_codes(features.select("sales_id", *columns), mapping, columns)
    return coded.select("sales_id", *columns)


def level_totals(features: DataFrame) -> DataFrame:
    """Sales summed per combination of category name and encoded levels.

    ``amount`` is the sum and ``priced`` the number of the sales' non-NULL amounts. All
    encodings can be fitted on this table, whose size follows the catalogue, not the sales.
    """
    return features.groupBy(TARGET_COLUMN, *LABEL_COLUMNS, *ONE_HOT_COLUMNS) \
        .agg(F.sum("amount").alias("amount"), F.count("amount").alias("priced"))


def category_means(features: DataFrame, column: str = TARGET_COLUMN, target: str = "amount",
                   count: str | None = None) -> DataFrame:
    """Fit the target encoding: mean non-NULL target per non-NULL value of ``column``.

    With ``count``, ``target`` is a decimal sum of that many values (see :func:`level_totals`).
    """
    mean = F.avg(target)
    if count:  # a sum of 28 whole digits leaves ten decimals to the quotient, as many as F.avg gives
        mean = F.sum(target).cast("decimal(34,6)") / F.sum(count)
    return features.where(F.col(column).isNotNull()).groupBy(column) \
        .agg(mean.cast("double").alias(f"{column}_target_encoded"))


def apply_target_encoding(df: DataFrame, means: DataFrame, column: str = TARGET_COLUMN) -> DataFrame:
    """Add ``<column>_target_encoded``; the source column stays."""
    return df.join(means, column, "left")


def target_encode(features: DataFrame, column: str = TARGET_COLUMN, target: str = "amount") -> DataFrame:
    """``sales_id, <column>, <column>_target_encoded``; each row's own target counts.

    The fitted means are stored first, like the codes of :func:`label_encode`.
    """
    means = stage(category_means(features, column, target), "category_means")
    return apply_target_encoding(features.select("sales_id", column), means, column) \
        .select("sales_id", column, f"{column}_target_encoded")


def target_encoding_summary(encoded: DataFrame, column: str = TARGET_COLUMN) -> DataFrame:
    """One row: n, min, max, mean and sample deviation of the encoded column over all rows.

    Rows are counted per value first, so the deviation of equal values is exactly 0.
    """
    code = F.col(f"{column}_target_encoded")
    counts = encoded.where(code.isNotNull()).groupBy(code.alias("code")).agg(F.count(F.lit(1)).alias("w"))
    totals = counts.agg(F.sum("w").alias("n"), F.min("code").alias("min"), F.max("code").alias("max"),
                        (F.sum(F.col("code") * F.col("w")) / F.sum("w")).alias("mean"),
                        F.collect_list(F.struct("code", "w")).alias("codes"))  # a value per category
    mean = F.when(F.col("min") == F.col("max"), F.col("min")).otherwise(F.col("mean"))
    squares = F.aggregate("codes", F.lit(0.0), lambda s, c: s + c["w"] * F.pow(c["code"] - F.col("mean"), F.lit(2)))
    return totals.withColumn("mean", mean).select(
        F.coalesce("n", F.lit(0)).alias("n"), "min", "max", "mean",
        F.when(F.col("n") >= 2, F.sqrt(squares / (F.col("n") - 1))).alias("stddev"))


def category_revenue_profile(features: DataFrame) -> DataFrame:
    """Number of sales and mean amount per category name."""
    return features.where(F.col("category_name").isNotNull()).groupBy("category_name").agg(
        F.count(F.lit(1)).alias("sales"), F.avg("amount").cast("double").alias("mean_amount"))


def model_columns(levels: dict[str, list[str]]) -> list[str]:
    kept = [c for c in FEATURE_COLUMNS if c not in levels]
    return kept + [f"{c}_{v}" for c, values in levels.items() for v in values] + [f"{TARGET_COLUMN}_target_encoded"]


def encode_model_table(features: DataFrame, levels: dict[str, list[str]], mapping: DataFrame,
                       means: DataFrame) -> DataFrame:
    """Apply fitted encodings: label codes in place, one-hot indicators, category mean."""
    wide = features.select("*", *one_hot_columns(levels)).drop(*levels)
    wide = apply_label_codes(wide, mapping)
    wide = apply_target_encoding(wide, means)
    return wide.select(*model_columns(levels))


# ------------------------------------------------------------- reference SQL

EMPLOYEE_FEATURES_SQL = "WITH " + SALES + """
SELECT s.sales_id, s.salesperson_id, st.gender,
       """ + whole_years_sql("st.birth_date", "st.hire_date") + """ AS age_at_hire,
       """ + whole_years_sql("st.hire_date", "s.sales_date") + """ AS experience_at_sale
FROM sales s LEFT JOIN sales_staff st ON st.employee_id = s.salesperson_id"""

EMPLOYEE_STATS_BY_GENDER_SQL = "WITH " + SALES + """,
e AS (SELECT st.gender,
             """ + whole_years_sql("st.birth_date", "st.hire_date") + """ AS a,
             """ + whole_years_sql("st.hire_date", "s.sales_date") + """ AS x
      FROM sales s LEFT JOIN sales_staff st ON st.employee_id = s.salesperson_id),
g AS (SELECT gender, count(*) AS sales, sum(a) AS sa, count(a) AS na, sum(x) AS sx, count(x) AS nx
      FROM e WHERE gender IS NOT NULL GROUP BY 1),
r AS (SELECT *, floor(10.0 * sa / na) AS qa, 10 * sa - floor(10.0 * sa / na) * na AS ra,
                floor(10.0 * sx / nx) AS qx, 10 * sx - floor(10.0 * sx / nx) * nx AS rx FROM g)
SELECT gender, sales,
       CASE WHEN na > 0 THEN (qa + CASE WHEN 2 * ra > na OR (2 * ra = na AND qa % 2 = 1) THEN 1 ELSE 0 END) / 10.0 END
           AS mean_age_at_hire,
       CASE WHEN nx > 0 THEN (qx + CASE WHEN 2 * rx > nx OR (2 * rx = nx AND qx % 2 = 1) THEN 1 ELSE 0 END) / 10.0 END
           AS mean_experience_at_sale
FROM r"""

ENRICH_DIMENSIONS_SQL = "WITH " + SALES + """
SELECT s.sales_id, s.product_id, p.product_class, p.resistant, p.is_allergic, p.category_id, c.category_name,
       s.customer_id, a.city_id, ci.country_id
FROM sales s LEFT JOIN product_catalog p ON p.product_id = s.product_id
LEFT JOIN product_categories c ON c.category_id = p.category_id
LEFT JOIN customer_accounts a ON a.customer_id = s.customer_id
LEFT JOIN cities ci ON ci.city_id = a.city_id"""

FEATURE_TABLE_SQL = "WITH " + FEATURES + "\nSELECT * FROM features"

# Levels present in these tables; the Spark job discovers them from the data.
_CLASS_LEVELS = ["High", "Low", "Medium"]
_RESISTANT_LEVELS = ["Durable", "Unknown", "Weak"]

ONE_HOT_ENCODE_SQL = "WITH " + FEATURES + "\nSELECT sales_id, " + one_hot_sql("product_class", _CLASS_LEVELS) \
    + ", " + one_hot_sql("resistant", _RESISTANT_LEVELS) + " FROM features"

LABEL_ENCODE_SQL = "WITH " + LABELS + "\nSELECT f.sales_id, " + ", ".join(
    label_code_sql(c, "f") for c in ("gender", "day_type", "is_allergic")) + " FROM features f"

LABEL_MAPPING_SQL = "WITH " + LABELS + "\nSELECT * FROM labels"

TARGET_ENCODE_SQL = "WITH " + LABELS + """
SELECT f.sales_id, f.category_name, m.category_name_target_encoded
FROM features f LEFT JOIN category_means m ON m.category_name = f.category_name"""

CATEGORY_REVENUE_PROFILE_SQL = "WITH " + FEATURES + """
SELECT category_name, count(*) AS sales, CAST(avg(amount) AS DOUBLE) AS mean_amount
FROM features WHERE category_name IS NOT NULL GROUP BY 1"""

TARGET_ENCODING_SUMMARY_SQL = "WITH " + LABELS + """
SELECT count(v) AS n, min(v) AS min, max(v) AS max, avg(v) AS mean, stddev_samp(v) AS stddev
FROM (SELECT m.category_name_target_encoded AS v
      FROM features f LEFT JOIN category_means m ON m.category_name = f.category_name)"""

MODEL_DATASET_SQL = "WITH " + LABELS + """
SELECT f.sales_id, f.product_id, """ + label_code_sql("is_allergic", "f") + """, f.category_id, f.category_name,
       f.quantity, f.price, f.discount, f.amount, f.is_outlier, f.hour, f.day_of_week,
       """ + label_code_sql("day_type", "f") + """, f.salesperson_id, """ + label_code_sql("gender", "f") + """,
       f.age_at_hire, f.experience_at_sale, f.city_id, f.country_id,
       """ + one_hot_sql("product_class", _CLASS_LEVELS) + ", " + one_hot_sql("resistant", _RESISTANT_LEVELS) + """,
       m.category_name_target_encoded
FROM features f LEFT JOIN category_means m ON m.category_name = f.category_name"""
