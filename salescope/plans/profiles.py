"""Reference SQL for the profiling jobs (zero totals, value counts, levels, numeric
summaries, histograms and key audits) over the retail tables."""

from salescope.plans.reference_sql import PRICED, SALES, whole_years_sql
from salescope.sources.tables import SALES_SCHEMA

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, CAST({i + 1} AS INTEGER) AS position, "
    f"'{f.dataType.simpleString()}' AS data_type, count({f.name}) AS non_null, "
    f"count(*) - count({f.name}) AS nulls, count(*) AS rows FROM retail_sales"
    for i, f in enumerate(SALES_SCHEMA.fields))

ZERO_VALUE_AUDIT_SQL = "WITH " + SALES + """
SELECT count(*) AS sales, count(*) FILTER (total_price = 0) AS zero_sales,
       count(*) FILTER (total_price IS NULL) AS null_sales,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (total_price = 0) * 100.0 / count(*) END AS zero_pct
FROM sales"""

VALUE_COUNTS_SQL = "WITH " + SALES + """
SELECT total_price AS value, count(*) AS rows, count(*) * 100.0 / (SELECT count(*) FROM sales) AS pct
FROM sales WHERE total_price IS NOT NULL GROUP BY 1"""

DISTINCT_VALUES_SQL = """
SELECT 'product_class' AS column_name, product_class AS value, count(*) AS products
FROM product_catalog WHERE product_class IS NOT NULL GROUP BY 2
UNION ALL SELECT 'resistant', resistant, count(*) FROM product_catalog WHERE resistant IS NOT NULL GROUP BY 2
UNION ALL SELECT 'is_allergic', is_allergic, count(*) FROM product_catalog WHERE is_allergic IS NOT NULL GROUP BY 2"""


def _stats(measure: str, expr: str, source: str) -> str:
    return (f"SELECT '{measure}' AS measure, count({expr}) AS n, CAST(min({expr}) AS DOUBLE) AS min, "
            f"CAST(max({expr}) AS DOUBLE) AS max, CAST(avg({expr}) AS DOUBLE) AS mean, "
            f"CAST(sum({expr}) AS DOUBLE) AS sum, "
            f"CASE WHEN count({expr}) >= 2 THEN stddev_samp(CAST({expr} AS DOUBLE)) END AS stddev FROM {source}")


NUMERIC_SUMMARY_SQL = "WITH " + PRICED + """,
per_sale AS (SELECT p.amount, """ + whole_years_sql("st.birth_date", "st.hire_date") + """ AS age_at_hire,
                    """ + whole_years_sql("st.hire_date", "p.sales_date") + """ AS experience_at_sale
             FROM priced p LEFT JOIN sales_staff st ON st.employee_id = p.salesperson_id)
""" + "\nUNION ALL\n".join([_stats("price", "price", "product_catalog"), _stats("amount", "amount", "per_sale"),
                            _stats("age_at_hire", "age_at_hire", "per_sale"),
                            _stats("experience_at_sale", "experience_at_sale", "per_sale")])


def _histogram(values: str, column: str, bins: int) -> str:
    return f"""
  (SELECT b AS bin, lo + b * w AS lower, lo + (b + 1) * w AS upper,
          (SELECT count(*) FROM {values} v WHERE v.{column} IS NOT NULL
             AND least(CAST(floor((CAST(v.{column} AS DOUBLE) - lo) / w) AS INTEGER), {bins - 1}) = b) AS rows
   FROM (SELECT CAST(range AS INTEGER) AS b FROM range({bins})),
        (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
                ((CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END) - (CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END))
                / {bins} AS w
         FROM (SELECT CAST(min({column}) AS DOUBLE) AS mn, CAST(max({column}) AS DOUBLE) AS mx FROM {values}))
   WHERE lo IS NOT NULL)"""


AMOUNT_HISTOGRAM_SQL = "WITH " + PRICED + "\nSELECT * FROM " + _histogram("priced", "amount", 50)

TENURE_HISTOGRAM_SQL = "WITH " + SALES + """,
e AS (SELECT """ + whole_years_sql("st.birth_date", "st.hire_date") + """ AS age_at_hire,
             """ + whole_years_sql("st.hire_date", "s.sales_date") + """ AS experience_at_sale
      FROM sales s LEFT JOIN sales_staff st ON st.employee_id = s.salesperson_id)
SELECT 'age_at_hire' AS column_name, * FROM """ + _histogram("e", "age_at_hire", 15) + """
UNION ALL SELECT 'experience_at_sale', * FROM """ + _histogram("e", "experience_at_sale", 15)


def _audit(key: str, dim: str, dim_key: str) -> str:
    return f"""SELECT '{key}' AS key_column, count(*) AS sales, count(*) FILTER ({key} IS NULL) AS null_sales,
       count(*) FILTER ({key} IS NOT NULL AND {key} NOT IN (SELECT {dim_key} FROM {dim})) AS orphan_sales,
       count(DISTINCT {key}) FILTER ({key} NOT IN (SELECT {dim_key} FROM {dim})) AS orphan_keys FROM sales"""


ORPHAN_KEY_AUDIT_SQL = "WITH " + SALES + "\n" + "\nUNION ALL\n".join([
    _audit("product_id", "product_catalog", "product_id"), _audit("salesperson_id", "sales_staff", "employee_id"),
    _audit("customer_id", "customer_accounts", "customer_id")])
