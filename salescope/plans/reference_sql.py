"""Shared pieces of the reference SQL (DuckDB dialect) that the plan modules use to
state their results independently of the Spark code. Views are named after the tables."""

# One row per sales_id: repeated deliveries are identical rows.
SALES = "sales AS (SELECT DISTINCT * FROM retail_sales)"

# Sales priced from the catalogue, exact decimal amount.
PRICED = SALES + """,
priced AS (
  SELECT s.*, p.price,
         CAST(CAST(s.quantity AS DECIMAL(18,0)) * p.price * (1 - s.discount) AS DECIMAL(38,6)) AS amount
  FROM sales s LEFT JOIN product_catalog p ON p.product_id = s.product_id)"""

# Daily revenue of dated priced sales.
DAILY = PRICED + """,
daily AS (
  SELECT CAST(sales_date AS DATE) AS day, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,6)) AS revenue
  FROM priced WHERE sales_date IS NOT NULL GROUP BY 1)"""


def hundredths(part: str, whole: str) -> str:
    """100 * part / whole in hundredths, rounded half away from zero, exact."""
    return (f"(CASE WHEN {whole} <> 0 THEN ((abs({part}) * 20000 + abs({whole})) // (2 * abs({whole})))"
            f" * (CASE WHEN ({part} < 0) <> ({whole} < 0) AND {part} <> 0 THEN -1 ELSE 1 END) END)")


def label(h: str) -> str:
    """Hundredths as '14.3%' / '7.25%' text."""
    return (f"(CASE WHEN {h} IS NOT NULL THEN (CASE WHEN {h} < 0 THEN '-' ELSE '' END)"
            f" || CAST(abs({h}) // 100 AS VARCHAR) || '.' || (CASE WHEN abs({h}) % 10 = 0"
            f" THEN CAST((abs({h}) % 100) // 10 AS VARCHAR) ELSE lpad(CAST(abs({h}) % 100 AS VARCHAR), 2, '0') END)"
            f" || '%' END)")


def whole_years_sql(start: str, end: str) -> str:
    """floor(floor(elapsed days) / 365.25) between two timestamps."""
    return (f"CAST(floor(floor((epoch_us({end}) - epoch_us({start})) / 86400000000.0) / 365.25) AS BIGINT)")


# The 21-column feature table (outlier bounds from exact quartiles of the amount).
FEATURES = PRICED + """,
q AS (SELECT quantile_cont(CAST(amount AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(amount AS DOUBLE), 0.75) AS q3 FROM priced),
features AS (
  SELECT p.sales_id, p.product_id, c.product_class, c.resistant, c.is_allergic, c.category_id, k.category_name,
         p.quantity, p.price, p.discount, p.amount,
         CAST(CASE WHEN p.amount < q.q1 - 1.5 * (q.q3 - q.q1) OR p.amount > q.q3 + 1.5 * (q.q3 - q.q1)
                   THEN 1 ELSE 0 END AS INTEGER) AS is_outlier,
         CAST(hour(p.sales_date) AS INTEGER) AS hour, CAST(isodow(p.sales_date) - 1 AS INTEGER) AS day_of_week,
         CASE WHEN isodow(p.sales_date) <= 5 THEN 'weekday' ELSE 'weekend' END AS day_type,
         p.salesperson_id, st.gender,
         """ + whole_years_sql("st.birth_date", "st.hire_date") + """ AS age_at_hire,
         """ + whole_years_sql("st.hire_date", "p.sales_date") + """ AS experience_at_sale,
         ca.city_id, ci.country_id
  FROM priced p CROSS JOIN q
  LEFT JOIN product_catalog c ON c.product_id = p.product_id
  LEFT JOIN product_categories k ON k.category_id = c.category_id
  LEFT JOIN sales_staff st ON st.employee_id = p.salesperson_id
  LEFT JOIN customer_accounts ca ON ca.customer_id = p.customer_id
  LEFT JOIN cities ci ON ci.city_id = ca.city_id)"""

# Label codes per column: sorted distinct values from 0, NULL last.
LABELS = FEATURES + """,
label_values AS (
  SELECT DISTINCT 'gender' AS column_name, gender AS value FROM features
  UNION SELECT DISTINCT 'day_type', day_type FROM features
  UNION SELECT DISTINCT 'is_allergic', is_allergic FROM features),
labels AS (SELECT column_name, value,
                  CAST(row_number() OVER (PARTITION BY column_name ORDER BY value ASC NULLS LAST) - 1 AS INTEGER) AS code
           FROM label_values),
category_means AS (SELECT category_name, CAST(avg(amount) AS DOUBLE) AS category_name_target_encoded
                   FROM features WHERE category_name IS NOT NULL GROUP BY 1)"""


def one_hot_sql(column: str, levels: list[str]) -> str:
    return ", ".join(f"CAST({column} IS NOT DISTINCT FROM '{v}' AS INTEGER) AS {column}_{v}" for v in levels)


def label_code_sql(column: str, alias: str) -> str:
    return (f"(SELECT code FROM labels l WHERE l.column_name = '{column}' AND l.value IS NOT DISTINCT FROM "
            f"{alias}.{column}) AS {column}")
