"""Running per-product units and per-day revenue over history plus streamed sales.

The streamed part is a checkpointed streaming aggregation in complete mode; its
state holds one row per product or per day, so it stays small however long the
stream runs. Each micro-batch merges that aggregate with the history's aggregate
(computed once, stored as a seed table) and overwrites the result table. Days have
no watermark: a sale arriving late is added to its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salescope.functions.expressions import AMOUNT_TYPE, calendar_day, line_amount
from salescope.plans.ingest import FEED_LINES
from salescope.plans.reference_sql import SALES


def product_units(sales: DataFrame) -> DataFrame:
    """``product_id, total_units, sales, last_sale_at`` (works on a stream or a batch)."""
    return sales.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").alias("total_units"), F.count(F.lit(1)).alias("sales"),
        F.max("sales_date").alias("last_sale_at"))


def merge_product_units(history: DataFrame, streamed: DataFrame) -> DataFrame:
    h, s = history.alias("h"), streamed.alias("s")
    units = F.when(F.col("h.total_units").isNull() & F.col("s.total_units").isNull(), F.lit(None)) \
        .otherwise(F.coalesce("h.total_units", F.lit(0)) + F.coalesce("s.total_units", F.lit(0)))
    return h.join(s, "product_id", "full").select(
        "product_id", units.cast("long").alias("total_units"),
        (F.coalesce("h.sales", F.lit(0)) + F.coalesce("s.sales", F.lit(0))).cast("long").alias("sales"),
        F.greatest("h.last_sale_at", "s.last_sale_at").alias("last_sale_at"))


def daily_amounts(sales: DataFrame, products: DataFrame) -> DataFrame:
    """``day, revenue`` (works on a stream or a batch); prices from the catalogue."""
    priced = sales.where(F.col("sales_date").isNotNull()) \
        .join(products.select("product_id", "price"), "product_id", "left")
    return priced.groupBy(calendar_day("sales_date").alias("day")).agg(
        F.coalesce(F.sum(line_amount()), F.lit(0)).cast(AMOUNT_TYPE).alias("revenue"))


def merge_daily(history: DataFrame, streamed: DataFrame) -> DataFrame:
    h, s = history.alias("h"), streamed.alias("s")
    return h.join(s, "day", "full").select(
        "day", (F.coalesce("h.revenue", F.lit(0)) + F.coalesce("s.revenue", F.lit(0))).cast(AMOUNT_TYPE)
        .alias("revenue"))


def start_merged_totals(streamed: DataFrame, seed_path: str, merge, out_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Run a complete-mode aggregate and, per micro-batch, overwrite ``out_path`` with
    its merge with the history seed stored at ``seed_path``."""
    def publish(batch: DataFrame, _epoch: int) -> None:
        seed = batch.sparkSession.read.parquet(seed_path)
        merge(seed, batch).write.mode("overwrite").parquet(out_path)

    writer = streamed.writeStream.outputMode("complete").option("checkpointLocation", checkpoint) \
        .foreachBatch(publish)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ------------------------------------------------------------- reference SQL
# The final state after the whole feed equals these batch definitions over the
# history plus the appended feed sales.

_ALL_SALES = SALES + ", " + FEED_LINES + """,
all_sales AS (SELECT * FROM sales UNION ALL SELECT * EXCLUDE (feed_seq, batch_id) FROM feed_new)"""

STREAMING_PRODUCT_UNITS_SQL = "WITH " + _ALL_SALES + """
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_units, count(*) AS sales, max(sales_date) AS last_sale_at
FROM all_sales WHERE product_id IS NOT NULL GROUP BY 1"""

STREAMING_DAILY_REVENUE_SQL = "WITH " + _ALL_SALES + """
SELECT CAST(s.sales_date AS DATE) AS day,
       CAST(coalesce(sum(CAST(s.quantity AS DECIMAL(18,0)) * p.price * (1 - s.discount)), 0) AS DECIMAL(38,6)) AS revenue
FROM all_sales s LEFT JOIN product_catalog p USING (product_id) WHERE s.sales_date IS NOT NULL GROUP BY 1"""
