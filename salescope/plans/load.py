"""The load run: from landed feed lines to stored sales, alerts and daily revenue.

Every step of a load writes a table, or its load's part of one, of its own, and a load
counts as done once its report stands in the ledger. A load that was stopped is taken up
by the next run: finished steps are kept, the unfinished one starts anew, and the lines
are those that the load had begun with. Running totals have a version per load, so that
a load reads its own sales and the version before, not the whole history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.expressions import AMOUNT_TYPE, calendar_day, line_amount
from salescope.plans import alerts, ingest
from salescope.plans.reference_sql import PRICED
from salescope.session import path_exists, stage, write_once
from salescope.sources import sale_ids

HISTORY = sale_ids.HISTORY
LOAD_COLUMNS = ["batch_id", "lines", "rejected", "already_known", "appended", "units", "revenue", "alerts"]


def _daily(sales: DataFrame, products: DataFrame) -> DataFrame:
    """``day, revenue`` of dated sales."""
    priced = sales.where(F.col("sales_date").isNotNull()).join(products.select("product_id", "price"), "product_id", "left")
    return priced.groupBy(calendar_day("sales_date").alias("day")).agg(_revenue(line_amount()))


def _revenue(amount: Column | str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(AMOUNT_TYPE).alias("revenue")


def next_load(spark: SparkSession, out: str) -> int:
    """The number of the load that was not finished, or else of a new one."""
    load = 0
    while path_exists(spark, f"{out}/ledger/load={load}/_SUCCESS"):
        load += 1
    return load


def sales_load(feed: DataFrame, history: DataFrame, products: DataFrame, out: str,
               threshold: int = alerts.DEFAULT_THRESHOLD,
               step: Callable[[Callable[[], DataFrame], str, SparkSession], DataFrame] = write_once) -> DataFrame:
    """Load ``feed`` onto ``history`` and return a row per landing batch, from the ledger.

    Under ``out`` lie the quarantine, the appended sales, the alert log, the daily revenue and
    the ledger. Lines are taken in feed_seq order; a valid line is already known if its sale is
    stored or came on an earlier line. ``step`` stores the result of a step once.
    """
    spark, load = feed.sparkSession, next_load(feed.sparkSession, out)
    here, before = f"load={load}", f"load={load - 1}"

    # What the history starts with; later loads never read it again.
    seeds = step(lambda: alerts.alert_seeds(stage(history.dropDuplicates(["sales_id"]).select(
        "sales_id", "product_id", "quantity", "sales_date"), "alert_history"), products, threshold), f"{out}/alert_seeds", spark)
    step(lambda: seeds.select("product_id", "quantity"), f"{out}/product_units/load={HISTORY}", spark)
    step(lambda: _daily(history.dropDuplicates(["sales_id"]), products), f"{out}/daily_revenue/load={HISTORY}", spark)
    sale_ids.build_once(history, f"{out}/sale_ids")

    last = step(lambda: feed.agg(F.max("feed_seq").alias("last")), f"{out}/scope/{here}", spark).first()["last"]
    parsed = ingest.parse_feed(feed.where(F.col("feed_seq") <= last))
    rejected = step(lambda: ingest.quarantine(parsed), f"{out}/quarantine/{here}", spark)

    def new() -> DataFrame:
        candidates = stage(ingest.first_valid_lines(parsed), "load_lines")
        return ingest.new_sales(candidates, sale_ids.stored(candidates, load, f"{out}/sale_ids"))

    appended = step(new, f"{out}/sales/{here}", spark)
    sale_ids.note(appended, load, f"{out}/sale_ids")

    # The log skips products that it holds, so a stopped step can write to it again.
    log, units = f"{out}/alert_log", spark.read.parquet(f"{out}/product_units/{before}")
    prior = seeds.where("alerted").select("product_id").union(alerts.read_alert_log(spark, log).select("product_id"))
    alerts.append_alerts(spark, alerts.incremental_alerts(units, appended, products, threshold, prior=prior), log, "feed_seq")
    step(lambda: alerts.added_units(units, appended), f"{out}/product_units/{here}", spark)

    daily = spark.read.parquet(f"{out}/daily_revenue/{before}")
    step(lambda: daily.union(_daily(appended, products)).groupBy("day").agg(_revenue("revenue")),
         f"{out}/daily_revenue/{here}", spark)

    def report() -> DataFrame:
        lines = feed.where(F.col("feed_seq") <= last).groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"))
        bad = rejected.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rejected"))
        alerting = alerts.read_alert_log(spark, log).select("sales_id", F.lit(1).alias("alert"))
        new = appended.join(products.select("product_id", "price"), "product_id", "left").join(alerting, "sales_id", "left") \
            .groupBy("batch_id").agg(F.count(F.lit(1)).alias("appended"), F.sum("quantity").alias("units"),
                                     _revenue(line_amount()), F.count("alert").alias("alerts"))
        counted = {c: F.coalesce(c, F.lit(0)) for c in ("rejected", "appended", "units", "alerts")}
        return lines.join(bad, "batch_id", "left").join(new, "batch_id", "left").withColumns(counted) \
            .withColumns({"revenue": F.coalesce("revenue", F.lit(0)).cast(AMOUNT_TYPE),
                          "already_known": F.col("lines") - F.col("rejected") - F.col("appended")}).select(*LOAD_COLUMNS)

    return step(report, f"{out}/ledger/{here}", spark)


# ------------------------------------------------------------- reference SQL

def sales_load_sql(threshold: int = alerts.DEFAULT_THRESHOLD) -> str:
    return "WITH " + PRICED + ", " + ingest.FEED_LINES + f""",
raised AS (SELECT sales_id FROM ({alerts.incremental_alerts_sql(threshold)})),
new AS (SELECT n.batch_id, count(*) AS appended, sum(n.quantity) AS units, count(r.sales_id) AS alerts,
               sum(CAST(n.quantity AS DECIMAL(18,0)) * p.price * (1 - n.discount)) AS revenue
        FROM feed_new n LEFT JOIN product_catalog p USING (product_id) LEFT JOIN raised r USING (sales_id) GROUP BY 1),
lines AS (SELECT batch_id, count(*) AS lines, count(reason) AS rejected FROM feed_checked GROUP BY 1)
SELECT l.batch_id, l.lines, l.rejected, l.lines - l.rejected - coalesce(n.appended, 0) AS already_known,
       coalesce(n.appended, 0) AS appended, CAST(coalesce(n.units, 0) AS BIGINT) AS units,
       CAST(coalesce(n.revenue, 0) AS DECIMAL(38,6)) AS revenue, coalesce(n.alerts, 0) AS alerts
FROM lines l LEFT JOIN new n USING (batch_id)"""


SALES_LOAD_SQL = sales_load_sql()
