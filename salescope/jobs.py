"""Jobs over a folder of retail Parquet tables.

Each job takes a ``SparkSession`` and the folder holding the tables (or a
``RetailTables`` describing it, for example one whose sales are already
deduplicated) and returns a DataFrame. Jobs that must store something (exports,
logs, streams) write under a fresh folder of the session's ``spark.checkpoint.dir``
unless given ``output_dir``, and return what they wrote, read back. Parameters keep
the defaults of the original analyses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.expressions import AMOUNT_TYPE, whole_years
from salescope.operators import profiling, quantiles
from salescope.plans import (alerts, breakdowns, customers, features, forecast, ingest, load, outliers, periods,
                             pricing, rankings)
from salescope.session import new_work_dir, stage, staged_tables_released, write_once
from salescope.sources import sinks
from salescope.sources.tables import SALES_COLUMNS, SALES_SCHEMA, RetailTables
from salescope.streaming import alert_stream, ingest_stream, totals_stream


def _tables(spark: SparkSession, tables_dir: str | RetailTables) -> RetailTables:
    """``tables_dir`` is a folder path or an already configured ``RetailTables``."""
    return tables_dir if isinstance(tables_dir, RetailTables) else RetailTables(spark, tables_dir)


# ---------------------------------------------------------------- rankings

def top_products(spark: SparkSession, tables_dir: str | RetailTables, k: int = 5) -> DataFrame:
    t = _tables(spark, tables_dir)
    return rankings.top_products(t.sales, t.products, k)


def top_seller_per_product(spark: SparkSession, tables_dir: str | RetailTables, k: int = 5) -> DataFrame:
    t = _tables(spark, tables_dir)
    return rankings.top_seller_per_product(t.sales, t.products, t.employees, k)


def seller_share_ranking(spark: SparkSession, tables_dir: str | RetailTables, k: int = 5) -> DataFrame:
    t = _tables(spark, tables_dir)
    return rankings.seller_share_ranking(t.sales, t.products, t.employees, k)


def seller_concentration(spark: SparkSession, tables_dir: str | RetailTables, k: int = 5,
                         threshold_pct: float = 10.0) -> DataFrame:
    t = _tables(spark, tables_dir)
    return rankings.seller_concentration(t.sales, t.products, t.employees, k, threshold_pct)


def product_unique_customers(spark: SparkSession, tables_dir: str | RetailTables, k: int = 5) -> DataFrame:
    t = _tables(spark, tables_dir)
    return rankings.product_unique_customers(t.sales, t.products, k)


def customer_reach(spark: SparkSession, tables_dir: str | RetailTables, k: int = 5) -> DataFrame:
    t = _tables(spark, tables_dir)
    return rankings.customer_reach(t.sales, t.products, k)


def category_share(spark: SparkSession, tables_dir: str | RetailTables, k: int = 5) -> DataFrame:
    t = _tables(spark, tables_dir)
    return rankings.category_share(t.sales, t.products, t.categories, k)


def top_products_with_category(spark: SparkSession, tables_dir: str | RetailTables, k: int = 10) -> DataFrame:
    t = _tables(spark, tables_dir)
    return rankings.top_products_with_category(t.sales, t.products, t.categories, k)


def category_product_ranking(spark: SparkSession, tables_dir: str | RetailTables, k: int = 10) -> DataFrame:
    t = _tables(spark, tables_dir)
    return rankings.category_product_ranking(t.sales, t.products, t.categories, k)


def top_products_category_rank(spark: SparkSession, tables_dir: str | RetailTables, k: int = 10) -> DataFrame:
    t = _tables(spark, tables_dir)
    return rankings.top_products_category_rank(t.sales, t.products, t.categories, k)


def seller_product_units(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    return rankings.seller_product_units(_tables(spark, tables_dir).sales)


def ranking_report(spark: SparkSession, tables_dir: str | RetailTables, k: int = 5, threshold_pct: float = 10.0) -> DataFrame:
    t = _tables(spark, tables_dir)
    return rankings.ranking_report(t.sales, t.products, t.categories, t.employees, k, threshold_pct)


# ------------------------------------------------------- pricing and time

def _priced(t: RetailTables) -> DataFrame:
    return pricing.priced_sales(t.sales, t.products)


def priced_sales(spark: SparkSession, tables_dir: str | RetailTables, output_dir: str | None = None) -> DataFrame:
    """Price every sale, export the result as headed CSV (overwriting) and return the
    export read back with its declared schema."""
    t = _tables(spark, tables_dir)
    path = f"{output_dir or new_work_dir(spark, 'priced_sales')}/priced_sales_csv"
    sinks.csv_sink(_priced(t), path)
    return periods.read_priced_export(spark, path)


def revenue_by_hour(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    return pricing.revenue_by_hour(_priced(_tables(spark, tables_dir)))


def peak_hour(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    return pricing.peak_hour(_priced(_tables(spark, tables_dir)))


def top_hours(spark: SparkSession, tables_dir: str | RetailTables, k: int = 5) -> DataFrame:
    return pricing.top_hours(_priced(_tables(spark, tables_dir)), k)


def revenue_by_day_type(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    return pricing.revenue_by_day_type(_priced(_tables(spark, tables_dir)))


def weekday_weekend_gap(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    return pricing.weekday_weekend_gap(_priced(_tables(spark, tables_dir)))


def revenue_by_weekday(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    return pricing.revenue_by_weekday(_priced(_tables(spark, tables_dir)))


def day_type_share(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    return pricing.day_type_share(_priced(_tables(spark, tables_dir)))


def revenue_report_labels(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    return pricing.revenue_report_labels(_priced(_tables(spark, tables_dir)))


# ------------------------------------------------------------ best period

def _daily(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    return periods.daily_revenue(_priced(_tables(spark, tables_dir)))


def daily_revenue(spark: SparkSession, tables_dir: str | RetailTables, output_dir: str | None = None) -> DataFrame:
    """The daily series read from the priced-sales export, as the period analysis
    consumes it: declared schema, strict date parsing."""
    t = _tables(spark, tables_dir)
    path = f"{output_dir or new_work_dir(spark, 'daily_revenue')}/priced_sales_csv"
    sinks.csv_sink(_priced(t), path)
    return periods.daily_revenue(periods.read_priced_export(spark, path))


def series_coverage(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    return periods.series_coverage(_daily(spark, tables_dir))


def best_period(spark: SparkSession, tables_dir: str | RetailTables, n: int = 5) -> DataFrame:
    return periods.best_period(_daily(spark, tables_dir), n)


def best_period_breakdown(spark: SparkSession, tables_dir: str | RetailTables, n: int = 5) -> DataFrame:
    return periods.best_period_breakdown(_daily(spark, tables_dir), n)


def best_period_cumulative(spark: SparkSession, tables_dir: str | RetailTables, n: int = 5) -> DataFrame:
    return periods.best_period_cumulative(_daily(spark, tables_dir), n)


def best_day(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    return periods.best_day(_daily(spark, tables_dir))


def period_reconciliation(spark: SparkSession, tables_dir: str | RetailTables, n: int = 5, tolerance: float = 0.01) -> DataFrame:
    return periods.period_reconciliation(_daily(spark, tables_dir), n, tolerance)


def rolling_revenue(spark: SparkSession, tables_dir: str | RetailTables, n: int = 5) -> DataFrame:
    return periods.rolling_revenue(_daily(spark, tables_dir), n)


def cumulative_revenue(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    return periods.cumulative_revenue(_daily(spark, tables_dir))


def group_stability(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    return periods.weekday_stability(_daily(spark, tables_dir))


def best_period_sweep(spark: SparkSession, tables_dir: str | RetailTables, max_n: int = 14) -> DataFrame:
    return periods.best_period_sweep(_daily(spark, tables_dir), max_n)


# ------------------------------------------------------ outliers, profiles

def iqr_bounds(spark: SparkSession, tables_dir: str | RetailTables, factor: float = 1.5) -> DataFrame:
    return outliers.iqr_bounds(_priced(_tables(spark, tables_dir)), factor)


def flag_outliers(spark: SparkSession, tables_dir: str | RetailTables, factor: float = 1.5) -> DataFrame:
    return outliers.flag_outliers(_priced(_tables(spark, tables_dir)), factor)


def outlier_summary(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    return outliers.outlier_summary(flag_outliers(spark, tables_dir))


def outlier_sample(spark: SparkSession, tables_dir: str | RetailTables, n: int = 5) -> DataFrame:
    priced = _priced(_tables(spark, tables_dir))
    return outliers.outlier_sample(outliers.flag_outliers(priced), priced, n)


def outlier_box_stats(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    return outliers.outlier_box_stats(flag_outliers(spark, tables_dir))


def exact_quantiles(spark: SparkSession, tables_dir: str | RetailTables,
                    probs: tuple[float, ...] = (0.05, 0.25, 0.5, 0.75, 0.95)) -> DataFrame:
    return quantiles.exact_quantiles(_priced(_tables(spark, tables_dir)), "amount", probs)


def approx_amount_quantiles(spark: SparkSession, tables_dir: str | RetailTables,
                            probs: tuple[float, ...] = (0.05, 0.25, 0.5, 0.75, 0.95),
                            accuracy: int = 10_000) -> DataFrame:
    q = quantiles.approx_quantiles(_priced(_tables(spark, tables_dir)), "amount", probs, accuracy)
    return q.select("prob", F.col("quantile").cast(AMOUNT_TYPE).alias("amount_quantile"))


def approx_unique_customers(spark: SparkSession, tables_dir: str | RetailTables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per sold catalogue product (HyperLogLog++ sketches,
    relative standard deviation ``rsd``), with the exact sale count."""
    t = _tables(spark, tables_dir)
    per_product = t.sales.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("est_customers"),
        F.count(F.lit(1)).alias("exact_sales"))
    return per_product.join(t.products.select("product_id"), "product_id", "left_semi")


def amount_histogram(spark: SparkSession, tables_dir: str | RetailTables, bins: int = 50) -> DataFrame:
    return profiling.equal_width_histogram(_priced(_tables(spark, tables_dir)), "amount", bins)


def tenure_histogram(spark: SparkSession, tables_dir: str | RetailTables, bins: int = 15) -> DataFrame:
    t = _tables(spark, tables_dir)
    emp = features.employee_features(t.sales, t.employees)
    return profiling.equal_width_histograms(emp, ["age_at_hire", "experience_at_sale"], bins)


def table_profile(spark: SparkSession, tables_dir: str | RetailTables, table: str = "retail_sales") -> DataFrame:
    return profiling.table_profile(_tables(spark, tables_dir).raw(table))


def zero_value_audit(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    """How much of the stored sale total is zero or missing."""
    sales = _tables(spark, tables_dir).sales
    counts = sales.agg(F.count(F.lit(1)).alias("sales"),
                       F.count_if(F.col("total_price") == 0).alias("zero_sales"),
                       F.count_if(F.col("total_price").isNull()).alias("null_sales"))
    return counts.select("sales", "zero_sales", "null_sales",
                         F.when(F.col("sales") != 0, F.col("zero_sales") * 100.0 / F.col("sales"))
                         .alias("zero_pct"))


def value_counts(spark: SparkSession, tables_dir: str | RetailTables, table: str = "retail_sales",
                 column: str = "total_price") -> DataFrame:
    t = _tables(spark, tables_dir)
    df = t.sales if table == "retail_sales" else t.raw(table)
    return profiling.value_counts(df, column)


def distinct_values(spark: SparkSession, tables_dir: str | RetailTables,
                    columns: tuple[str, ...] = ("product_class", "resistant", "is_allergic")) -> DataFrame:
    return profiling.level_counts(_tables(spark, tables_dir).products, columns, "products")


def numeric_summary(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    """Summary statistics of price (per product), amount and the two tenure columns
    (per sale). The three per-sale measures share one pass over the fact."""
    t = _tables(spark, tables_dir)
    priced = _priced(t)
    per_sale = priced.join(t.employees.select(F.col("employee_id").alias("salesperson_id"),
                                              "birth_date", "hire_date"), "salesperson_id", "left") \
        .select("amount",
                whole_years("birth_date", "hire_date").alias("age_at_hire"),
                whole_years("hire_date", "sales_date").alias("experience_at_sale"))
    return profiling.numeric_stats(t.products, ["price"]).unionByName(
        profiling.numeric_stats(per_sale, ["amount", "age_at_hire", "experience_at_sale"]))


def orphan_key_audit(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    """Sales whose product, seller or customer key is NULL or has no dimension row.

    One pass over the fact counts every key value (map-side partial aggregation), and
    only those counts meet the dimension tables.
    """
    t = _tables(spark, tables_dir)
    dimensions = {"product_id": t.products.select("product_id"), "salesperson_id": t.employees.select("employee_id"),
                  "customer_id": t.customers.select("customer_id")}
    known = reduce(DataFrame.union, [dim.toDF("key").select(F.lit(name).alias("key_column"), "key", F.lit(True).alias("found"))
                                     for name, dim in dimensions.items()])
    keys = F.array(*[F.struct(F.lit(name).alias("key_column"), F.col(name).alias("key")) for name in dimensions])
    counts = t.sales.select(F.inline(keys)).groupBy("key_column", "key").agg(F.count(F.lit(1)).alias("n"))
    # Every key column gets a row, also without any sale.
    none = spark.createDataFrame([(name, None, 0) for name in dimensions], "key_column string, key long, n long")
    orphan = F.col("key").isNotNull() & F.col("found").isNull()
    counted = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("long")
    return counts.union(none).join(known, ["key_column", "key"], "left").groupBy("key_column").agg(
        F.sum("n").cast("long").alias("sales"), counted(F.col("key").isNull()).alias("null_sales"),
        counted(orphan).alias("orphan_sales"), F.count_if(orphan).alias("orphan_keys"))


# ------------------------------------------------------ features, encoding

def _features(t: RetailTables) -> DataFrame:
    return features.feature_table(t.sales, t.products, t.categories, t.employees, t.customers, t.cities)


def employee_features(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    t = _tables(spark, tables_dir)
    return features.employee_features(t.sales, t.employees)


def employee_stats_by_gender(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    return features.employee_stats_by_gender(employee_features(spark, tables_dir))


def enrich_dimensions(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    t = _tables(spark, tables_dir)
    return features.enrich_dimensions(t.sales, t.products, t.categories, t.customers, t.cities)


def feature_table(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    return _features(_tables(spark, tables_dir))


def one_hot_encode(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    """Indicator columns for the kinds of product that have sold."""
    t = _tables(spark, tables_dir)
    sold = t.products.join(t.raw_sales.select("product_id").distinct(), "product_id", "left_semi")
    return features.one_hot_encode(features.product_kinds(t.sales, t.products), features.one_hot_levels(sold))


def label_encode(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    t = _tables(spark, tables_dir)
    return features.label_encode(features.label_inputs(t.sales, t.products, t.employees))


def label_mapping(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    t = _tables(spark, tables_dir)
    return features.label_mapping(features.label_inputs(t.sales, t.products, t.employees))


def target_encode(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    t = _tables(spark, tables_dir)
    return features.target_encode(features.category_amounts(t.sales, t.products, t.categories))


def category_revenue_profile(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    t = _tables(spark, tables_dir)
    return features.category_revenue_profile(features.category_amounts(t.sales, t.products, t.categories))


def model_dataset(spark: SparkSession, tables_dir: str | RetailTables, output_dir: str | None = None) -> DataFrame:
    """The whole feature job: build the feature table once (stored as Parquet), sum it per
    combination of levels, fit label codes, category means and the one-hot vocabulary on
    those totals, store the fitted tables, and export the encoded 26-column table as
    headed CSV (overwriting). Returns the export read back."""
    t = _tables(spark, tables_dir)
    out = output_dir or new_work_dir(spark, "model_dataset")
    sinks.parquet_sink(_features(t), f"{out}/feature_table")
    table = spark.read.parquet(f"{out}/feature_table")
    totals = stage(features.level_totals(table), "level_totals")
    sinks.parquet_sink(features.label_mapping(totals), f"{out}/label_mapping")
    sinks.parquet_sink(features.category_means(totals, count="priced"), f"{out}/category_means")
    levels = features.one_hot_levels(totals)
    encoded = features.encode_model_table(table, levels, spark.read.parquet(f"{out}/label_mapping"),
                                          spark.read.parquet(f"{out}/category_means"))
    sinks.csv_sink(encoded, f"{out}/model_csv")
    return sinks.csv_scan(spark, f"{out}/model_csv", encoded.schema)


# --------------------------------------------------- ingest and the layout

def ingest_sale_feed(spark: SparkSession, tables_dir: str | RetailTables, output_dir: str | None = None) -> DataFrame:
    """Parse the feed, store valid typed sales and the quarantine, return the sales."""
    t = _tables(spark, tables_dir)
    out = output_dir or new_work_dir(spark, "ingest_sale_feed")
    parsed = ingest.parse_feed(t.feed)
    sinks.parquet_sink(ingest.quarantine(parsed), f"{out}/quarantine")
    sinks.parquet_sink(ingest.first_valid_lines(parsed), f"{out}/feed_sales")
    return spark.read.parquet(f"{out}/feed_sales")


def feed_quality_report(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    return ingest.feed_quality_report(_tables(spark, tables_dir).feed)


def late_sale_report(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    return ingest.late_sale_report(_tables(spark, tables_dir).feed)


def append_new_sales(spark: SparkSession, tables_dir: str | RetailTables, output_dir: str | None = None) -> DataFrame:
    """Validate the feed and append its new sales to the sales table, whose history
    part is ``retail_sales`` and whose appended part lives under ``output_dir``."""
    t = _tables(spark, tables_dir)
    out = output_dir or new_work_dir(spark, "append_new_sales")
    parsed = ingest.parse_feed(t.feed)
    sinks.parquet_sink(ingest.quarantine(parsed), f"{out}/quarantine")
    appended = f"{out}/appended_sales"
    return ingest.append_new_sales(spark, ingest.first_valid_lines(parsed).select(*SALES_COLUMNS),
                                   t.raw_sales, appended)


def dedupe_sales(spark: SparkSession, tables_dir: str | RetailTables, output_dir: str | None = None) -> DataFrame:
    """Write the sales history with one row per sales_id and return it read back."""
    out = output_dir or new_work_dir(spark, "dedupe_sales")
    sinks.parquet_sink(_tables(spark, tables_dir).sales, f"{out}/sales")
    return spark.read.schema(SALES_SCHEMA).parquet(f"{out}/sales")


def clustered_sales_layout(spark: SparkSession, tables_dir: str | RetailTables, buckets: int = 16,
                           output_dir: str | None = None) -> DataFrame:
    """Store the deduplicated history bucketed by product and sorted by product and
    seller, and return the stored table."""
    out = output_dir or new_work_dir(spark, "clustered_sales")
    name = sinks.clustered_sales(_tables(spark, tables_dir).sales, f"{out}/sales_by_product", buckets)
    return spark.table(name).select(*SALES_COLUMNS)


def sales_load(spark: SparkSession, tables_dir: str | RetailTables, threshold: int = alerts.DEFAULT_THRESHOLD,
               output_dir: str | None = None) -> DataFrame:
    """Load the feed: quarantine, new sales, alerts, daily revenue and a report per landing batch.

    A stopped run is taken up by the next one with the same ``output_dir``.
    """
    t = _tables(spark, tables_dir)
    with staged_tables_released(spark):
        return load.sales_load(t.feed, t.raw_sales, t.products, output_dir or new_work_dir(spark, "sales_load"), threshold)


# ------------------------------------------------------------------ alerts

ALERT_COLUMNS_READ = ["sales_id", "product_id", "quantity", "sales_date"]


def _history_events(t: RetailTables) -> DataFrame:
    """The deduplicated history pruned to the columns the alert rule reads. The
    crossing search reads it several times, so a history that still needs
    deduplication is deduplicated once and staged; a clean one is just scanned."""
    events = t.sales.select(*ALERT_COLUMNS_READ)
    return events if t.sales_unique else stage(events, "alert_history")


def threshold_crossings(spark: SparkSession, tables_dir: str | RetailTables, threshold: int = alerts.DEFAULT_THRESHOLD) -> DataFrame:
    t = _tables(spark, tables_dir)
    return alerts.threshold_crossings(_history_events(t), t.products, threshold)


def _feed_batch(t: RetailTables) -> DataFrame:
    """The feed's new sales (valid, first line per sale, not in history), with feed_seq."""
    candidates = ingest.first_valid_lines(ingest.parse_feed(t.feed))
    return ingest.new_sales(candidates, t.raw_sales)


def incremental_alerts(spark: SparkSession, tables_dir: str | RetailTables, threshold: int = alerts.DEFAULT_THRESHOLD,
                       output_dir: str | None = None) -> DataFrame:
    """Score the feed's new sales against history: append the alerts they cause to the
    alert log, then append the sales themselves, and return the new alerts.

    A product has alerted if it did so in the original history or is in the log; sales
    appended by earlier runs count towards its units but are not replayed, as their
    order is that of the feed. Alerts are written before the sales they score, so a
    rerun after a failure alerts no product twice.
    """
    t = _tables(spark, tables_dir)
    out = output_dir or new_work_dir(spark, "incremental_alerts")
    log_path, appended = f"{out}/alert_log", f"{out}/appended_sales"
    # Whether a sale is stored needs no deduplication; the replay does. Appended sales are unique.
    stored = ingest.with_appended(spark, t.raw_sales, appended)
    batch = stage(ingest.new_sales(ingest.first_valid_lines(ingest.parse_feed(t.feed)), stored), "feed_batch")
    events = _history_events(t)
    history = events.unionByName(ingest.read_sales(spark, [appended]).select(*ALERT_COLUMNS_READ))
    original = alerts.threshold_crossings(events, t.products, threshold)
    prior = original.select("product_id").union(alerts.read_alert_log(spark, log_path).select("product_id"))
    found = alerts.incremental_alerts(history, batch, t.products, threshold, prior=prior)
    written = alerts.append_alerts(spark, found, log_path, "feed_seq")
    ingest.append_new_sales(spark, batch.select(*SALES_COLUMNS), t.raw_sales, appended)
    return written.select(*alerts.ALERT_COLUMNS)


def alert_log_append(spark: SparkSession, tables_dir: str | RetailTables, threshold: int = alerts.DEFAULT_THRESHOLD,
                     output_dir: str | None = None, registered_at=None) -> DataFrame:
    """Log the history's alerts, then the feed's, in one append-only log; return it."""
    t = _tables(spark, tables_dir)
    out = output_dir or new_work_dir(spark, "alert_log")
    log_path = f"{out}/alert_log"
    history = _history_events(t)
    history_alerts = alerts.threshold_crossings(history, t.products, threshold)
    alerts.append_alerts(spark, history_alerts, log_path, "sales_id", registered_at)
    batch = _feed_batch(t)
    found = alerts.incremental_alerts(history, batch, t.products, threshold,
                                      prior=alerts.read_alert_log(spark, log_path))
    alerts.append_alerts(spark, found, log_path, "feed_seq", registered_at)
    return alerts.read_alert_log(spark, log_path)


# --------------------------------------------------------------- streaming

FEED_FILES = "sale_feed*"


def _start_stream_ingest(spark: SparkSession, t: RetailTables, out: str, feed_source: str | None,
                         files_per_trigger: int, follow_up=None) -> list:
    """Start the feed ingest streams (they stop once the landed files are processed)."""
    source = feed_source or f"{t.tables_dir.rstrip('/')}/{FEED_FILES}.{t.fmt}"
    feed = ingest_stream.feed_stream(spark, source, files_per_trigger, t.fmt)
    history = t.raw_sales.select("sales_id")
    return ingest_stream.start_sales_ingest(feed, history, out, f"{out}/_checkpoints", follow_up=follow_up)


def _run_stream_ingest(spark: SparkSession, t: RetailTables, out: str, feed_source: str | None,
                       files_per_trigger: int) -> str:
    """Run the feed ingest streams to the end of the landed files; returns the
    appended-sales folder."""
    ingest_stream.await_all(_start_stream_ingest(spark, t, out, feed_source, files_per_trigger))
    return f"{out}/appended_sales"


def streaming_sale_ingest(spark: SparkSession, tables_dir: str | RetailTables, output_dir: str | None = None,
                          feed_source: str | None = None, files_per_trigger: int = ingest_stream.FILES_PER_TRIGGER) -> DataFrame:
    """Stream the landing feed into the sales table: quarantine bad lines, append each
    new sale once. Rerunning with the same ``output_dir`` resumes from its checkpoint."""
    t = _tables(spark, tables_dir)
    out = output_dir or new_work_dir(spark, "streaming_sale_ingest")
    appended = _run_stream_ingest(spark, t, out, feed_source, files_per_trigger)
    return ingest_stream.appended_sales(spark, appended).select(*SALES_COLUMNS)


def streaming_alerts(spark: SparkSession, tables_dir: str | RetailTables, threshold: int = alerts.DEFAULT_THRESHOLD,
                     output_dir: str | None = None, feed_source: str | None = None,
                     files_per_trigger: int = ingest_stream.FILES_PER_TRIGGER) -> DataFrame:
    """Stream the feed and raise threshold alerts continuously, seeded with history."""
    t = _tables(spark, tables_dir)
    out = output_dir or new_work_dir(spark, "streaming_alerts")
    seeds = write_once(lambda: alerts.alert_seeds(_history_events(t), t.products, threshold), f"{out}/alert_seeds", spark)

    def raise_alerts(sales: DataFrame, epoch: int) -> None:
        alert_stream.append_alerts(sales, epoch, seeds, t.products, threshold, f"{out}/alerts", f"{out}/product_units")

    ingest_stream.await_all(_start_stream_ingest(spark, t, out, feed_source, files_per_trigger, raise_alerts))
    return alert_stream.stored_alerts(spark, f"{out}/alerts").select(*alerts.ALERT_COLUMNS)


def _streamed_totals(spark: SparkSession, tables_dir: str | RetailTables, name: str, output_dir: str | None,
                     feed_source: str | None, files_per_trigger: int, aggregate, merge) -> DataFrame:
    t = _tables(spark, tables_dir)
    out = output_dir or new_work_dir(spark, name)
    ingesting = _start_stream_ingest(spark, t, out, feed_source, files_per_trigger)
    seed_path, result = f"{out}/{name}_history", f"{out}/{name}"
    # The history aggregate does not depend on the feed: compute it while it is ingested.
    seed = write_once(lambda: aggregate(t, t.sales), seed_path, spark)
    write_once(lambda: merge(seed, aggregate(t, spark.createDataFrame([], ingest_stream.APPENDED_SCHEMA))), result, spark)
    ingest_stream.await_all(ingesting)
    appended = f"{out}/appended_sales"
    if not ingest_stream.appended_sales(spark, appended).isEmpty():
        streamed = aggregate(t, ingest_stream.appended_stream(spark, appended))
        ingest_stream.await_all([totals_stream.start_merged_totals(
            streamed, seed_path, merge, result, f"{out}/_checkpoints/{name}")])
    return spark.read.parquet(result)


def streaming_product_units(spark: SparkSession, tables_dir: str | RetailTables, output_dir: str | None = None,
                            feed_source: str | None = None, files_per_trigger: int = ingest_stream.FILES_PER_TRIGGER) -> DataFrame:
    """Running units, sale count and last sale time per product over history plus the feed."""
    return _streamed_totals(spark, tables_dir, "product_units", output_dir, feed_source, files_per_trigger,
                            lambda t, s: totals_stream.product_units(s), totals_stream.merge_product_units)


def streaming_daily_revenue(spark: SparkSession, tables_dir: str | RetailTables, output_dir: str | None = None,
                            feed_source: str | None = None, files_per_trigger: int = ingest_stream.FILES_PER_TRIGGER) -> DataFrame:
    """Revenue per calendar day over history plus the feed; late sales land in their own day."""
    return _streamed_totals(spark, tables_dir, "daily_revenue", output_dir, feed_source, files_per_trigger,
                            lambda t, s: totals_stream.daily_amounts(s, t.products), totals_stream.merge_daily)


# ------------------------------------------------------- more breakdowns

def weekday_hour_revenue(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    return breakdowns.weekday_hour_revenue(_priced(_tables(spark, tables_dir)))


def revenue_by_city(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    t = _tables(spark, tables_dir)
    return breakdowns.revenue_by_city(_priced(t), t.customers, t.cities)


def return_rate_by_product(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    t = _tables(spark, tables_dir)
    return breakdowns.return_rate_by_product(t.sales, t.products)


def seller_revenue_ranking(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    t = _tables(spark, tables_dir)
    return breakdowns.seller_revenue_ranking(_priced(t), t.employees)


def category_month_revenue(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    t = _tables(spark, tables_dir)
    return breakdowns.category_month_revenue(_priced(t), t.products, t.categories)


def customer_repeat_rate(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    t = _tables(spark, tables_dir)
    return breakdowns.customer_repeat_rate(t.sales, t.products)


def discount_effect(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    t = _tables(spark, tables_dir)
    return breakdowns.discount_effect(_priced(t), t.products, t.categories)


def target_encoding_summary(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    return features.target_encoding_summary(target_encode(spark, tables_dir))


def suspicious_sales(spark: SparkSession, tables_dir: str | RetailTables, factor: float = 1.5) -> DataFrame:
    """Sales worth a fraud check. The priced sales are stored once, as every rule reads them."""
    t = _tables(spark, tables_dir)
    return outliers.suspicious_sales(stage(_priced(t), "priced_sales"), t.employees, factor)


# --------------------------------------------------- customers and demand

def customer_segments(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    t = _tables(spark, tables_dir)
    return customers.customer_segments(_priced(t), t.customers, t.cities)


def customer_retention(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    return customers.customer_retention(_priced(_tables(spark, tables_dir)))


def products_bought_together(spark: SparkSession, tables_dir: str | RetailTables) -> DataFrame:
    t = _tables(spark, tables_dir)
    return customers.products_bought_together(t.raw_sales, t.products)


def demand_forecast(spark: SparkSession, tables_dir: str | RetailTables, h: int = 7) -> DataFrame:
    t = _tables(spark, tables_dir)
    return forecast.demand_forecast(t.sales, t.products, h)
