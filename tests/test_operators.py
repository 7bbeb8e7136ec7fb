"""Small made-up tables for the generic operators."""

import datetime as dt

from pyspark.sql import functions as F

from salescope.functions.expressions import (day_label, day_of_week, day_type, dollar_label, full_name,
                                             hour_label, line_amount, parse_timestamp, relative_gap)
from salescope.operators.profiling import level_counts, share_of_total, table_profile, value_counts
from salescope.operators.selection import argmax_all, argmax_first, preview_rows, top_k


def test_selection(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 9.0), (3, 9.0), (4, None), (5, 1.0)], "id long, v double")
    assert [r.id for r in top_k(df, "v", 2, ["id"]).collect()] == [2, 3]
    assert [r.id for r in preview_rows(df, ["id"], 2).collect()] == [1, 2]
    assert sorted(r.id for r in argmax_all(df, "v").collect()) == [2, 3]
    assert [r.id for r in argmax_first(df, "v", ["id"]).collect()] == [2]


def test_share_and_counts(spark):
    df = spark.createDataFrame([("x", 1), ("x", 3), ("y", 4), (None, 2)], "k string, v long")
    shares = {r.k: r.share_pct for r in share_of_total(df, "k", "v").collect()}
    assert shares == {"x": 40.0, "y": 40.0, None: 20.0}
    counts = {r.value: (r.rows, r.pct) for r in value_counts(df, "k").collect()}
    assert counts == {"x": (2, 50.0), "y": (1, 25.0)}
    assert {(r.column_name, r.value, r.rows) for r in level_counts(df, ["k"]).collect()} == {("k", "x", 2), ("k", "y", 1)}
    profile = {r.column_name: (r.position, r.data_type, r.non_null, r.nulls, r.rows)
               for r in table_profile(df).collect()}
    assert profile == {"k": (1, "string", 3, 1, 4), "v": (2, "bigint", 4, 0, 4)}


def test_scalar_expressions(spark):
    row = spark.sql("""SELECT 'Ana' AS f, CAST(NULL AS STRING) AS l, 4L AS q, CAST(10.5 AS DECIMAL(12,4)) AS p,
        CAST(0.1 AS DECIMAL(5,2)) AS d, DATE'2018-03-28' AS day, 9 AS h, CAST(-12 AS DECIMAL(38,6)) AS m,
        CAST(1234.5 AS DECIMAL(38,6)) AS m2""").select(
        full_name("f", "f").alias("a"), full_name("f", "l").alias("b"), line_amount("q", "p", "d").alias("amt"),
        day_label("day").alias("dl"), hour_label("h").alias("hl"), dollar_label("m").alias("ml"),
        dollar_label("m2").alias("ml2"), relative_gap(F.lit(30), F.lit(10)).alias("gap")).first()
    assert (row.a, row.b, str(row.amt), row.dl, row.hl, row.ml, row.ml2, row.gap) == (
        "Ana Ana", None, "37.800000", "2018-03-28", "09:00", "$-12.00", "$1,234.50", 200.0)


def test_day_type_and_parsing(spark):
    df = spark.createDataFrame([("2018-01-05",), ("2018-01-06",), ("junk",), ("",)], "t string")
    rows = df.select(parse_timestamp("t").alias("ts")).select(
        day_of_week("ts").alias("w"), day_type("ts").alias("k")).collect()
    assert [(r.w, r.k) for r in rows] == [(4, "weekday"), (5, "weekend"), (None, "weekend"), (None, "weekend")]
    import pytest
    with pytest.raises(Exception):
        df.select(parse_timestamp("t", strict=True)).collect()
    ok = spark.createDataFrame([("2018-01-05 10:00:00",), ("",)], "t string")
    assert ok.select(parse_timestamp("t", strict=True).alias("ts")).collect()[0].ts == dt.datetime(2018, 1, 5, 10)


def test_undated_sales_can_be_labelled_apart(spark):
    from decimal import Decimal

    from salescope.plans.pricing import revenue_by_day_type
    priced = spark.createDataFrame(
        [(dt.datetime(2018, 1, 5, 9), Decimal("10")), (dt.datetime(2018, 1, 6, 9), Decimal("5")), (None, Decimal("2"))],
        "sales_date timestamp_ntz, amount decimal(38,6)")
    default = {r.day_type: r.revenue for r in revenue_by_day_type(priced).collect()}
    apart = {r.day_type: r.revenue for r in revenue_by_day_type(priced, "undated").collect()}
    assert default == {"weekday": Decimal("10"), "weekend": Decimal("7")}
    assert apart == {"weekday": Decimal("10"), "weekend": Decimal("5"), "undated": Decimal("2")}
