import pytest
from pyspark.sql import functions as F

from salescope import jobs
from salescope.plans import features
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (jobs.employee_features, features.EMPLOYEE_FEATURES_SQL),
    (jobs.employee_stats_by_gender, features.EMPLOYEE_STATS_BY_GENDER_SQL),
    (jobs.enrich_dimensions, features.ENRICH_DIMENSIONS_SQL),
    (jobs.feature_table, features.FEATURE_TABLE_SQL),
    (jobs.one_hot_encode, features.ONE_HOT_ENCODE_SQL),
    (jobs.label_encode, features.LABEL_ENCODE_SQL),
    (jobs.label_mapping, features.LABEL_MAPPING_SQL),
    (jobs.target_encode, features.TARGET_ENCODE_SQL),
    (jobs.category_revenue_profile, features.CATEGORY_REVENUE_PROFILE_SQL),
    (jobs.model_dataset, features.MODEL_DATASET_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_matches_sql(job(spark, data_dir(scale)), sql, data_dir(scale))


def test_whole_years_edges(spark):
    from salescope.functions.expressions import whole_years
    df = spark.sql("""SELECT TIMESTAMP_NTZ'2000-01-01 00:00:00' AS a, x AS b FROM VALUES
        (TIMESTAMP_NTZ'2000-12-31 00:00:00'), (TIMESTAMP_NTZ'2001-01-01 00:00:00'),
        (TIMESTAMP_NTZ'2004-01-01 00:00:00'), (TIMESTAMP_NTZ'1999-12-31 18:00:00') AS t(x)""")
    got = [r.y for r in df.select(whole_years("a", "b").alias("y")).collect()]
    assert got == [0, 1, 4, -1]  # 365 days, 366 days, 1461 days, minus six hours


def test_encoders_small(spark):
    df = spark.createDataFrame([(1, "M", 1.0), (2, "M", 3.0), (3, "F", 5.0), (4, None, 7.0)],
                               "sales_id long, gender string, amount double")
    mapping = {(r.value, r.code) for r in features.label_mapping(df, ["gender"]).collect()}
    assert mapping == {("F", 0), ("M", 1), (None, 2)}
    means = {r.gender: r.gender_target_encoded for r in features.category_means(df, "gender").collect()}
    assert means == {"F": 5.0, "M": 2.0}
    levels = features.one_hot_levels(df, ["gender"])
    assert levels == {"gender": ["F", "M"]}


def test_fits_on_level_totals_equal_fits_on_sales(spark):
    columns = "category_name, gender, day_type, is_allergic, product_class, resistant, amount"
    df = spark.sql(f"""SELECT * FROM VALUES
        ('Wine', 'M', 'weekday', 'True', 'High', 'Weak', 10.000001BD), ('Wine', 'M', 'weekday', 'True', 'High', 'Weak', 10BD),
        ('Wine', 'F', 'weekend', NULL, 'Low', NULL, 0.000001BD), ('Wine', 'F', 'weekend', NULL, 'Low', NULL, NULL),
        ('Snails', NULL, 'weekday', NULL, NULL, 'Durable', NULL), ('', 'F', 'weekday', 'False', '', 'Weak', -2BD),
        (NULL, 'X', 'weekday', 'False', 'Medium', 'Weak', 7BD), ('', 'F', 'weekday', 'False', '', 'Weak', -5BD),
        ('', 'M', 'weekday', 'False', '', 'Weak', 1BD) AS t({columns})""") \
        .withColumn("amount", F.col("amount").cast("decimal(38,6)"))
    for rows in (df, df.limit(0)):
        totals = features.level_totals(rows)
        assert totals.count() == rows.drop("amount").distinct().count()
        assert set(features.category_means(totals, count="priced").collect()) == set(features.category_means(rows).collect())
        assert set(features.label_mapping(totals).collect()) == set(features.label_mapping(rows).collect())
        assert features.one_hot_levels(totals) == features.one_hot_levels(rows)


def test_encodings_are_fitted_without_reading_the_sales_again(spark, work_dir, monkeypatch):
    read = {}
    for name in ("label_mapping", "category_means", "one_hot_levels"):
        def fit(table, *args, fit=getattr(features, name), name=name, **options):
            read[name] = table.inputFiles()
            return fit(table, *args, **options)
        monkeypatch.setattr(features, name, fit)
    jobs.model_dataset(spark, data_dir("sf0.001"), work_dir)
    sales = set(spark.read.parquet(f"{work_dir}/feature_table").inputFiles())
    assert len(read) == 3 and not any(sales & set(files) for files in read.values())
