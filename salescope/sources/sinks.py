"""Writers: headed CSV exports, Parquet tables and the product-clustered sales layout."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salescope.sources.tables import CSV_TEXT_OPTIONS, CSV_TEXT_READ_OPTIONS

# Text form of zone-less timestamps in CSV exports: full microsecond precision, so a
# round trip loses nothing.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_TIME_OPTIONS = {"timestampNTZFormat": CSV_TIMESTAMP_FORMAT, "timestampFormat": CSV_TIMESTAMP_FORMAT}
# A file with line breaks in texts is read by one task, so files stay small.
CSV_ROWS_PER_FILE = 1_000_000


def csv_sink(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headed CSV part files (a folder); :func:`csv_scan` reads every text back as it was."""
    df.write.mode("overwrite").options(**CSV_TEXT_OPTIONS, **CSV_TIME_OPTIONS) \
        .option("maxRecordsPerFile", CSV_ROWS_PER_FILE).csv(path)


def csv_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV with a declared schema; malformed lines fail the read."""
    return spark.read.schema(schema).options(**CSV_TEXT_READ_OPTIONS, **CSV_TIME_OPTIONS).option("mode", "FAILFAST").csv(path)


def parquet_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def clustered_sales(df: DataFrame, path: str, buckets: int = 16, key: str = "product_id",
                    sort_cols: tuple[str, ...] = ("product_id", "salesperson_id"),
                    table: str | None = None) -> str:
    """Store sales bucketed by ``key`` and sorted within each bucket, as a table.

    Rows are first dealt out in ranges of ``sort_cols``, so the files of a bucket hold
    ranges that follow each other, and a hot product spreads over several files.

    Later aggregates by product, or by product and seller, read the buckets without
    a shuffle. Returns the table name registered in the session catalog.
    """
    name = table or f"sales_clustered_{uuid.uuid4().hex[:12]}"
    ordered = df.repartitionByRange(*sort_cols, "sales_id")
    ordered.write.mode("overwrite").bucketBy(buckets, key).sortBy(*sort_cols) \
        .option("path", path).format("parquet").saveAsTable(name)
    return name
