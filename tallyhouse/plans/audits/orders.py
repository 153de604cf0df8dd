"""Column profiling for the raw, untyped order table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, octet_length, when

from tallyhouse.functions.text import integer, money, real_date
from tallyhouse.sources.tables import read_table

# Parser used to validate each typed field; the remaining fields are free text.
FIELD_PARSERS = {
    "buy_time": real_date,
    "price": money,
    "qty": integer,
    "discount": money,
}


def profile_fields(orders: DataFrame) -> DataFrame:
    """Compute null, empty, invalid and distinct counts and the maximum byte length per field.

    Values are pre-aggregated so each distinct value is validated only once. An empty table still
    produces one row per field.
    """
    values = orders.unpivot([], orders.columns, "field_name", "value").withColumn(
        "rows", lit(1)
    )
    all_fields = orders.sparkSession.range(1, numPartitions=1).select(
        explode(lit(orders.columns)).alias("field_name"), lit(0).alias("rows")
    )
    value_counts = (
        values.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field_name", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    value = col("value")
    is_invalid = coalesce(
        *[
            when(col("field_name") == name, parser(value).isNull())
            for name, parser in FIELD_PARSERS.items()
        ]
    )
    return value_counts.groupBy("field_name").agg(
        F.sum("rows").alias("row_count"),
        _count_rows_where(value.isNull()).alias("null_count"),
        _count_rows_where(value == "").alias("empty_count"),
        _count_rows_where((value != "") & is_invalid).alias("invalid_count"),
        count(value).alias("distinct_count"),
        F.max(octet_length(value)).alias("max_bytes"),
    )


def order_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each order field for missing, invalid, distinct and oversized values."""
    return profile_fields(read_table(spark, data_dir, "t_order"))


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("rows")).otherwise(0))
