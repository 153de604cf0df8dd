"""Decode the text result table into typed totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, get, lit, split, when

from tallyhouse.functions.text import TOTAL_TYPE
from tallyhouse.operators.totals import is_of_kind, stored_value
from tallyhouse.sources.tables import read_table


def decode_totals(stored: DataFrame, key: str | None = None) -> DataFrame:
    """Return the kind, subject, exact total and data quality counts per key, or for one ``key``."""
    if key is not None:
        stored = stored.filter(col("result_key") == key)
    key_totals = (
        stored.withColumn("value", stored_value())
        .groupBy("result_key")
        .agg(
            count("*").alias("stored_rows"),
            count_if(col("value").isNull()).alias("unreadable"),
            F.sum("value").cast(TOTAL_TYPE).alias("total"),
        )
    )
    kind_and_subject = when(is_of_kind(), split("result_key", "[+]", 2))
    return key_totals.select(
        "result_key",
        coalesce(get(kind_and_subject, 0), lit("other")).alias("kind"),
        get(kind_and_subject, 1).alias("subject"),
        "stored_rows",
        "unreadable",
        "total",
    )


def stored_totals_decode(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Report the stored totals as numbers, showing duplicate keys and unparseable values."""
    return decode_totals(read_table(spark, data_dir, "stored_totals"), key)
