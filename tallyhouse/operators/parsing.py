"""Projection that avoids re-evaluating expensive parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_parsed(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace columns, evaluating each expression exactly once per row.

    After ``withColumn``, Catalyst inlines an expression into every filter on its result, and each
    copy parses the text again. A single-row generator blocks that predicate pushdown. Filters on
    the other columns are still pushed down to the scan.
    """
    parsed_struct = struct(*[expr.alias(name) for name, expr in exprs.items()])
    passthrough_cols = [name for name in df.columns if name not in exprs]
    return df.select(*passthrough_cols, inline(array(parsed_struct)))
