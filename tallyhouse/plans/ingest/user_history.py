"""User history as a type 2 slowly changing dimension (SCD2), for point-in-time joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tallyhouse.operators.ranking import last_per_group
from tallyhouse.operators.sequences import time_buckets, with_previous
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sinks.folders import write_new
from tallyhouse.sources.tables import USER_DETAIL_COLUMNS, read_tables
from tallyhouse.sources.warehouse import UPDATE_SORT_COLUMNS, to_initial_updates


def build_user_versions(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Build one row per user version, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    Initial versions come from the user table and have a null ``valid_from``; current versions have
    a null ``valid_to``. A deletion closes a version without opening a new one. When updates share
    a timestamp, the highest ``update_id`` wins. No-op updates do not create a version.
    """
    deduped_updates = last_per_group(updates, ["uid", "changed_at"], ["update_id"])
    details = when(~col("is_deleted"), struct(*USER_DETAIL_COLUMNS)).alias("details")
    states = (
        to_initial_updates(users)
        .unionByName(deduped_updates)
        .select("uid", *UPDATE_SORT_COLUMNS, details)
    )

    lagged = _with_previous_state(materialize(states))
    has_changed = ~col("details").eqNullSafe(col("previous_details"))
    changes = materialize(lagged.filter(has_changed).select(states.columns))

    previous_cols = [
        col(f"previous_{name}").alias(name)
        for name in (*UPDATE_SORT_COLUMNS, "details")
    ]
    valid_to = col("changed_at").alias("valid_to")
    closed_versions = _with_previous_state(changes).select(
        "uid", *previous_cols, valid_to
    )
    current_versions = last_per_group(changes, ["uid"], UPDATE_SORT_COLUMNS)
    versions = closed_versions.unionByName(
        current_versions, allowMissingColumns=True
    ).dropna(subset="details")
    return versions.select(
        "uid",
        col("changed_at").alias("valid_from"),
        "valid_to",
        "details.*",
        "update_id",
    )


def user_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the user history table, with a validity interval for each version."""
    versions = build_user_versions(
        *read_tables(spark, data_dir, "t_user", "user_updates")
    )
    return write_new(versions, f"{new_scratch_path(spark, 'user-history')}/table")


def _with_previous_state(states: DataFrame) -> DataFrame:
    lag_cols = [*UPDATE_SORT_COLUMNS, "details"]
    return with_previous(
        states,
        ["uid"],
        UPDATE_SORT_COLUMNS,
        time_buckets(UPDATE_SORT_COLUMNS),
        lag_cols,
    )
