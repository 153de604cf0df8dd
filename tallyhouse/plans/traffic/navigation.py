"""Page-to-page transition metrics and PageRank over the navigation graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when, zeroifnull

from tallyhouse.operators.markov import propagate
from tallyhouse.operators.sequences import time_buckets, with_previous
from tallyhouse.scratch import materialize
from tallyhouse.sources.messages import OFFSET_COLUMNS, SESSION_GAP, visitor_clicks
from tallyhouse.sources.tables import read_table

# Clicked pages never have an empty ID, so the empty string is a safe ID for the teleport node.
_TELEPORT_NODE = ""


def count_page_referrals(clicks: DataFrame) -> DataFrame:
    """Count transitions between each pair of pages; ``from_pid`` is null for session starts."""
    sort_columns = ["click_time", *OFFSET_COLUMNS]
    lagged_clicks = with_previous(
        clicks.select("uid", "pid", *sort_columns),
        ["uid"],
        sort_columns,
        time_buckets(sort_columns),
        ["pid", "click_time"],
    )
    gap_seconds = (col("click_time") - col("previous_click_time")).cast("bigint")
    from_pid = when(gap_seconds <= SESSION_GAP, col("previous_pid"))
    return lagged_clicks.groupBy(
        from_pid.alias("from_pid"), col("pid").alias("to_pid")
    ).agg(count("*").alias("moves"), avg(gap_seconds).alias("mean_seconds"))


def compute_page_transitions(clicks: DataFrame) -> DataFrame:
    """Compute the count, transition probability and mean dwell time for each pair of pages."""
    transitions = _with_transition_share(
        count_page_referrals(clicks).filter(col("from_pid").isNotNull())
    )
    return transitions.select(
        "from_pid", "to_pid", "moves", "move_share", "mean_seconds"
    )


def compute_page_rank(
    clicks: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over page transitions, excluding self-loops, from uniform initial scores.

    Rank that is redistributed uniformly, due to damping or dangling pages, is held in a virtual
    teleport node whose outgoing weights are the average over all pages. Each iteration then only
    propagates along edges, with no global sum to collect between iterations.
    """
    referrals = materialize(count_page_referrals(clicks))
    pages = referrals.select(col("to_pid").alias("node")).distinct()
    page_count = pages.count() or 1

    links = _with_transition_share(
        referrals.filter(col("from_pid") != col("to_pid"))
    ).select(
        col("from_pid").alias("source"),
        col("to_pid").alias("target"),
        (damping * col("move_share")).alias("weight"),
    )
    non_dangling_pages = links.select(
        "source", lit(1 - damping).alias("weight")
    ).distinct()
    teleport_weights = (
        pages.toDF("source").join(non_dangling_pages, "source", "left").fillna(1.0)
    )
    page_edges = links.unionByName(
        teleport_weights.withColumn("target", lit(_TELEPORT_NODE))
    )
    mean_weights = page_edges.groupBy("target").agg(
        (F.sum("weight") / page_count).alias("weight")
    )
    edges = materialize(
        page_edges.unionByName(mean_weights.withColumn("source", lit(_TELEPORT_NODE)))
    )

    scores = propagate(
        pages.withColumn("value", lit(1 / page_count)), edges, iterations
    )
    teleport_score = (
        scores.filter(col("node") == _TELEPORT_NODE).agg(F.sum("value")).first()[0]
        or 0.0
    )
    score = (zeroifnull("value") + teleport_score / page_count).alias("score")
    return pages.join(scores, "node", "left").select(col("node").alias("pid"), score)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page-to-page transitions and the mean dwell time before each."""
    return compute_page_transitions(
        visitor_clicks(read_table(spark, data_dir, "click_topic"))
    )


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by PageRank over the navigation graph rather than by raw click counts."""
    return compute_page_rank(visitor_clicks(read_table(spark, data_dir, "click_topic")))


def _with_transition_share(transitions: DataFrame) -> DataFrame:
    total_outgoing = F.sum("moves").over(Window.partitionBy("from_pid"))
    return transitions.withColumn("move_share", col("moves") / total_outgoing)
