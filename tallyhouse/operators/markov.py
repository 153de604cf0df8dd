"""Value propagation over a weighted graph, using one join and one aggregation per step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.scratch import materialize

_STEPS_PER_PLAN = 10


def propagate(node_values: DataFrame, edges: DataFrame, num_steps: int) -> DataFrame:
    """Return each ``node``'s ``value`` after ``num_steps`` propagation steps.

    Each step sets a node's value to the weighted sum of its sources' values; nodes that receive
    nothing are dropped. ``edges`` (``source``, ``target``, ``weight``) is read in every step and
    should be materialized.
    """
    for step in range(1, num_steps + 1):
        messages = node_values.withColumnRenamed("node", "source").join(edges, "source")
        weighted_sum = F.sum(col("value") * col("weight")).alias("value")
        node_values = messages.groupBy(col("target").alias("node")).agg(weighted_sum)
        if step % _STEPS_PER_PLAN == 0 or step == num_steps:
            node_values = materialize(node_values)
    return node_values
