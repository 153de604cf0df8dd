"""Repair and republish dead letters so that they are included in the totals.

Only unambiguous errors are repaired: tabs instead of commas, and spaces or a currency symbol
around an amount. Messages with a missing page or price are left for manual review, as are orders
with extra fields, where a comma may be part of an amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat_ws,
    get,
    lit,
    size,
    split,
    struct,
    translate,
    when,
)

from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sinks.folders import Batch
from tallyhouse.sources.messages import (
    CLICK_TOPIC,
    ORDER_TOPIC,
    dead_letters,
    decode_messages,
    labelled,
)
from tallyhouse.sources.tables import read_tables
from tallyhouse.sources.topics import FolderTopic, Topic

# Characters that can be trimmed from an amount without changing its value.
AMOUNT_TRIM_CHARS = " ¥"


def with_repaired_value(rejected: DataFrame) -> DataFrame:
    """Add ``repaired_value`` to each dead letter: a valid message value, or null if unfixable."""
    value = col("msg_value")
    csv_value = when(value.contains(","), value).otherwise(translate(value, "\t", ","))
    fields = split(csv_value, ",")
    amounts = [btrim(get(fields, index), lit(AMOUNT_TRIM_CHARS)) for index in (1, 2)]
    order_value = when(size(fields) == 3, concat_ws(",", get(fields, 0), *amounts))
    candidates = rejected.select(
        "topic",
        when(col("topic") == ORDER_TOPIC, order_value)
        .otherwise(csv_value)
        .alias("msg_value"),
        struct(rejected.columns).alias("letter"),
    )
    valid_value = when(col("reason").isNull(), value)
    return decode_messages(candidates).select(
        "letter.*", valid_value.alias("repaired_value")
    )


def resend_repaired(
    rejected: DataFrame, click_topic: Topic, order_topic: Topic, delivery: str
) -> DataFrame:
    """Republish repairable dead letters and return all input rows with their ``repaired_value``.

    A rerun with the same ``delivery`` name skips any folder topic that already has that batch.
    """
    results = materialize(with_repaired_value(rejected))
    repaired = results.withColumn("msg_value", col("repaired_value")).dropna(
        subset="msg_value"
    )
    for name, topic in ((CLICK_TOPIC, click_topic), (ORDER_TOPIC, order_topic)):
        topic.publish(repaired.filter(col("topic") == name), Batch(delivery))
    return results


def dead_letter_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and republish dead letters, reporting each one with its repaired value, if any."""
    folder = new_scratch_path(spark, "repairs")
    messages = labelled(*read_tables(spark, data_dir, "click_topic", "order_topic"))
    topics = [
        FolderTopic(spark, f"{folder}/{name}") for name in (CLICK_TOPIC, ORDER_TOPIC)
    ]
    return resend_repaired(
        dead_letters(decode_messages(messages)), *topics, delivery="repairs"
    )
