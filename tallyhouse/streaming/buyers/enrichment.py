"""Parse order messages into typed records with net amount and buyer age for downstream use."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from tallyhouse.functions.text import TOTAL_TYPE
from tallyhouse.scratch import cached, new_scratch_path
from tallyhouse.sinks.folders import AppendTable, Batch
from tallyhouse.sources.messages import (
    DEAD_LETTERS_SCHEMA,
    OFFSET_COLUMNS,
    dead_letters,
    decode_messages,
    labelled,
    placed_orders,
)
from tallyhouse.sources.replay import replay_table
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import with_age
from tallyhouse.streaming.job import MicroBatchJob, TableReader, fetch_users_for

ENRICHED_ORDERS_SCHEMA = (
    "partition_id bigint, msg_offset bigint, uid string, price decimal(18,2), "
    "discount decimal(18,2), amount decimal(28,2), age int, key_differs boolean"
)


def enrich_orders(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Parse orders, add the buyer's age, and flag uid mismatches between key and payload."""
    payload_uid = substring_index("msg_value", ",", 1)
    orders = placed_orders(messages).select(
        *OFFSET_COLUMNS,
        "uid",
        "price",
        "discount",
        col("amount").cast(TOTAL_TYPE),
        (~col("uid").eqNullSafe(payload_uid)).alias("key_differs"),
    )
    return with_age(orders, users)


class OrderEnrichment(MicroBatchJob):
    """Appends each order with the buyer's age from the user table at processing time."""

    def __init__(self, spark: SparkSession, folder: str, users: TableReader):
        super().__init__(spark, folder)
        self.users = users
        self.orders = AppendTable(spark, f"{folder}/orders", ENRICHED_ORDERS_SCHEMA)
        self.rejected = AppendTable(
            spark, f"{folder}/quarantine/messages", DEAD_LETTERS_SCHEMA
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            self.rejected.append(
                dead_letters(decode_messages(labelled(orders=batch_df))), batch
            )
            users = fetch_users_for(
                batch_df.select(col("msg_key").alias("uid")), self.users
            )
            self.orders.append(enrich_orders(batch_df, users), batch)

    def result(self) -> DataFrame:
        return self.orders.read()


def stream_order_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order topic and return typed orders enriched with buyer age."""
    read_users = partial(read_table, spark, data_dir, "t_user")
    job = OrderEnrichment(spark, new_scratch_path(spark, "enriched-orders"), read_users)
    return job.catch_up(replay_table(spark, data_dir, "order_topic"))
