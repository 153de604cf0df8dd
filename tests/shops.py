"""Small e-commerce test datasets. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cells import QUALIFIERS
from tallyhouse.sources.feeds import CLICK_FEED, ORDER_FEED, USER_FEED, Feed
from tallyhouse.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

_STREAMED_TABLES = (
    "click_topic",
    "order_topic",
    "click_lines",
    "order_lines",
    "user_updates",
)

# The last two sort differently as UTF-8 and as UTF-16.
UIDS = [
    "2",
    "10",
    "02",
    "u",
    "U",
    "u 1",
    "u-1",
    "u ",
    "",
    "13",
    "28",
    "～",
    "\U0001f600",
]
PAGES = ["p1", "p2", "p3", "p4", "p5", "P1", "p1 ", "p1+x", "o'page", "首页", ""]
AMOUNTS = [
    "10.50",
    "0.5",
    "7",
    "+3.25",
    "-4.00",
    "0",
    "007.10",
    "120",
    "9999999999999999.99",
]
INVALID_AMOUNTS = [
    "",
    " 5",
    "5 ",
    "1.234",
    "1e3",
    "NaN",
    "5.",
    ".5",
    "١٢",
    "5\n",
    "1" * 17,
]
DATES = [
    "2024-01-03",
    "2024-01-09",
    "2024-02-01",
    "2024-02-02",
    "2024-04-20",
    "2024-05-20",
]
EDGE_CASE_DATES = [
    "2024-06-05",
    "2024-06-18",
    "2023-02-29",
    "0000-01-01",
    "0001-01-01",
    "2024-1-3",
    "",
]
# Around the start of daylight saving time, a midnight, and the epoch.
TIMESTAMPS = [
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 6, 7, 23),
    datetime(1969, 12, 31, 23),
]
GAP_SECONDS = [0, 0, 1, 10, 59, 60, 61, 900, 1799, 1800, 1801, 3600, 4200]


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples and a DDL schema. Only simple types are supported."""
    fields = [field.split() for field in schema.split(",")]
    columns = list(zip(*rows)) or [[] for _ in fields]
    arrays = [
        pa.array(values, _ARROW_TYPES[data_type])
        for (_, data_type), values in zip(fields, columns)
    ]
    return pa.table(arrays, names=[name for name, _ in fields])


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write all ten tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def split_stream_tables(source_dir: str, folder: Path, num_files: int = 9) -> str:
    """Split streaming tables into files with increasing modification times; symlink the rest.

    Replaying them takes at least three micro-batches, which exercises state across batches.
    """
    folder.mkdir(exist_ok=True)
    for source in Path(source_dir).glob("*.parquet"):
        target = folder / source.name
        if source.stem not in _STREAMED_TABLES:
            target.symlink_to(source)
            continue
        target.mkdir()
        table = pq.read_table(source)
        rows_per_file = len(table) // num_files + 1
        for index in range(num_files):
            pq.write_table(
                table.slice(index * rows_per_file, rows_per_file),
                target / f"{index}.parquet",
            )
            os.utime(target / f"{index}.parquet", (index + 1, index + 1))
    return str(folder)


def write_csv_files(folder: Path, **lines_by_file: list[str]) -> str:
    """Write text files named ``<keyword>.csv`` into a folder."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in lines_by_file.items():
        (folder / f"{name}.csv").write_text(
            "".join(f"{line}\n" for line in lines), "utf-8"
        )
    return str(folder)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 2024-06-01 00:00:00."""
    return datetime(2024, 6, 1) + timedelta(seconds=seconds)


def messages(*records: tuple, first_offset: int = 0) -> list[tuple]:
    """Build rows for a single topic partition from ``(key, value, arrival_seconds)`` tuples."""
    return [
        (key, value, 0, offset, at(seconds))
        for offset, (key, value, seconds) in enumerate(records, first_offset)
    ]


def click(uid: str | None, page: str, seconds: int) -> tuple:
    return uid, f"{at(seconds)},{page}", seconds


def order(uid: str | None, price: object, seconds: float = 0) -> tuple:
    return uid, f"{uid},{price},0", seconds


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate tables with many nulls, duplicates, ties and boundary values, and one hot user key."""
    generator = _EdgeCaseGenerator(seed)
    users = [generator.user() for _ in range(18)]
    orders = [generator.order() for _ in range(150)]
    updates = [generator.update(update_id) for update_id in range(25)]
    return {
        "t_user": [*users, *users[:2], ("only user", 30, "F", "2024-01-03", "5")],
        "t_order": [
            *orders,
            *orders[:20],
            ("only buyer", "2024-01-03", "1", "1", "c1", "0"),
        ],
        "user_lines": generator.lines(
            USER_FEED, users[3:] + [generator.user() for _ in range(5)]
        ),
        "order_lines": generator.lines(ORDER_FEED, orders),
        "click_lines": generator.lines(
            CLICK_FEED,
            [
                (generator.uid(), generator.time(), generator.choice(PAGES))
                for _ in range(100)
            ],
        ),
        "click_topic": generator.topic([generator.click_message() for _ in range(600)]),
        "order_topic": generator.topic([generator.order_message() for _ in range(300)]),
        "user_updates": updates + updates[:3],
        "stored_totals": [generator.stored_total() for _ in range(30)],
        "stored_cells": generator.cells(),
    }


class _EdgeCaseGenerator(random.Random):
    def usually(self, common_values: list, rare_values: list):
        return self.choice(rare_values if self.random() < 0.2 else common_values)

    def uid(self) -> str | None:
        return "0" if self.random() < 1 / 3 else self.choice([*UIDS, None])

    def amount(self) -> str | None:
        return self.usually(AMOUNTS, [*INVALID_AMOUNTS, None])

    def date(self) -> str | None:
        return self.usually(DATES, [*EDGE_CASE_DATES, "1-2024-01-03", None])

    def time(self) -> datetime:
        gaps = [
            self.choice(GAP_SECONDS),
            self.choice(GAP_SECONDS),
            self.choice([0, 0, 0, 86400]),
        ]
        return self.choice(TIMESTAMPS) + timedelta(seconds=sum(gaps))

    def details(self) -> tuple:
        age = self.usually([9, 20, 29, 30, 45], [None, -1, 0, 124])
        sex = self.usually(["F", "M"], [" f ", "m", "", "x", None])
        return age, sex, self.date(), self.amount()

    def user(self) -> tuple:
        return self.choice(["0", "0", *UIDS, None]), *self.details()

    def order(self) -> tuple:
        qty = self.usually(["1", "+2"], ["two", "", "1234567890", None])
        category = self.usually(
            ["c1", "c2", "c3", "c4", "c5", "c6"], ["", "C1", "类", None]
        )
        return self.uid(), self.date(), self.amount(), qty, category, self.amount()

    def update(self, update_id: int) -> tuple:
        uid = self.choice(["0", "0", "0", "new", *UIDS[:6]])
        changed_at = self.usually([self.time()], TIMESTAMPS)
        return update_id, uid, changed_at, self.random() < 0.3, *self.details()

    def damaged(self, text: str) -> str:
        prefix = text.rpartition(",")[0]
        truncated = ["", ",,,", prefix, f"{prefix},", f"{prefix},,x"]
        corrupted = [
            f"{text},,",
            f"{text},x",
            text.replace(",", "\t"),
            text.replace(",", ",¥", 1),
        ]
        return self.usually([text], truncated + corrupted)

    def lines(self, feed: Feed, records: list[tuple]) -> list[tuple]:
        csv_lines = [
            ",".join("" if v is None else str(v).strip("\n") for v in r)
            for r in records
        ]
        csv_lines = [self.damaged(text) for text in csv_lines]
        lines_by_file = {
            "plain.csv": [feed.header, *csv_lines[::3], feed.header],
            "marked.csv": [
                f"\N{BYTE ORDER MARK}{feed.header}",
                *csv_lines[1::3],
                csv_lines[0],
            ],
            "no header.csv": csv_lines[2::3],
            "only header.csv": [feed.header],
        }
        return [
            (name, *line)
            for name, lines in lines_by_file.items()
            for line in enumerate(lines, 1)
        ]

    def click_message(self) -> tuple:
        event_time = self.time()
        invalid_timestamps = [
            "",
            "2024-06-31 10:00:00",
            "2024-06-07 24:00:00",
            "2024-06-07T23:00:00",
        ]
        raw_timestamp = self.usually(
            [event_time],
            [*invalid_timestamps, "0001-01-01 00:00:00", "9999-12-31 23:59:59"],
        )
        return (
            self.uid(),
            f"{raw_timestamp},{self.choice(PAGES)}",
            event_time + timedelta(0, self.choice(GAP_SECONDS)),
        )

    def order_message(self) -> tuple:
        uid = self.uid()
        amounts = self.choice(["7,0", f"{self.amount()},{self.amount()}"])
        return uid, f"{self.usually([uid], UIDS)},{amounts}", self.time()

    def topic(self, records: list[tuple]) -> list[tuple]:
        offsets, rows = {0: 2**32 - 70, 1: -40, 7: 0}, []
        for key, value, timestamp in records:
            partition = self.choice(list(offsets))
            offsets[partition] += self.usually([1], [2, 5, 100_000])
            arrival_time = timestamp + timedelta(
                microseconds=self.choice([0, 0, 1, -1])
            )
            value = None if self.random() < 0.03 else self.damaged(value)
            rows.append((key, value, partition, offsets[partition], arrival_time))
        return rows

    def stored_total(self) -> tuple:
        keys = [f"click+{page}" for page in PAGES[3:]] + [
            "buy+0",
            "buy+20",
            "buy+77",
            "click+old",
        ]
        values = ["5", "2147483647", "-3", "+4", "1.5", "10.25"]
        key = self.usually(keys, ["Click+p1", "probe", "buy+", "buy+020"])
        return key, self.usually(values, [None, "", "5 ", "n/a"])

    def cells(self) -> list[tuple]:
        cells = {}
        for index in range(40):
            uid = self.uid() or "0"
            day = self.choice(DATES[:3])
            key_suffix = self.usually(
                [f"-{index:09d}"], ["1", "-12", "1234", f"-{index + 900:012d}"]
            )
            default_values = {"uid": uid, "buy_time": day}
            columns = [
                ("cf1", qualifier)
                for qualifier in QUALIFIERS.values()
                if self.random() < 0.95
            ]
            for column in columns + self.usually(
                [[]], [[("cf2", "uid")], [("cf1", "note")]]
            ):
                for version in range(self.usually([1], [2, 3])):
                    value = (
                        default_values.get(column[1]) if self.random() < 0.9 else None
                    )
                    value = self.amount() or "" if value is None else value
                    cells[f"{uid}-{day}{key_suffix}", *column, at(version)] = value
        cells["foreign", "cf2", "note", at(0)] = "x"
        return [(*key[:3], value, key[3]) for key, value in cells.items()]
