"""Tests for physical plan properties that determine job performance at scale."""

import re

import pytest

from tallyhouse.catalog import table_jobs


@pytest.fixture
def plan_of(spark, odd_tables, like_a_cluster, capsys):
    def explain(job_name: str) -> str:
        table_jobs()[job_name](spark, odd_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_key_range_filters_are_pushed_down(plan_of):
    plan = plan_of("stored_rows_range_scan")
    assert (
        "GreaterThanOrEqual(rowkey,0-2024-01-03), LessThan(rowkey,0-2024-01-10)" in plan
    )


def test_unused_columns_are_pruned_and_amounts_are_parsed_once(plan_of):
    plan = plan_of("spend_by_age")
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "uid:string,price:string,discount:string",
        "uid:string,age:int",
    }
    assert plan.count("RLIKE(price") == 1


@pytest.mark.parametrize("name", ["top_buyers_by_age", "top_categories_by_age"])
def test_partial_top_n_runs_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["page_transitions", "topic_offset_audit", "spend_by_last_clicked_page"]
)
def test_sequence_plans_avoid_shuffle_joins_python_udfs_and_single_partition(
    plan_of, name
):
    expensive_operators = (
        "SortMergeJoin|ShuffledHashJoin|NestedLoopJoin|Cartesian|Python|SinglePartition"
    )
    assert not re.search(expensive_operators, plan_of(name))
