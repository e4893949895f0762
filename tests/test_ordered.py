"""Running aggregates computed in blocks match a window function partitioned by key."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from graphwake.operators.ordered import (
    highest,
    lowest,
    with_row_number,
    with_running_aggregates,
    total,
    with_previous_event_time,
)
from tests.support import row_multiset, make_df

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_running_aggregates_carry_across_blocks_of_hot_key(spark, scratch):
    rng = random.Random(0)
    keys = ["hot"] * 6 + ["a", "b", "y", "warm", "warm", "warm"]
    rows = [
        (rng.choice(keys), time, rng.choice([None, rng.randrange(1000)]))
        for time in range(600)
    ]
    events = make_df(spark, rows, "key string, time int, value int")
    value = F.col("value")
    aggregates = {
        "most": highest(value),
        "least": lowest(F.struct(value, "time")),
        "sum": total(value),
    }
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(F.desc("time"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = events.select(
        "*",
        F.max(value).over(preceding_window),
        F.min(F.struct(value, "time")).over(preceding_window)["time"],
        F.zeroifnull(F.sum(value).over(preceding_window)),
    )
    result_df = with_running_aggregates(
        events, ["key"], [F.desc("time")], scratch, **aggregates
    )
    assert row_multiset(
        result_df.select(*events.columns, "most", "least.time", "sum")
    ) == row_multiset(expected_df)


def test_row_number_starts_at_zero_for_each_key(spark, scratch):
    rows = [
        (key, f"{row_number:04d}", row_number)
        for key, count in (("a", 1), ("b", 300), ("c", 2))
        for row_number in range(count)
    ]
    df = make_df(spark, rows, "key string, value string, place int").drop("place")
    assert row_multiset(
        with_row_number(df, ["key"], ["value"], "place", scratch).select(
            "key", "value", "place"
        )
    ) == Counter(rows)


def test_finds_latest_event_before_each_probe(spark, scratch):
    events = [("hot", time) for time in range(10, 200, 50)] + [("other", 0)]
    probes = [("hot", time) for time in range(200)] + [("alone", 5)]
    input_dfs = [
        make_df(spark, rows, "key string, time int") for rows in (probes, events)
    ]
    result_df = with_previous_event_time(*input_dfs, ["key"], "time", "seen", scratch)
    expected = [
        (key, time, max((t for k, t in events if k == key and t < time), default=None))
        for key, time in probes
    ]
    assert row_multiset(result_df.select("key", "time", "seen")) == Counter(expected)
