"""Test that window operators return the same rows whether or not skewed groups are split."""

from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from runledger.operators import scan as window
from runledger.operators.as_of import with_as_of_totals
from runledger.operators.ranks import exact_median, with_average_rank, with_score_rank
from runledger.operators.segments import (
    MIN_SEGMENT_ROWS_CONF,
    SEGMENT,
    split_large_groups,
)
from tests.building import make_df
from tests.comparing import assert_same_rows, rows_of

random = Random(3)
ROWS = [
    (
        random.choice(["hot", "hot", "hot", None, f"cold{step % 40}"]),
        step,
        random.randrange(-9, 9),
    )
    for step in random.sample(range(1_000), 400)
]
SCHEMA = "key string, step int, value int"


@pytest.fixture(
    params=[1, 25, 1_000_000], ids=["tiny segments", "some segments", "no segments"]
)
def rows(request, spark, configure):
    configure(MIN_SEGMENT_ROWS_CONF, request.param)
    configure("spark.sql.shuffle.partitions", 64)
    return make_df(spark, ROWS, SCHEMA)


def get_ordered_values(key):
    return [
        value
        for row_key, _, value in sorted(ROWS, key=lambda row: row[1])
        if row_key == key
    ]


def test_window_calculations_match_python_reference(rows):
    positive = F.when(F.col("value") > 0, F.col("value"))
    calculations = {
        "position": window.position(),
        "sum": window.running_sum(positive),
        "max": window.running_max("value"),
        "min": window.running_min("value"),
        "earlier_max": window.earlier_max("value"),
        "total": window.group_sum("value"),
        "previous": window.previous(positive),
        "three_back": window.previous("value", 3),
        "following": window.following("value"),
        "last_five": window.moving_sum("value", 5),
    }
    expected = []
    for key, step, value in ROWS:
        values = get_ordered_values(key)
        index = sum(row_key == key and row_step < step for row_key, row_step, _ in ROWS)
        preceding, prefix = values[:index], values[: index + 1]
        running = (
            index + 1,
            sum(v for v in prefix if v > 0) or None,
            max(prefix),
            min(prefix),
        )
        aggregates = (max(preceding, default=None), sum(values))
        lags = (
            preceding[-1] if preceding and preceding[-1] > 0 else None,
            ([None] * 3 + preceding)[-3],
        )
        lead_and_moving_sum = ([*values, None][index + 1], sum(prefix[-5:]))
        expected.append(
            (key, step, value, *running, *aggregates, *lags, *lead_and_moving_sum)
        )

    assert_same_rows(
        rows_of(window.with_window_calculations(rows, ["key"], ["step"], calculations)),
        expected,
    )


@pytest.mark.parametrize(
    "keys", [["hot", "hot", "cold7", "unknown"], ["cold7", "cold8", None]]
)
def test_window_calculations_are_limited_to_selected_keys(spark, rows, keys):
    keys_df = make_df(spark, [(key,) for key in keys], "key string")
    expected = [
        (key, n)
        for key in {*keys} - {None}
        for n, _ in enumerate(get_ordered_values(key), 1)
    ]
    result_df = window.with_window_calculations(
        rows, ["key"], ["step"], {"position": window.position()}, only=keys_df
    )
    assert_same_rows(rows_of(result_df, "key", "position"), expected)


def test_finds_previous_and_next_non_null_across_all_null_segments(rows):
    sparse_df = rows.selectExpr("key", "step", "if(value = 8, step, NULL) AS mark")
    calculations = {
        "before": window.previous_non_null("mark"),
        "after": window.next_non_null("mark"),
    }
    expected = []
    for key, step, _ in ROWS:
        marks = [
            row_step
            for row_key, row_step, value in ROWS
            if row_key == key and value == 8
        ]
        previous_mark = max((mark for mark in marks if mark < step), default=None)
        expected.append(
            (
                step,
                previous_mark,
                min((mark for mark in marks if mark > step), default=None),
            )
        )

    result_df = window.with_window_calculations(
        sparse_df, ["key"], ["step"], calculations
    )

    assert_same_rows(rows_of(result_df, "step", "before", "after"), expected)


def test_as_of_totals_include_events_at_or_before_lookup_time(spark, rows):
    lookups = [
        (key, time) for key in ("hot", "cold1", "absent") for time in (-10, 0, 0, 3, 99)
    ]
    totals = {
        ("key",): {"own": window.running_sum("step")},
        (): {"all": window.running_max("step")},
    }

    result_df = with_as_of_totals(
        make_df(spark, lookups, "key string, time int"),
        "time",
        rows,
        "value",
        totals,
        500,
    )

    def get_steps_as_of(time, key=None):
        return [
            step
            for row_key, step, value in ROWS
            if value <= time and key in (None, row_key)
        ]

    expected = [
        (
            k,
            t,
            sum(get_steps_as_of(t, k)) or None,
            max(get_steps_as_of(t), default=None),
        )
        for k, t in lookups
    ]
    assert_same_rows(rows_of(result_df), expected)


def test_medians_and_average_ranks_are_exact(rows):
    non_null_key_df = rows.where("key IS NOT NULL")
    for key, actual_median in rows_of(
        exact_median(non_null_key_df, ["key"], "value", "median")
    ):
        assert actual_median == median(get_ordered_values(key))
    for key, _, value, rank in rows_of(
        with_average_rank(non_null_key_df, ["key"], {"value": "rank"})
    ):
        values = get_ordered_values(key)
        assert rank == sum(v < value for v in values) + (values.count(value) + 1) / 2


def test_skewed_group_is_split_into_balanced_segments(spark, configure):
    configure(MIN_SEGMENT_ROWS_CONF, 1_000)
    configure("spark.sql.shuffle.partitions", 16)
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "id * id AS step"
    )

    sizes = split_large_groups(df, ["key"], ["step"]).groupBy("key", SEGMENT).count()

    assert sizes.agg(F.max("count")).first()[0] < 300_000 / 16
    assert rows_of(sizes.where(F.col(SEGMENT) > 0).select("key").distinct()) == [(-1,)]


def test_query_plan_stays_small_with_thousands_of_segments(spark, configure, capsys):
    configure(MIN_SEGMENT_ROWS_CONF, 1)
    configure("spark.sql.shuffle.partitions", 4_000)
    df = spark.range(20_000).withColumn("key", F.col("id") < 10)
    calculations = {"position": window.position(), "previous": window.previous("id")}

    window.with_window_calculations(df, ["key"], ["id"], calculations).explain()

    assert 10 < capsys.readouterr().out.count("element_at") < 100


def test_broadcast_rank_rejects_unbounded_score_type(spark):
    with pytest.raises(TypeError, match="bounded"):
        with_score_rank(make_df(spark, ROWS, SCHEMA), "value", "rank")
