"""Test the distributed operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, combinations, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import bag, create_df
from tillhouse.operators.graphs import connected_components, shortest_path_lengths
from tillhouse.operators.item_sets import find_frequent_itemsets
from tillhouse.operators.numbering import BLOCK_SIZE, repeat_rows, running_totals
from tillhouse.operators.streaks import failure_streaks
from tillhouse.operators.timelines import (
    PERIODS_PER_BUCKET,
    as_of_join,
    bucket_periods,
    timeline_faults,
)

pytestmark = pytest.mark.usefixtures("many_tasks")

VERSIONS_SCHEMA = "id int, from_dt timestamp_ntz, to_dt timestamp_ntz, current_flag boolean, value int"


@pytest.fixture
def chance() -> random.Random:
    return random.Random(5)


def hour(number: int) -> datetime:
    return datetime(2024, 3, 1) + timedelta(hours=number)


def is_valid_at(version: tuple, ts: datetime) -> bool:
    return (version[1] or datetime.min) <= ts < (version[2] or datetime.max)


@pytest.fixture
def versions(chance) -> list[tuple]:
    """Generate overlapping, empty, open-ended and duplicate SCD2 versions. Key 0 is a hot key with hundreds."""
    rows = []
    for key in [0] * 300 + list(range(1, 40)) * 3:
        start = chance.randrange(2000 if key == 0 else 12)
        end = start + chance.randrange(-1, 9)
        from_dt, to_dt = (
            None if key and chance.random() < 0.2 else hour(bound)
            for bound in (start, end)
        )
        rows.append(
            (key, from_dt, to_dt, to_dt is None, chance.choice([None, *range(9)]))
        )
    return (
        rows
        + rows[::7]
        + [(0, None, hour(5), False, 3), (0, hour(1990), None, True, 4)]
    )


def test_running_totals_accumulate_across_range_partitions(spark, chance):
    rows = sorted(
        (key, chance.randrange(5))
        for key in chance.sample(range(-(10**12), 10**12), 500)
    )
    shuffled_df = create_df(spark, "id bigint, n int", chance.sample(rows, len(rows)))
    result_df, totals = running_totals(shuffled_df, ["id"], {"before": F.col("n")})
    *expected, total = accumulate((n for _, n in rows), initial=0)
    assert [row.before for row in sorted(result_df.collect())] == expected
    assert totals == {"before": total}


def test_repeat_rows_emits_all_copies_and_spreads_large_counts_across_partitions(spark):
    count = 6 * BLOCK_SIZE + 1
    repeated_df = repeat_rows(
        create_df(spark, "n int", [(count,), (2,), (0,), (-1,), (None,)]),
        F.col("n"),
        "copy",
    )
    agg_exprs = (
        F.count("*"),
        F.count_distinct("copy"),
        F.min("copy"),
        F.max("copy"),
        F.count_distinct("task") > 1,
    )
    summary_df = (
        repeated_df.withColumn("task", F.spark_partition_id())
        .groupBy("n")
        .agg(*agg_exprs)
    )
    assert sorted(summary_df.collect()) == [
        (2, 2, 2, 0, 1, False),
        (count, count, count, 0, count - 1, True),
    ]


def test_as_of_join_returns_min_value_of_matching_versions(spark, chance, versions):
    probes = [(0, hour(n)) for n in range(-3, 2020)] + [
        (key, hour(n)) for key in range(1, 42) for n in range(-1, 22)
    ]
    probes += [
        (0, None),
        (None, hour(1)),
        (0, hour(7)),
        (0, datetime(1, 1, 1)),
        (0, datetime(9999, 1, 1)),
    ]
    probes_df = create_df(spark, "id int, moment timestamp_ntz", probes)

    def get_min_valid_value(key, ts):
        valid_values = (
            version[4]
            for version in versions
            if version[0] == key and ts and is_valid_at(version, ts)
        )
        return min((value for value in valid_values if value is not None), default=None)

    joined_df = as_of_join(
        probes_df,
        create_df(spark, VERSIONS_SCHEMA, versions),
        ["id"],
        "moment",
        "value",
    )
    assert bag(joined_df) == Counter(
        (key, ts, get_min_valid_value(key, ts)) for key, ts in probes
    )


def test_outlier_version_does_not_skew_buckets(spark):
    starts = [datetime(1900, 1, 1), *map(hour, range(2000))]
    versions = [
        (1, from_dt, to_dt, False, n)
        for n, (from_dt, to_dt) in enumerate(pairwise(starts))
    ]
    bucket_sizes = bag(
        bucket_periods(
            create_df(spark, VERSIONS_SCHEMA, versions), ["id"], "value"
        ).select("_slot")
    )
    assert (
        bucket_sizes.total() == len(versions)
        and max(bucket_sizes.values()) == PERIODS_PER_BUCKET
    )


def test_timeline_faults_counts_overlaps_and_gaps(spark, versions):
    expected = Counter()
    for key in {version[0] for version in versions}:
        key_versions = [version for version in versions if version[0] == key]
        intervals = [
            (version[1] or datetime.min, version[2] or datetime.max)
            for version in key_versions
        ]
        overlaps = sum(
            max(a[0], b[0]) < min(a[1], b[1]) for a, b in combinations(intervals, 2)
        )
        uncovered_ends = {
            end
            for _, end in intervals
            if not any(is_valid_at(version, end) for version in key_versions)
        }
        gaps = sum(any(start > end for start, _ in intervals) for end in uncovered_ends)
        expected[
            key,
            len(key_versions),
            sum(version[3] for version in key_versions),
            overlaps,
            gaps,
        ] = 1
    assert (
        bag(timeline_faults(create_df(spark, VERSIONS_SCHEMA, versions), ["id"]))
        == expected
    )


def test_failure_streaks_are_merged_across_chunks(spark, chance):
    events = [
        (key, n, chance.random() < rate)
        for key, rate in enumerate((0, 0.5, 0.95, 1))
        for n in range(300)
    ]
    expected = Counter()
    for (key, failed), streak in groupby(
        events, key=lambda event: (event[0], event[2])
    ):
        indices = [event[1] for event in streak]
        if failed:
            expected[
                key,
                indices[-1] + 1 if indices[-1] < 299 else None,
                len(indices),
                indices[0],
                indices[-1],
            ] = 1
    events_df = create_df(
        spark, "id int, n int, bad boolean", chance.sample(events, len(events))
    )
    assert (
        bag(
            failure_streaks(
                events_df, ["id"], F.col("n"), F.expr("n div 7"), F.col("bad")
            )
        )
        == expected
    )


@pytest.mark.parametrize("links_in_memory", [2, 1000])
def test_connected_components_handles_chains_stars_and_cycles(
    spark, chance, links_in_memory
):
    nodes = chance.sample(range(-5000, 5000), 420)
    chain = nodes[:200]
    star = nodes[200:400]
    cycle = nodes[400:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise([*cycle, cycle[0]]),
        (9000, 9000),
        (9001, None),
    ]
    expected = Counter(
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    )
    assert (
        bag(
            connected_components(
                create_df(spark, "a bigint, b bigint", edges), links_in_memory
            )
        )
        == expected
    )


def test_shortest_path_lengths_handles_shortcuts_and_cycles(spark):
    edges = [*pairwise(range(13)), (12, 0), (1, 3), (5, 5), (20, 21)]
    result_df = shortest_path_lengths(
        create_df(spark, "node int", [(0,), (0,), (21,)]),
        create_df(spark, "node int, next int", edges),
    )
    assert bag(result_df) == Counter(
        [(n, 0, n if n < 3 else n - 1) for n in range(13)] + [(21, 21, 0)]
    )


def test_frequent_itemsets_are_exact_when_one_basket_contains_all_items(spark, chance):
    baskets = [
        set(chance.choices(range(9), weights=range(9, 0, -1), k=chance.randrange(1, 8)))
        for _ in range(80)
    ]
    baskets += [{item} for item in range(100, 700) for _ in range(3)] + [
        set(range(700))
    ]
    candidates = [
        *((item,) for item in range(9, 700)),
        *(c for size in range(1, 10) for c in combinations(range(9), size)),
    ]
    support_counts = {
        items: sum(basket.issuperset(items) for basket in baskets)
        for items in candidates
    }

    basket_items_df = create_df(
        spark,
        "basket bigint, item bigint",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    actual = find_frequent_itemsets(basket_items_df, 4).collect()
    expected = [(items, count) for items, count in support_counts.items() if count >= 4]
    assert sorted((tuple(sorted(items)), count) for items, count in actual) == sorted(
        expected
    )
