"""Tests for the skew-resistant operators, checked against brute force, and for the core helpers."""

import random
from collections import defaultdict
from datetime import datetime
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, largest_task_share, to_rows
from tillframe import workspace
from tillframe.functions import clock
from tillframe.kernels.labelling import label_components
from tillframe.operators.components import connected_components
from tillframe.operators.joins import attach
from tillframe.operators.quantiles import exact_quantiles
from tillframe.operators.ranking import descending_order, add_global_rank
from tillframe.operators.running import (
    group_sum,
    preceding_max,
    running_min,
    lag_value,
    add_running_measures,
    running_sum,
)
from tillframe.operators.slicing import (
    IS_SLICED,
    MIN_SLICE_ROWS_KEY,
    SLICE,
    find_slice_boundaries,
    has_hot_group,
)
from tillframe.session import run_concurrently, temporary_settings
from tillframe.sources.tables import create_small_table


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span several partitions, like large ones."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(params=["sliced", "whole"])
def either_way(request, spark, many_partitions):
    """Run a test twice: with large groups split into slices, and without slicing."""
    min_slice_rows = "1" if request.param == "sliced" else "1000000"
    with temporary_settings(spark, {MIN_SLICE_ROWS_KEY: min_slice_rows}):
        yield


def brute_force_components(edges):
    component_by_node = defaultdict(frozenset)
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b] | {a, b}
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("by", [["key"], []])
def test_running_measures_match_brute_force(spark, either_way, by):
    rng = random.Random(0)
    keys = ["hot"] * 6 + [None] * 3 + list("abc")
    rows = [
        (
            rng.choice(keys),
            rng.randrange(5) / 2,
            row_id,
            rng.choice([None, rng.randrange(-99, 99)]),
        )
        for row_id in range(3000)
    ]
    rows.append(("alone", 0.0, 3000, None))
    measures = {
        "sum": running_sum("value"),
        "least": running_min("value"),
        "greatest": preceding_max("value"),
        "previous": lag_value("id"),
        "total": group_sum("value"),
    }
    df = create_small_table(spark, rows, "key string, time double, id long, value long")

    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3]):
        groups[row[0] if by else ()].append(row)
    expected = []
    for group_rows in groups.values():
        values = [row[3] for row in group_rows if row[3] is not None]
        seen = []
        previous_id = None
        total = sum(values) if values else None
        for row in group_rows:
            previous_max = max(seen, default=None)
            seen += [] if row[3] is None else [row[3]]
            running_stats = (sum(seen), min(seen)) if seen else (None, None)
            expected.append((*row, *running_stats, previous_max, previous_id, total))
            previous_id = row[2]
    assert_same_rows(add_running_measures(df, by, ["time", "id"], measures), expected)


def test_running_measures_distribute_single_key_and_timestamp_across_tasks(
    spark, many_partitions
):
    df = spark.range(40_000).withColumns(
        {"key": F.col("id") * 0, "time": F.col("id") * 0}
    )
    result_df = add_running_measures(
        df, ["key"], ["time", "id"], {"place": running_sum(F.lit(1))}
    )
    assert result_df.filter("place != id + 1").isEmpty()
    assert largest_task_share(result_df) < 0.3


@pytest.mark.parametrize("pile", [0, 20_000])
def test_distinct_running_measures_count_duplicates_once(spark, either_way, pile):
    duplicated_id = F.greatest(F.floor(F.col("id") / 2), F.lit(0)).alias("id")
    df = (
        spark.range(-pile, 20_000)
        .select(duplicated_id)
        .withColumn("key", F.col("id") * 0)
    )
    result_df = add_running_measures(
        df, ["key"], ["id"], {"place": running_sum(F.lit(1))}, distinct=True
    )
    assert_same_rows(result_df, [(n, 0, n + 1) for n in range(10_000)])


def test_slicing_splits_only_large_groups_and_preserves_order(spark):
    df = spark.range(30_000).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))
    sliced_df = find_slice_boundaries(df, ["key"], ["id"]).apply(df)
    hot_rows = to_rows(sliced_df.filter(IS_SLICED).orderBy("id").select("key", SLICE))
    assert (
        len(hot_rows) == 10_000
        and hot_rows == sorted(hot_rows)
        and hot_rows[-1][0] == 0
    )
    assert len(set(hot_rows)) > 4
    assert has_hot_group(df.withColumn("key", F.col("id") * 0), ["key"])
    assert not has_hot_group(df, ["id"])
    assert (
        find_slice_boundaries(df, [], ["key"]).has_pile
        and not find_slice_boundaries(df, [], ["id"]).has_pile
    )


def test_global_rank_is_consecutive_across_partitions(spark, many_partitions):
    rows = [(n, None if n % 50 == 0 else n * 37 % 11) for n in range(2000)]
    ranked_df = add_global_rank(
        create_small_table(spark, rows, "id long, score long"),
        descending_order("score", "id"),
    )
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    assert to_rows(ranked_df) == [
        (rank, *row) for rank, row in enumerate(sorted_rows, 1)
    ]
    assert largest_task_share(ranked_df) < 0.3


def test_exact_quantiles_match_numpy(spark, either_way):
    rng = np.random.default_rng(0)
    groups = {
        "distinct": rng.normal(size=3001).tolist(),
        "tied": rng.integers(-2, 3, 1000).astype(float).tolist(),
        "four": [1.0, 2.0, 3.0, 4.0],
        "one": [7.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_small_table(
        spark, rows + [("none", None)] * 900, "name string, value double"
    )
    probabilities = {"low": 0.25, "mid": 0.5, "high": 0.999}
    expected = [
        (
            name,
            len(group_values),
            *np.quantile(group_values, [0, *probabilities.values(), 1]).tolist(),
        )
        for name, group_values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["name"], probabilities),
        [*expected, ("none", 0, *[None] * 5)],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_uses_salted_join_when_lookup_is_too_large_to_broadcast(
    spark, many_partitions, how
):
    df = spark.range(6000).withColumn("key", F.greatest(F.col("id") - 5995, F.lit(0)))
    lookup_df = create_small_table(
        spark, [(0, "hot"), (1, "cold")], "key long, name string"
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salted_df = attach(df, lookup_df, "key", ["id"], how, max_broadcast_bytes=0)
        assert_same_rows(salted_df, to_rows(df.join(lookup_df, "key", how)))
        assert largest_task_share(salted_df) < 0.3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_replicates_lookup_rows_only_as_needed(spark, how):
    def max_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_counts = [
            max_shuffle_records(children.apply(n)) for n in range(children.size())
        ]
        return max([metric.get().value() if metric.isDefined() else 0, *child_counts])

    df = spark.range(1000).withColumn("key", F.nullif(F.col("id") % 700, F.lit(3)))
    lookup_df = spark.range(0, 2000, 2).select(
        F.col("id").alias("key"), F.lit("x").alias("name")
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, conf):
        salted_df = attach(df, lookup_df, "key", ["id"], how, max_broadcast_bytes=0)
        assert_same_rows(df.join(lookup_df, "key", how), salted_df.collect())
        assert (
            0
            < max_shuffle_records(salted_df._jdf.queryExecution().executedPlan())
            <= 1000
        )


@pytest.mark.parametrize("max_edges_per_task", [0, 60, 10_000])
def test_connected_components_on_chains_stars_and_self_loops(spark, max_edges_per_task):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(120)] + [(500, n) for n in range(501, 600)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1200, 1400)) for _ in range(150)
    ]
    edges_df = create_small_table(spark, [*edges, *edges[:9], (5, 5)], "a long, b long")
    nodes_by_component = defaultdict(list)
    for node, component in to_rows(connected_components(edges_df, max_edges_per_task)):
        nodes_by_component[component].append(node)
    expected = brute_force_components(edges)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_component_label_is_min_node_id(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    expected = list(range(30))
    for component in brute_force_components(edges):
        for node in component:
            expected[node] = min(component)
    assert label_components(30, left, right).tolist() == expected


@pytest.mark.parametrize("zone", ["UTC", "Europe/Madrid", "Asia/Kathmandu"])
def test_timestamp_functions_are_independent_of_session_time_zone(spark, zone):
    dst_gap = datetime(2025, 3, 30, 2, 30, 5, 999999)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 1)
    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        result_df = create_small_table(
            spark, [[dst_gap], [pre_epoch], [None]], "ts timestamp_ntz"
        ).select(
            clock.floor_to_window("ts", clock.HOUR).alias("hour"),
            clock.format_timestamp("ts").alias("text"),
            clock.from_instant(clock.to_instant("ts")).alias("round_trip"),
        )
        assert to_rows(result_df) == [
            (datetime(2025, 3, 30, 2), "2025-03-30 02:30:05", dst_gap),
            (datetime(1969, 12, 31, 23), "1969-12-31 23:59:59", pre_epoch),
            (None, None, None),
        ]


def test_scratch_folders_are_created_in_configured_shared_folder(spark, tmp_path):
    with temporary_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with temporary_settings(spark, {workspace.CHECKPOINT_DIR: str(tmp_path)}):
            folders = {workspace.create_scratch_folder(spark, "test") for _ in range(2)}
    assert folders == {str(folder) for folder in tmp_path.glob("tillframe-test-*")}
    assert len(folders) == 2


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, fine=spark.range(3).count, broken=lambda: 1 / 0)
