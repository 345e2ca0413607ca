import random
from itertools import combinations

import pytest
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from dewline.operators.components import connected_components
from dewline.operators.mirrors import find_mirrored_groups
from tests.helpers import row_multiset, create_df, stages_run


def reference_connected_components(edges: list[tuple]) -> dict:
    component_ids = {node: node for edge in edges for node in edge}
    while unconverged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unconverged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def test_connected_components_match_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(8)
    chain = rng.sample(range(300), 300)
    edges = list(zip(chain, chain[1:])) + [(500, leaf) for leaf in range(400, 600)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    expected = [
        (node, component_id)
        for node, component_id in reference_connected_components(edges).items()
        if node != component_id
    ]
    assert row_multiset(
        connected_components(create_df(spark, "a int, b int", edges * 2))
    ) == row_multiset(expected)


@pytest.mark.parametrize(
    ("max_rare_senders", "block_classes"), [(0, 4096), (0, 5), (3, 4096), (100, 4096)]
)
def test_mirrored_groups_match_brute_force_across_rarity_thresholds(
    spark, max_rare_senders, block_classes
):
    rng = random.Random(9)
    device_payloads = {
        f"d{n}": {
            *rng.sample(range(6), rng.choice([1, 2, 2, 3])),
            *rng.sample(range(6, 80), 3),
        }
        for n in range(50)
    }
    device_payloads |= {f"clone{n}": {90, 91, 92, 93} for n in range(6)} | {
        f"pair{n}": {94, 95} for n in range(6)
    }
    device_payloads |= {"bridge": {90, 91, 92, 96, 97, 98}, "tail": {96, 97, 98}}
    device_payloads |= {
        f"near{n}": set(rng.sample(range(100, 400), rng.choice([5, 30, 250])))
        for n in range(12)
    }
    edges = [
        (src, dst)
        for src, dst in combinations(device_payloads, 2)
        if len(device_payloads[src] & device_payloads[dst]) >= 3
    ]
    component_ids = reference_connected_components(edges)
    expected = [
        (
            device_id,
            group_id,
            list(component_ids.values()).count(group_id),
            sum(device_id in edge for edge in edges),
        )
        for device_id, group_id in component_ids.items()
    ]
    rows = [
        (device_id, "2025-03-09 02:00:00", 20.0, payload / 4)
        for device_id in device_payloads
        for payload in device_payloads[device_id]
    ]
    readings_df = create_df(
        spark,
        "device_id string, event_ts string, temperature double, humidity double",
        rows * 2,
    )
    assert row_multiset(
        find_mirrored_groups(readings_df, 3, max_rare_senders, block_classes)
    ) == row_multiset(expected)


def test_many_identical_devices_are_grouped_without_pairwise_comparison(spark):
    num_devices = 100_000
    readings_df = spark.range(num_devices).select(
        col("id").cast("string").alias("device_id"),
        lit("2025-03-09 02:00:00").alias("event_ts"),
        lit(20.0).alias("temperature"),
        explode(lit([1.0, 2.0, 3.0])).alias("humidity"),
    )
    group_counts_df = (
        find_mirrored_groups(readings_df)
        .groupBy("group_id", "group_size", "direct_links")
        .count()
    )
    assert row_multiset(group_counts_df) == row_multiset(
        [("0", num_devices, num_devices - 1, num_devices)]
    )


def test_written_and_shuffled_rows_scale_linearly_with_near_duplicate_devices(spark):
    row_counts = []
    for num_devices in (500, 1000):
        readings_df = spark.range(num_devices).select(
            col("id").cast("string").alias("device_id"),
            lit("2025-03-09 02:00:00").alias("event_ts"),
            lit(20.0).alias("temperature"),
            explode(lit([float(value) for value in range(40)])).alias("humidity"),
        )
        sampled_df = readings_df.filter(
            pmod(xxhash64("device_id", "humidity"), lit(5)) > 0
        )
        with stages_run(spark) as stages:
            group_counts = row_multiset(
                find_mirrored_groups(sampled_df)
                .groupBy("group_size", "direct_links")
                .count()
            )
        assert group_counts == row_multiset(
            [(num_devices, num_devices - 1, num_devices)]
        )
        row_counts.append(sum(stage.written + stage.shuffled for stage in stages))
    assert row_counts[1] < 2.2 * row_counts[0]


def test_payload_shared_by_all_devices_generates_no_candidate_class_pairs(spark):
    """Each of many device pairs shares two payloads unique to that pair and a third common to all devices."""
    pair_value = floor(col("id") / 2) / 1000
    readings_df = spark.range(100_000).select(
        col("id").cast("string").alias("device_id"),
        lit("2025-03-09 02:00:00").alias("event_ts"),
        posexplode(array(pair_value, pair_value, lit(0.0))).alias(
            "temperature", "humidity"
        ),
    )
    group_counts_df = (
        find_mirrored_groups(readings_df, max_rare_senders=1)
        .groupBy("group_size", "direct_links")
        .count()
    )
    assert row_multiset(group_counts_df) == row_multiset([(2, 1, 100_000)])
