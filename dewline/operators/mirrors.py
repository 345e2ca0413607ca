"""Detect device ids that report identical readings.

A *payload* is an (event time, temperature, humidity) tuple. Two devices are *linked* if they share enough payloads.
A self-join on all payloads would be quadratic with many cloned devices, so payloads are split by sender count:

* payloads with a single sender, the vast majority, are filtered out;
* *rare* payloads have few senders, so the self-join produces a bounded number of pairs per device and payload;
* *common* payloads are never self-joined. Devices with the same set of common payloads form an equivalence *class*,
  whose neighbors are counted from per-payload sender bitmaps, which also avoids enumerating class pairs.

Rare and common counts are summed for each pair, so the result is exact regardless of the rare/common threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from dewline.functions.readings import is_plausible_humidity, is_plausible_temperature
from dewline.operators.components import connected_components
from dewline.operators.event_times import filter_keyed_readings
from dewline.operators.groups import join_summary
from dewline.operators.overlaps import SETS_PER_BLOCK, count_overlapping_sets
from dewline.scratch import materialize

_PAYLOAD_COLUMNS = ["event_ts", "temperature", "humidity"]
_CLASS_PAIR_KEYS = ["class_id", "partner_class"]


def find_mirrored_groups(
    readings: DataFrame,
    min_shared: int = 3,
    max_rare_senders: int = 16,
    classes_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return each linked device with its connected component's minimum id and size, and its direct link count."""
    shared_payloads = _find_shared_payloads(readings)
    is_rare = col("senders") <= max_rare_senders
    pairs = _count_shared_rare_payloads(shared_payloads.filter(is_rare))
    common_payloads = shared_payloads.filter(~is_rare)
    if common_payloads.isEmpty():
        return _build_device_groups(
            _build_pair_edges(pairs.filter(col("rare") >= min_shared))
        )

    class_members = _assign_device_classes(common_payloads)
    device_classes = class_members.select("device_id", "class_id")
    pairs = join_summary(pairs, device_classes, ["device_id"])
    pairs = materialize(
        join_summary(
            pairs, device_classes.toDF("partner", "partner_class"), ["partner"]
        )
    )
    payload_sets = _build_class_payload_sets(common_payloads, class_members)
    overlaps = _count_shared_payloads(
        payload_sets, pairs.select(*_CLASS_PAIR_KEYS).dropna().distinct()
    )

    # Exclude pairs already linked by common payloads alone; the class edges count those.
    common_count = coalesce("common", lit(0))
    needs_rare = (common_count < min_shared) & (
        col("rare") + common_count >= min_shared
    )
    pair_edges = _build_pair_edges(
        join_summary(pairs, overlaps, _CLASS_PAIR_KEYS).filter(needs_rare)
    )
    return _build_device_groups(
        pair_edges.unionByName(
            _build_class_edges(
                class_members,
                count_overlapping_sets(payload_sets, min_shared, classes_per_block),
            )
        )
    )


def _find_shared_payloads(readings: DataFrame) -> DataFrame:
    """Return the distinct (device, payload) rows for payloads sent by multiple devices, with a ``senders`` count."""
    plausible_readings = readings.filter(
        is_plausible_temperature("temperature") & is_plausible_humidity("humidity")
    )
    device_payloads = (
        filter_keyed_readings(plausible_readings)
        .select("device_id", *_PAYLOAD_COLUMNS)
        .distinct()
    )
    sender_counts = (
        device_payloads.groupBy(*_PAYLOAD_COLUMNS)
        .agg(count("device_id").alias("senders"))
        .filter(col("senders") > 1)
    )
    return materialize(
        join_summary(device_payloads, sender_counts, _PAYLOAD_COLUMNS, "inner")
    )


def _count_shared_rare_payloads(rare_payloads: DataFrame) -> DataFrame:
    """Count the rare payloads shared by each ordered pair of devices."""
    partner_payloads = rare_payloads.select(
        *_PAYLOAD_COLUMNS, col("device_id").alias("partner")
    )
    matches = rare_payloads.join(partner_payloads, _PAYLOAD_COLUMNS).filter(
        col("device_id") != col("partner")
    )
    return matches.groupBy("device_id", "partner").agg(count("*").alias("rare"))


def _assign_device_classes(common_payloads: DataFrame) -> DataFrame:
    """Assign each device a ``class_id`` (the minimum device id in its class) and the class ``size``."""
    signatures = common_payloads.groupBy("device_id").agg(
        _set_fingerprint(*_PAYLOAD_COLUMNS).alias("signature")
    )
    classes = signatures.groupBy("signature").agg(
        F.min("device_id").alias("class_id"), count("*").alias("size")
    )
    return materialize(
        join_summary(signatures, classes, ["signature"]).drop("signature")
    )


def _build_class_payload_sets(
    common_payloads: DataFrame, class_members: DataFrame
) -> DataFrame:
    """Return common payloads per class as ``name`` (class id), ``weight`` (class size) and ``element`` (payload id)."""
    representatives = class_members.filter(col("device_id") == col("class_id"))
    class_payloads = join_summary(
        common_payloads, representatives, ["device_id"], "inner"
    )
    payload_ids = materialize(
        common_payloads.select(*_PAYLOAD_COLUMNS)
        .distinct()
        .withColumn("element", monotonically_increasing_id())
    )
    payload_sets = join_summary(class_payloads, payload_ids, _PAYLOAD_COLUMNS).select(
        "class_id", "size", "element"
    )
    return materialize(payload_sets.toDF("name", "weight", "element"))


def _count_shared_payloads(
    payload_sets: DataFrame, class_pairs: DataFrame
) -> DataFrame:
    """Count the common payloads shared by each pair in ``class_pairs``."""
    left, right = (
        payload_sets.select(col("name").alias(key), "element")
        for key in _CLASS_PAIR_KEYS
    )
    matches = join_summary(
        join_summary(class_pairs, left, ["class_id"], "inner"),
        right,
        right.columns,
        "left_semi",
    )
    return matches.groupBy(*_CLASS_PAIR_KEYS).agg(count("*").alias("common"))


def _set_fingerprint(*col_names: str) -> Column:
    """Aggregate a set of distinct values into an order-independent fingerprint: its size and a 128-bit hash."""
    hashes = [F.hex(bit_xor(xxhash64(lit(seed), *col_names))) for seed in (1, 2)]
    return concat_ws("-", count("*"), *hashes)


def _build_pair_edges(pairs: DataFrame) -> DataFrame:
    """Build ``(device_id, partner, links)`` edges, where ``links`` is the contribution to the device's degree."""
    return pairs.select("device_id", "partner", lit(1).cast("long").alias("links"))


def _build_class_edges(class_members: DataFrame, counted: DataFrame) -> DataFrame:
    """Build edges from members to their class representative (the minimum id), and between linked classes.

    A member's ``links`` is the neighbor count of its class, excluding the member itself.
    """
    counted = materialize(counted)
    degrees = counted.groupBy(col("name").alias("class_id")).agg(
        (F.sum("partners") - 1).alias("links")
    )
    intra_class_edges = join_summary(
        class_members, degrees, ["class_id"], "inner"
    ).filter(col("links") > 0)
    inter_class_edges = counted.filter(col("name") != col("root")).select(
        "name", "root", lit(0).cast("long")
    )
    return intra_class_edges.select(
        "device_id", col("class_id").alias("partner"), "links"
    ).union(inter_class_edges)


def _build_device_groups(edges: DataFrame) -> DataFrame:
    edges = materialize(edges)
    components = connected_components(edges.select("device_id", "partner"))
    devices = (
        edges.groupBy("device_id")
        .agg(F.sum("links").alias("direct_links"))
        .join(components.withColumnRenamed("node", "device_id"), "device_id", "left")
        .withColumn("group_id", coalesce("component", "device_id"))
    )
    group_sizes = components.groupBy(col("component").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    return join_summary(devices, group_sizes, ["group_id"]).select(
        "device_id", "group_id", "group_size", "direct_links"
    )
