"""Table maintenance jobs. An interrupted job either changes nothing or is completed by the next job."""

import math
from collections import defaultdict
from collections.abc import Collection, Mapping
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    to_date,
    xxhash64,
)

from dewline.functions.numbers import nan_to_null
from dewline.functions.readings import has_key, is_anomalous
from dewline.functions.times import time_literal
from dewline.operators.calibration import flag_anomalies
from dewline.operators.evolution import insert_by_name
from dewline.operators.fleet import daily_summary
from dewline.operators.groups import join_summary, last_rows_per_key
from dewline.operators.means import add_means
from dewline.operators.monitoring import mark_expired
from dewline.operators.upserts import deduplicate_by_key
from dewline.plans.loading import save_rejected_rows
from dewline.rules import DEFAULT_RULES, Rules
from dewline.schemas import CALIBRATED, KEY, LOAD_LOG
from dewline.scratch import materialize_lookup, materialize
from dewline.sources.file_sizing import DEFAULT_TARGET_FILE_BYTES, ORIGIN_COLUMN
from dewline.sources.frames import collect_distinct_dates
from dewline.sources.table import (
    TableLayout,
    TableState,
    Table,
    date_of,
    parse_load_key,
    parse_partition_values,
)


def normalize_partition_values(rows: DataFrame) -> DataFrame:
    """Replace an empty ``device_type`` with null, since both are stored in the same partition."""
    return rows.withColumn("device_type", nullif(col("device_type"), lit("")))


def count_files(table: Table) -> DataFrame:
    """Return the number of ``data_files`` in each partition of the telemetry table."""
    partitions = normalize_partition_values(table.read(origin=True)).groupBy(
        *table.layout.folders
    )
    return partitions.agg(count_distinct(f"{ORIGIN_COLUMN}.file").alias("data_files"))


def describe_partitions(table: Table) -> DataFrame:
    """Return summary statistics and the file count for each partition of the telemetry table."""
    stats = (
        normalize_partition_values(table.read())
        .groupBy(*table.layout.folders)
        .agg(
            count("*").alias("row_count"),
            count_if("anomaly_flag").alias("anomalies"),
            count_distinct("device_id").alias("devices"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    return join_summary(stats, count_files(table), table.layout.folders)


def compact(
    table: Table,
    dates: Collection[date | str | None] | None = None,
    target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES,
    now: datetime | None = None,
) -> TableState | None:
    """Compact ``dates`` into files of about the target size. Defaults to the dates written by multiple loads.

    Small files are mostly footer, so their size can greatly overestimate the number of output files needed. A date
    whose output files average under half the target is therefore compacted again, based on the new file sizes.
    """
    if dates is None:
        loads_by_date = defaultdict(set)
        for name in table.files():
            loads_by_date[date_of(name)].add(parse_load_key(name))
        dates = [day for day, load_keys in loads_by_date.items() if len(load_keys) > 1]
    state = None
    pending_dates = {None if day is None else str(day) for day in dates}
    while pending_dates and (files := table.files(pending_dates)):
        rows = table.read(files, origin=True)
        state = table.commit(
            rows,
            files,
            operation="replace",
            now=now,
            target_file_bytes=target_file_bytes,
        )
        pending_dates = _find_dates_to_compact(
            table.files(pending_dates), target_file_bytes
        )
    return state


def deduplicate(
    table: Table, rejects_table: Table, now: datetime | None = None
) -> DataFrame:
    """Keep the most recently loaded row for each key, and move rows with an incomplete key to ``rejects_table``.

    Only key columns are shuffled to find duplicates, and only files with a rejected row or a duplicate key are
    rewritten. Returns the deduplicated table, with a ``rows_removed`` count for each key.
    """
    stored = table.read(origin=True)
    rows_removed = (count("*") - 1).alias("rows_removed")
    duplicate_keys = materialize_lookup(
        stored.filter(has_key())
        .groupBy(*KEY)
        .agg(rows_removed)
        .filter(col("rows_removed") > 0)
    )
    affected_rows = join_summary(stored, duplicate_keys, KEY, "left_semi").unionByName(
        stored.filter(~has_key())
    )
    if files := table.files_holding(affected_rows):
        save_rejected_rows(
            table.read(files).filter(~has_key()), table, rejects_table, now
        )
        keyed_rows = table.read(files, origin=True).filter(has_key())
        deduplicated = deduplicate_by_key(
            join_summary(keyed_rows, duplicate_keys, KEY, "left_semi")
        )
        rows = join_summary(keyed_rows, duplicate_keys, KEY, "left_anti").unionByName(
            deduplicated
        )
        table.commit(rows, files, operation="delete", now=now)
    return join_summary(table.read(), duplicate_keys, KEY).fillna({"rows_removed": 0})


def reflag(
    table: Table, rules: Rules = DEFAULT_RULES, now: datetime | None = None
) -> DataFrame:
    """Recompute ``anomaly_flag``, rewriting only the files in which a flag changes.

    Returns the rows that changed, with their ``old_flag`` and ``new_flag``.
    """
    flags = table.read(origin=True).withColumnRenamed("anomaly_flag", "old_flag")
    flags = flags.withColumn("new_flag", is_anomalous(rules))
    changed = materialize(flags.filter(~col("old_flag").eqNullSafe(col("new_flag"))))
    if files := table.files_holding(changed):
        table.commit(
            flag_anomalies(table.read(files, origin=True), rules), files, now=now
        )
    return changed.drop(ORIGIN_COLUMN)


def refresh_means(
    table: Table,
    rules: Rules = DEFAULT_RULES,
    now: datetime | None = None,
    since: date = date.min,
) -> TableState:
    """Recompute the daily and rolling means over each device's full stored history instead of a single file.

    Only readings on or after ``since`` are updated; of the earlier readings, only the last few per device are shuffled.
    Timestamp ties are broken by reading values. Rows with an incomplete key are left unchanged.
    """
    tie_breakers = {f"_{name}": nan_to_null(name) for name in CALIBRATED} | {
        "_row": xxhash64(ORIGIN_COLUMN)
    }
    order_by = ["event_ts", *tie_breakers]
    needs_refresh = has_key() & (
        col("event_ts") >= time_literal(datetime.combine(since, time.min))
    )

    def read_keyed_rows(files: Collection[str]) -> DataFrame:
        rows = table.read(files, origin=True).filter(has_key())
        return rows.withColumns({**tie_breakers, "_day": to_date("event_ts")}).drop(
            ORIGIN_COLUMN
        )

    dates = {day for day, *_ in table.partitions()} - {None}
    files_to_rewrite = table.files_with_times_on(
        {day for day in dates if day >= since.isoformat()}
    )
    rows = read_keyed_rows(files_to_rewrite).filter(needs_refresh)
    if since > date.min:
        lookback = read_keyed_rows(
            table.files_with_times_on({day for day in dates if day < since.isoformat()})
        )
        lookback = lookback.filter(~needs_refresh).select(
            "device_id", *order_by, *CALIBRATED
        )
        rows = insert_by_name(
            rows,
            last_rows_per_key(
                lookback, ["device_id"], order_by, rules.rolling_rows - 1
            ),
        )
    refreshed = add_means(
        rows,
        order_by,
        ["_row"],
        periods={"day_avg": "_day"},
        rolling_rows=rules.rolling_rows,
    )
    rewritten = (
        refreshed.filter(needs_refresh)
        .drop("_day", *tie_breakers)
        .unionByName(table.read(files_to_rewrite).filter(~needs_refresh))
    )
    return table.commit(rewritten, files_to_rewrite, now=now)


def update_daily_summary(
    table: Table, summary: Table, now: datetime | None = None
) -> list[str]:
    """Incrementally update the per-device daily ``summary`` of ``table``, and return the recomputed dates.

    The summary tracks the table version it was built from. Only dates changed since that version are read. They are
    recomputed in full, so replaced rows no longer affect the minima and maxima.
    """
    state = table.state()
    last_progress = summary.state().progress
    summarized_version = last_progress.get("source_version", 0)
    if summarized_version == state.version:
        return []
    dates = {
        day
        for day, changed_version in state.changed.items()
        if changed_version > summarized_version
    }
    if not summarized_version:
        dates = {day for day, *_ in table.partitions()}
    # Rows in the wrong partition count toward the date of their event_ts, and may have been added or removed.
    misfiled_dates = collect_distinct_dates(
        table.read(table.misfiled_files()), col("event_ts")
    ) - {None}
    dates = (
        (dates - {None}) | misfiled_dates | set(last_progress.get("misfiled_days", ()))
    )
    recomputed = daily_summary(table.read(table.files_with_times_on(dates)))
    recomputed = recomputed.filter(col("event_date").cast("string").isin(*dates))
    summary.create(
        recomputed.schema, TableLayout("event_date", sort_by=("device_id",)), now
    )
    progress = {
        "source_version": state.version,
        "misfiled_days": sorted(misfiled_dates),
    }
    summary.commit(recomputed, summary.files(dates), now=now, progress=progress)
    return sorted(dates)


def expire_loads(
    load_log: Table, cutoff: datetime, retain: int = 5, now: datetime | None = None
) -> DataFrame:
    """Remove commits before ``cutoff`` from the load log, always keeping the latest ``retain`` commits.

    Returns the log before expiration, with each commit's ``recency`` and ``expired`` flag.
    """
    marked = materialize(mark_expired(load_log.read(), cutoff, retain))
    load_log.overwrite(
        marked.filter(~col("expired")).select(*LOAD_LOG.names),
        operation="delete",
        now=now,
    )
    return marked


def _find_dates_to_compact(
    file_sizes: Mapping[str, int], target_bytes: int
) -> set[str | None]:
    sizes_by_partition = defaultdict(list)
    for name, size in file_sizes.items():
        sizes_by_partition[date_of(name), *parse_partition_values(name)].append(size)
    return {
        partition[0]
        for partition, sizes in sizes_by_partition.items()
        if math.ceil(sum(sizes) / target_bytes) < len(sizes)
        and 2 * sum(sizes) < target_bytes * len(sizes)
    }
