"""Keyed upserts and merges of batches into a persistent table.

A load scans only the files for the batch's dates, reads only the keys in the batch's hours, and rewrites only the
files that contain a matching key. A batch of new keys is therefore a plain append, regardless of table size.
"""

from collections.abc import Callable, Collection, Mapping
from contextlib import AbstractContextManager
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import DataType

from dewline.functions.times import to_epoch_hour, hour_start, time_literal
from dewline.operators.evolution import (
    conform_to_schema,
    insert_by_name,
    to_storage_types,
    merge_schemas,
)
from dewline.operators.groups import join_summary
from dewline.operators.key_filter import (
    MAY_MATCH,
    mark_possible_matches,
    transform_possible_matches,
    filter_possible_matches,
)
from dewline.operators.upserts import (
    find_key_conflicts,
    with_merge_actions,
    find_merge_matches,
    rejected_rows,
    filter_stored_rows,
    strict_merge,
    filter_incoming_rows,
)
from dewline.schemas import KEY, TELEMETRY_TABLE, build_schema
from dewline.scratch import (
    fits_broadcast_limit,
    materialize_lookup,
    materialize,
    materialize_and_check_size,
)
from dewline.sources.file_sizing import (
    DEFAULT_TARGET_FILE_BYTES,
    ORIGIN_COLUMN,
    with_origin,
)
from dewline.sources.frames import collect_distinct_dates, event_hours
from dewline.sources.table import (
    Draft,
    TableLayout,
    TableState,
    Table,
    date_of,
    parse_load_key,
)
from dewline.task_sizes import small_tasks

TELEMETRY_LAYOUT = TableLayout("event_date", "device_type", "event_ts", KEY)


def create_telemetry_table(
    table: Table, now: datetime | None = None, **extra_columns: DataType
) -> None:
    """Create the table with its declared schema, partitioned by date and device type, if it does not exist."""
    table.create(build_schema(TELEMETRY_TABLE, **extra_columns), TELEMETRY_LAYOUT, now)


def import_rows(
    table: Table,
    parquet_rows: DataFrame,
    now: datetime | None = None,
    target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES,
) -> TableState:
    """Append rows read from Parquet files to the telemetry table, in files of about the target size."""
    create_telemetry_table(table, now)
    return table.commit(
        with_origin(parquet_rows), now=now, target_file_bytes=target_file_bytes
    )


def upsert(table: Table, batch: DataFrame, now: datetime | None = None) -> TableState:
    """Delete the stored rows whose key is in ``batch``, and insert all batch rows, including duplicates.

    The table is created if needed, and new columns are added with their storage types.
    """
    return _upsert_ranked(
        table, _cast_to_table_schema(table, batch, now), lit(0), lit(None), now=now
    )


def write_batch_draft(
    table: Table,
    batches: DataFrame,
    mistimed_keys: DataFrame,
    config: DataFrame,
    now: datetime | None = None,
) -> AbstractContextManager[Draft]:
    """Write ``batches``, already grouped by day, to draft files that :func:`upsert_batches` can mostly just move.

    ``mistimed_keys`` must contain the key of every row whose event time is outside its ``batch_hour``. Only these keys
    can occur in multiple batches, so only their rows are left for conflict resolution. ``config`` lists the expected
    device types.
    """
    marked = mark_possible_matches(batches, mistimed_keys)
    return table.drafting(
        _cast_to_table_schema(table, marked, now), TELEMETRY_LAYOUT, MAY_MATCH, config
    )


def upsert_batches(
    table: Table,
    batches: DataFrame,
    now: datetime | None = None,
    *,
    store_hour: bool = False,
    keep_later_batches: bool = False,
    hours: Collection[int] | None = None,
    progress: Mapping[str, Any] | None = None,
    draft: Draft | None = None,
) -> TableState:
    """Upsert ``batches`` in one commit, equivalent to calling :func:`upsert` for each ``batch_hour`` in order.

    The ``batch_hour`` column is added to the table only with ``store_hour``. If the table has that column,
    ``keep_later_batches`` preserves keys stored by a later batch, making the result independent of file arrival order.
    Pass the batches' :func:`~dewline.sources.frames.event_hours` as ``hours`` to avoid an extra scan. Pass a ``draft``
    from :func:`write_batch_draft`, which always stores the hour, to avoid writing the batches again.
    """
    batches = _cast_to_table_schema(table, batches, now)
    batch_hour = col("batch_hour")
    has_batch_hour = "batch_hour" in table.state().schema.names
    stored_rank = batch_hour if keep_later_batches and has_batch_hour else lit(None)
    drop_columns = [] if store_hour or has_batch_hour or draft else ["batch_hour"]
    return _upsert_ranked(
        table,
        batches,
        batch_hour,
        stored_rank,
        hours,
        drop_columns,
        draft,
        now=now,
        progress=progress,
    )


def merge(
    table: Table, source: DataFrame, rejects_table: Table, now: datetime | None = None
) -> DataFrame:
    """Strictly merge ``source`` into the table's existing columns, and append rejected rows to ``rejects_table``.

    Returns the full table after the merge, with a ``merge_action`` for each row.
    """
    source = materialize(_cast_to_table_schema(table, source, now))
    matches = materialize_lookup(
        find_merge_matches(read_rows_in_hours(table, event_hours(source)), source)
    )
    updated_keys = matches.filter(col("_offers") == 1)
    matched_files = table.files_holding(
        updated_keys.select(explode("_files").alias("_file")), "_file"
    )
    save_rejected_rows(rejected_rows(source, matches), table, rejects_table, now)
    stored = table.read(matched_files, origin=True)
    state = table.commit(
        strict_merge(stored, conform_to_schema(source, stored.schema), matches),
        matched_files,
        now=now,
    )
    return with_merge_actions(
        table.read(origin=True), matches, col(f"{ORIGIN_COLUMN}.load") == state.version
    ).drop(ORIGIN_COLUMN)


def save_rejected_rows(
    rows: DataFrame, table: Table, rejects_table: Table, now: datetime | None = None
) -> None:
    """Write the rows excluded from the next commit of ``table`` to ``rejects_table``.

    If that commit never completed, this call is a retry and replaces the rows written by the failed attempt.
    """
    version = table.state().version
    rejects_state = rejects_table.state()
    is_retry = rejects_state.progress.get("source_version") == version
    stale_files = [
        name
        for name in rejects_table.files()
        if is_retry and int(parse_load_key(name)) == rejects_state.version
    ]
    rejects_table.commit(
        rows, stale_files, now=now, progress={"source_version": version}
    )


def read_rows_in_hours(table: Table, hours: Collection[int]) -> DataFrame:
    """Read the rows whose ``event_ts`` falls in the given epoch ``hours``, with their source file as ``_file``."""
    hour_starts = sorted(map(hour_start, hours))
    rows = table.read(
        table.files_with_times_on({start.date().isoformat() for start in hour_starts}),
        origin=True,
    )
    if hour_starts:
        # Unlike the IN filter on hours, a range predicate lets the scan skip row groups.
        max_ts = hour_starts[-1] + (timedelta(hours=1) - timedelta.resolution)
        in_range = col("event_ts").between(
            time_literal(hour_starts[0]), time_literal(max_ts)
        )
        rows = rows.withColumn("_hour", to_epoch_hour("event_ts")).filter(
            f"_hour IN ({', '.join(map(str, hours))})"
        )
        rows = rows.filter(in_range)
    return rows.withColumn("_file", col(f"{ORIGIN_COLUMN}.file")).drop(
        ORIGIN_COLUMN, "_hour"
    )


def _upsert_ranked(
    table: Table,
    incoming: DataFrame,
    incoming_rank: Column,
    stored_rank: Column,
    hours: Collection[int] | None = None,
    drop_columns: Collection[str] = (),
    draft: Draft | None = None,
    **options: Any,
) -> TableState:
    hours = event_hours(incoming) if hours is None else hours
    stored = read_rows_in_hours(table, hours)
    dates = {hour_start(hour).date().isoformat() for hour in hours}
    is_stored_large = not fits_broadcast_limit(
        sum(table.files({*dates, *table.state().misfiled}).values())
    )
    overlapping_files = _find_overlapping_files(table, draft) if draft else []
    if draft:
        candidates = draft.read(overlapping_files)
        if overlapping_files and is_stored_large:
            stored_files = table.files_with_times_on(
                {date_of(draft.ready[name]) for name in overlapping_files}
            )
            candidates = filter_possible_matches(candidates, table.read(stored_files))
        incoming = draft.read(draft.loose).unionByName(candidates)
    if is_stored_large:
        stored = filter_possible_matches(stored, incoming)
    # Materialize the key conflicts first so that full rows are shuffled only once, during the write.
    with small_tasks(table.spark):
        conflicts, can_broadcast = materialize_and_check_size(
            find_key_conflicts(incoming, incoming_rank, stored, stored_rank)
        )
    hinted_conflicts = conflicts.hint("broadcast" if can_broadcast else "merge")

    def resolve_conflicts(
        rows: DataFrame, filter_rows: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return (
            filter_rows(rows)
            if can_broadcast
            else transform_possible_matches(rows, conflicts, filter_rows)
        )

    matched_files = table.files_holding(conflicts.filter("_replaces_stored"), "_file")
    if draft:
        keeps_stored = col("_file").isNotNull() & ~col("_replaces_stored")
        if overlapping_files and not conflicts.filter(keeps_stored).isEmpty():
            superseded_keys = hinted_conflicts.filter(keeps_stored)
            draft = draft.loosen(
                join_summary(
                    draft.read(overlapping_files, origin=True),
                    superseded_keys,
                    KEY,
                    "left_semi",
                )
            )
        incoming = draft.read(draft.loose)
    rows = resolve_conflicts(
        incoming, lambda df: filter_incoming_rows(df, incoming_rank, hinted_conflicts)
    ).drop(*drop_columns)
    if matched_files:
        retained = resolve_conflicts(
            table.read(matched_files, origin=True),
            lambda df: filter_stored_rows(df, hinted_conflicts),
        )
        rows = insert_by_name(retained, rows)
    return table.commit(rows, matched_files, draft=draft, **options)


def _find_overlapping_files(table: Table, draft: Draft) -> list[str]:
    """Return the ready draft files whose event dates overlap the table's. No other ready file can have key conflicts."""
    dates = set(
        map(date_of, table.files(set(map(date_of, draft.ready.values())) - {None}))
    )
    if misfiled := table.misfiled_files():
        dates |= collect_distinct_dates(table.read(misfiled), col("event_ts"))
    return [name for name, target in draft.ready.items() if date_of(target) in dates]


def _cast_to_table_schema(
    table: Table, incoming: DataFrame, now: datetime | None
) -> DataFrame:
    """Cast ``incoming`` to the table schema, followed by any extra columns cast to their storage types."""
    create_telemetry_table(table, now)
    return conform_to_schema(
        incoming, merge_schemas(table.state().schema, to_storage_types(incoming).schema)
    )
