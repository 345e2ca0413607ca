"""A table stored as plain partitioned Parquet, which any reader can open::

    event_date=<date>/device_type=<type>/<load number>-part-<id>.parquet
    _table.json

Overwriting partitions in place would lose rows if a job is interrupted, and would rewrite a whole date to correct one
row. Instead, a load stages its files and swaps them for exactly those it replaces; see :mod:`dewline.sources.swap`.
The metadata file ``_table.json``, which readers ignore, is part of the same swap. It holds the schema and the last
job's restart progress, but no file manifest or history.
"""

import json
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    octet_length,
    regexp_count,
    to_date,
    when,
)
from pyspark.sql.types import StructType

from dewline.filesystem import Folder, escape_glob
from dewline.functions.columns import column, is_true
from dewline.functions.times import as_utc, utc_now
from dewline.operators.evolution import conform_to_schema, insert_by_name, merge_schemas
from dewline.schemas import TEXT, build_schema
from dewline.sources.file_sizing import (
    PARQUET_WRITE_OPTIONS,
    ORIGIN_COLUMN,
    ORIGIN_TYPE,
    repartition_by_file_size,
    with_origin,
)
from dewline.sources.frames import create_local_df
from dewline.sources.swap import FileSwap
from dewline.task_sizes import small_tasks

# Change feed column: the net change in the number of rows with these values.
COPIES_COLUMN = "copies"

_STATE_FILE = "_table.json"
_CHANGES_FOLDER = "_changes"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Staged files have an extra outer partition, the lane. It separates rows by their original load and encodes two rare
# cases as bit flags: a timestamp outside the partition date (misfiled) and an invalid partition value (unnamed).
_LANE_PREFIX = "lane_"
_MISFILED, _UNNAMED, _LANES_PER_LOAD = 1, 2, 4


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout: partitioned by ``date_column``, then by the string column ``group_column``.

    Lookups use ``time_column``. Rows whose timestamp is not on their partition date go to files marked ``misfiled``.
    """

    date_column: str | None = None
    group_column: str | None = None
    time_column: str | None = None
    sort_by: Sequence[str] = ()

    @property
    def folders(self) -> list[str]:
        return [name for name in (self.date_column, self.group_column) if name]

    @property
    def unnamed_column(self) -> str:
        """The column preserving invalid partition values, such as empty strings. Their rows use the null partition."""
        return f"{self.group_column}_unnamed"


UNPARTITIONED = TableLayout()


@dataclass(frozen=True)
class TableState:
    """Table metadata as of the latest load, numbered ``version``. Timestamps and dates are ISO strings.

    ``changed`` maps each date to the version that last changed its rows, ``misfiled`` lists the dates with misfiled
    files, and ``followed`` lists the change feed columns. ``progress`` holds what writers need to resume on restart.
    """

    version: int = 0
    load_id: str = ""
    operation: str = ""
    committed_at: str = ""
    written_at: str = ""
    schema: StructType = field(default_factory=StructType)
    layout: TableLayout = UNPARTITIONED
    changed: Mapping[str, int] = field(default_factory=dict)
    misfiled: Sequence[str | None] = ()
    has_unnamed: bool = False
    followed: Sequence[str] = ()
    progress: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Draft:
    """Files staged for a table's next commit, with paths relative to ``folder``.

    ``ready`` maps files that can be committed as is to their target names. ``loose`` files must be rewritten first.
    """

    spark: SparkSession
    state: TableState
    folder: Folder
    ready: Mapping[str, str]
    loose: Sequence[str]

    def read(
        self, names: Iterable[str] | None = None, origin: bool = False
    ) -> DataFrame:
        """Read all rows, or only those in the given files."""
        rows = _read(self.spark, self.folder, self.state, names, origin)
        layout = self.state.layout
        return rows.withColumn(
            layout.date_column,
            coalesce(layout.date_column, to_date(layout.time_column)),
        )

    def loosen(self, rows: DataFrame) -> "Draft":
        """Return a copy with the source files of ``rows`` marked for rewrite. Requires the origin column."""
        source_files = set(
            _collect_file_paths(
                rows, f"{ORIGIN_COLUMN}.file", len(self.state.layout.folders) + 2
            )
        )
        ready_files = {
            name: target
            for name, target in self.ready.items()
            if name not in source_files
        }
        return replace(
            self, ready=ready_files, loose=sorted({*self.loose, *source_files})
        )


class Table:
    """The table at ``path``. Unless declared with :meth:`create`, it is created unpartitioned by its first commit.

    File and directory names are relative to ``path``. Dates are ISO strings or null.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._swap = FileSwap(spark, path)
        self._folder = self._swap.data
        self.path = self._folder.root
        self.changes_path = self._folder.path(_CHANGES_FOLDER)

    @property
    def layout(self) -> TableLayout:
        return self.state().layout

    def state(self) -> TableState:
        """Complete any interrupted commit and return the table state. The version is 0 if the table does not exist."""
        self._swap.complete()
        if not self._folder.exists(_STATE_FILE):
            return TableState()
        metadata = json.loads(self._folder.read_text(_STATE_FILE))
        return TableState(
            **metadata
            | {
                "schema": StructType.fromJson(metadata["schema"]),
                "layout": TableLayout(**metadata["layout"]),
            }
        )

    def exists(self) -> bool:
        return self.state().version > 0

    def create(
        self,
        schema: StructType,
        layout: TableLayout = UNPARTITIONED,
        now: datetime | None = None,
    ) -> None:
        """Create the table if it does not exist. Existing Parquet files in the given layout become its data."""
        if not self.exists():
            state = replace(
                _next_state(TableState(), "create", now),
                schema=schema.toNullable(),
                layout=layout,
            )
            with self._swap.staging() as staging_dir:
                self._publish(state, staging_dir)

    def read(
        self, names: Iterable[str] | None = None, origin: bool = False
    ) -> DataFrame:
        """Read all rows, or only those in the given files and directories. ``origin`` adds each row's lineage."""
        state = self.state()
        if not state.version:
            raise FileNotFoundError(f"no table at {self.path}")
        return _read(self.spark, self._folder, state, names, origin)

    def files(
        self, dates: Collection[str | None] | None = None, pattern: str = "[!_.]*"
    ) -> dict[str, int]:
        """Return the size in bytes of each data file. With ``dates``, only those partitions are listed."""
        layout = self.layout
        file_glob = "*/" * len(layout.folders[1:]) + pattern
        if not layout.date_column:
            return self._folder.files(file_glob)
        date_patterns = (
            ["*"]
            if dates is None
            else sorted({date or _NULL_PARTITION for date in dates})
        )
        listings = (
            self._folder.files(f"{layout.date_column}={date_pattern}/{file_glob}")
            for date_pattern in date_patterns
        )
        return {name: size for files in listings for name, size in files.items()}

    def partitions(self) -> list[list[str | None]]:
        """Return the date and group values of each partition, without listing its files."""
        pattern = "/".join(f"{name}=*" for name in self.layout.folders)
        return (
            [
                parse_partition_values(f"{folder}/")
                for folder in self._folder.glob(pattern)
            ]
            if pattern
            else []
        )

    def misfiled_files(self) -> list[str]:
        """List the files containing rows whose timestamp is not on their partition date."""
        return list(self.files(self.state().misfiled, "*-misfiled-*"))

    def files_with_times_on(self, dates: Collection[str]) -> list[str]:
        """List the files whose time column may contain a timestamp on one of ``dates``."""
        return sorted({*self.files(dates), *self.misfiled_files()})

    def files_holding(
        self, rows: DataFrame, uri_column: str = f"{ORIGIN_COLUMN}.file"
    ) -> list[str]:
        """List the source files of ``rows``, which must have been read with the origin column."""
        return _collect_file_paths(rows, uri_column, len(self.layout.folders) + 1)

    @contextmanager
    def drafting(
        self,
        rows: DataFrame,
        layout: TableLayout,
        rewrite_column: str,
        expected_groups: DataFrame,
    ) -> Iterator[Draft]:
        """Stage ``rows``, whose dates must match their timestamps, for a :meth:`commit` inside the ``with`` block.

        Rows are not shuffled, so each task should hold few dates. Rows where ``rewrite_column`` is true go to the
        draft's ``loose`` files, as do all rows if the table's partitioning differs from ``layout``. ``expected_groups``
        holds the expected group column values. An unexpected invalid partition value forces a second write of all rows.
        """
        previous_state = self.state()
        schema = merge_schemas(previous_state.schema, rows.drop(rewrite_column).schema)
        has_invalid_groups = (
            previous_state.has_unnamed
            or not expected_groups.filter(
                self._is_unnamed(col(layout.group_column))
            ).isEmpty()
        )
        state = replace(
            previous_state,
            version=previous_state.version + 1,
            schema=schema,
            layout=layout,
            has_unnamed=has_invalid_groups,
        )
        # A null date puts the rows to rewrite in their own lane, so they produce few files however many days they span.
        rows = rows.withColumn(
            layout.date_column, when(~col(rewrite_column), col(layout.date_column))
        )
        rows = conform_to_schema(rows, schema)
        with self._swap.staging() as staging_dir:
            draft_dir = f"{staging_dir}/draft"
            staged_files, flags = self._stage(rows, state, draft_dir, shuffle=False)
            if flags & _UNNAMED and not state.has_unnamed:
                state, draft_dir = (
                    replace(state, has_unnamed=True),
                    f"{draft_dir}-widened",
                )
                staged_files, _ = self._stage(rows, state, draft_dir, shuffle=False)
            files = {
                name.removeprefix(f"{draft_dir}/"): target
                for name, target in staged_files.items()
            }
            same_partitioning = layout.folders == previous_state.layout.folders
            ready_files = {
                name: target
                for name, target in files.items()
                if same_partitioning and "-misfiled-" not in target
            }
            draft_folder = Folder(self.spark, self._swap.work.path(draft_dir))
            yield Draft(
                self.spark,
                state,
                draft_folder,
                ready_files,
                sorted(files.keys() - ready_files.keys()),
            )

    def commit(
        self,
        rows: DataFrame,
        files_to_remove: Collection[str] = (),
        *,
        operation: str | None = None,
        now: datetime | None = None,
        progress: Mapping[str, Any] | None = None,
        target_file_bytes: int | None = None,
        draft: Draft | None = None,
    ) -> TableState:
        """Add ``rows`` and remove ``files_to_remove`` in a single all-or-nothing commit.

        Columns are matched by name and cast to the table's types; new columns extend the schema. Rows with the origin
        column are written to separate files per original load, so correcting an hourly load still rewrites only that
        hour rather than the whole day. With ``target_file_bytes``, which requires the origin column, they are compacted
        into files of that size instead. Passing ``operation="replace"`` declares that the table's data is unchanged.
        The ready files of ``draft`` are committed along with the rows.
        """
        previous_state = self.state()
        state = _next_state(
            previous_state,
            operation or ("overwrite" if files_to_remove else "append"),
            now,
        )
        schema = merge_schemas(previous_state.schema, rows.drop(ORIGIN_COLUMN).schema)
        state = replace(
            state,
            schema=schema,
            progress={**previous_state.progress, **(progress or {})},
        )
        rows = conform_to_schema(rows, merge_schemas(schema, rows.schema))
        if draft:
            has_invalid_groups = (
                draft.state.has_unnamed if draft.ready else state.has_unnamed
            )
            state = replace(
                state, version=draft.state.version, has_unnamed=has_invalid_groups
            )
        with self._swap.staging() as staging_dir:
            files_to_add, flags = self._stage(
                rows, state, f"{staging_dir}/rows", target_file_bytes
            )
            if flags & _UNNAMED and not state.has_unnamed:
                state = replace(state, has_unnamed=True)
                files_to_add, _ = self._stage(
                    rows, state, f"{staging_dir}/widened", target_file_bytes
                )
            if draft:
                draft_dir = draft.folder.root.removeprefix(f"{self._swap.work.root}/")
                files_to_add |= {
                    f"{draft_dir}/{name}": target
                    for name, target in draft.ready.items()
                }
            changed_dates = (
                set()
                if state.operation == "replace"
                else set(map(date_of, [*files_to_add.values(), *files_to_remove]))
            )
            misfiled_dates = {
                *state.misfiled,
                *(
                    date_of(name)
                    for name in files_to_add.values()
                    if "-misfiled-" in name
                ),
            }
            version_by_date = {
                **state.changed,
                **dict.fromkeys(changed_dates - {None}, state.version),
            }
            state = replace(
                state, changed=version_by_date, misfiled=sorted(misfiled_dates, key=str)
            )
            if state.followed and state.operation != "replace":
                added_rows = (
                    insert_by_name(rows, draft.read(draft.ready)) if draft else rows
                )
                files_to_add |= self._stage_changes(
                    added_rows, files_to_remove, state, staging_dir
                )
            return self._publish(state, staging_dir, files_to_remove, files_to_add)

    def overwrite(self, rows: DataFrame, **options: Any) -> TableState:
        """Replace all rows. Accepts the same options as :meth:`commit`."""
        return self.commit(rows, self.files(), **options)

    def publish_changes(self, columns: Sequence[str]) -> None:
        """Enable a change feed for streams: every later load appends its changes to ``columns`` under ``changes_path``.

        Each change is a row with a ``copies`` count, negative for deletions. The existing rows are published as the
        initial change, so the first call is a regular write to the table.
        """
        previous_state = self.state()
        if previous_state.followed and list(previous_state.followed) != list(columns):
            raise ValueError(
                f"{self.path} already publishes the changes of {previous_state.followed}"
            )
        if not previous_state.followed:
            state = replace(
                _next_state(previous_state, "replace", None), followed=list(columns)
            )
            with self._swap.staging() as staging_dir:
                self._publish(
                    state,
                    staging_dir,
                    (),
                    self._stage_changes(self.read(), (), state, staging_dir),
                )

    def _stage(
        self,
        rows: DataFrame,
        state: TableState,
        output_dir: str,
        target_file_bytes: int | None = None,
        shuffle: bool = True,
    ) -> tuple[dict[str, str], int]:
        """Write ``rows`` to staging. Return each staged file's target name and the combined flags of all lanes."""
        layout = state.layout
        # File sizes are estimated from the rows' current size on disk, which is only valid with the same compression.
        use_write_options = not target_file_bytes or any(
            name.endswith(".zstd.parquet") for name in rows.inputFiles()
        )
        split_by_load = ORIGIN_COLUMN in rows.columns and not target_file_bytes
        version = lit(state.version)
        rows = self._in_lanes(
            rows,
            coalesce(f"{ORIGIN_COLUMN}.load", version) if split_by_load else version,
            state,
        )
        if target_file_bytes:
            rows = repartition_by_file_size(
                rows, layout.folders, target_file_bytes, _LANE_PREFIX
            )
        elif layout.folders and shuffle:
            rows = rows.drop(ORIGIN_COLUMN).hint(
                "rebalance", _LANE_PREFIX, *layout.folders
            )
        path = self._swap.work.path(output_dir)
        partition_columns = [_LANE_PREFIX, *layout.folders]
        if not (split_by_load or layout.time_column or layout.group_column):
            # With a constant partition column, Spark would replace the sort below with one on partition columns only.
            rows, path, partition_columns = (
                rows.drop(_LANE_PREFIX),
                f"{path}/{_LANE_PREFIX}={state.version * _LANES_PER_LOAD}",
                layout.folders,
            )
        rows = rows.drop(ORIGIN_COLUMN)
        if sort_columns := [*partition_columns, *layout.sort_by]:
            rows = rows.sortWithinPartitions(*sort_columns)
        with small_tasks(rows.sparkSession):
            rows.write.options(
                **PARQUET_WRITE_OPTIONS if use_write_options else {}
            ).partitionBy(*partition_columns).parquet(path)

        target_names, all_flags = {}, 0
        for staged_file in self._swap.work.glob(
            f"{output_dir}/{_LANE_PREFIX}=*/{'*/' * len(layout.folders)}part-*"
        ):
            lane, *partition_dirs, file_name = staged_file.removeprefix(
                f"{output_dir}/{_LANE_PREFIX}="
            ).split("/")
            load_number, flags = divmod(int(lane), _LANES_PER_LOAD)
            tags = [
                tag
                for flag, tag in ((_MISFILED, "misfiled"), (_UNNAMED, "unnamed"))
                if flags & flag
            ]
            target_names[staged_file] = "/".join(
                [*partition_dirs, "-".join([f"{load_number:08d}", *tags, file_name])]
            )
            all_flags |= flags
        return target_names, all_flags

    def _in_lanes(
        self, rows: DataFrame, load_number: Column, state: TableState
    ) -> DataFrame:
        """Add the lane partition column to ``rows`` and null out group values that are invalid partition values."""
        layout = state.layout
        columns = {_LANE_PREFIX: load_number * _LANES_PER_LOAD}
        if layout.time_column:
            event_date = to_date(layout.time_column)
            columns[_LANE_PREFIX] += (
                event_date.isNotNull() & ~event_date.eqNullSafe(col(layout.date_column))
            ).cast("int") * _MISFILED
        if layout.group_column:
            group = col(layout.group_column)
            is_invalid_group = self._is_unnamed(group)
            columns[_LANE_PREFIX] += is_invalid_group.cast("int") * _UNNAMED
            columns[layout.group_column] = when(~is_invalid_group, group)
            if state.has_unnamed:
                columns[layout.unnamed_column] = when(is_invalid_group, group)
        return rows.withColumns(columns)

    def _is_unnamed(self, group: Column) -> Column:
        return is_true(
            ~_is_valid_partition_value(group, self._folder.takes_unicode_names())
        )

    def _stage_changes(
        self,
        rows: DataFrame,
        files_to_remove: Collection[str],
        state: TableState,
        staging_dir: str,
    ) -> dict[str, str]:
        changes = rows.select(*state.followed, lit(1).cast("long").alias(COPIES_COLUMN))
        if files_to_remove:
            deltas = changes.union(
                self.read(files_to_remove).select(*state.followed, lit(-1))
            )
            changes = (
                deltas.groupBy(*state.followed)
                .agg(F.sum(COPIES_COLUMN).alias(COPIES_COLUMN))
                .filter(col(COPIES_COLUMN) != 0)
            )
        changes.write.parquet(self._swap.work.path(f"{staging_dir}/changes"))
        # A different extension hides these files even from readers that recursively glob a table for *.parquet.
        part_files = self._swap.work.glob(f"{staging_dir}/changes/part-*")
        return {
            part: f"{_CHANGES_FOLDER}/{state.version:08d}-{i}.changes"
            for i, part in enumerate(part_files)
        }

    def _publish(
        self,
        state: TableState,
        staging_dir: str,
        files_to_remove: Collection[str] = (),
        files_to_add: Mapping[str, str] | None = None,
    ) -> TableState:
        if self.state().version != state.version - 1:
            raise RuntimeError(
                f"another job has written to {self.path} in the meantime"
            )
        state = replace(state, written_at=utc_now().isoformat())
        metadata = vars(state) | {
            "schema": state.schema.jsonValue(),
            "layout": asdict(state.layout),
        }
        self._swap.work.create_text(
            f"{staging_dir}/{_STATE_FILE}", json.dumps(metadata)
        )
        files_to_remove = (
            [*files_to_remove, _STATE_FILE] if state.version > 1 else files_to_remove
        )
        self._swap.exchange(
            staging_dir,
            files_to_remove,
            {**(files_to_add or {}), f"{staging_dir}/{_STATE_FILE}": _STATE_FILE},
        )
        return state


def parse_partition_values(name: str) -> list[str | None]:
    """Parse the date and group partition values, where present, from a relative file path."""
    values = [folder.partition("=")[2] for folder in name.split("/")[:-1]]
    return [None if value == _NULL_PARTITION else unquote(value) for value in values]


def date_of(name: str) -> str | None:
    return next(iter(parse_partition_values(name)), None)


def parse_load_key(name: str) -> str:
    """Return the file name prefix shared by all files whose rows came from the same load."""
    return name.rpartition("/")[2].partition("-")[0]


def _read(
    spark: SparkSession,
    folder: Folder,
    state: TableState,
    names: Iterable[str] | None,
    origin: bool,
) -> DataFrame:
    paths = [
        escape_glob(folder.path(name)) for name in ([""] if names is None else names)
    ]
    if not paths:
        return create_local_df(
            spark,
            [],
            build_schema(
                state.schema, **({ORIGIN_COLUMN: ORIGIN_TYPE} if origin else {})
            ),
        )
    group_column = state.layout.group_column
    fallback_column = state.layout.unnamed_column
    schema = build_schema(
        state.schema, **({fallback_column: TEXT} if state.has_unnamed else {})
    )
    rows = with_origin(
        spark.read.schema(schema).option("basePath", folder.root).parquet(*paths)
    )
    if state.has_unnamed:
        rows = rows.withColumn(group_column, coalesce(group_column, fallback_column))
    return rows.select(
        *map(column, state.schema.names), *([ORIGIN_COLUMN] if origin else [])
    )


def _collect_file_paths(rows: DataFrame, uri_column: str, depth: int) -> list[str]:
    return sorted(
        unquote("/".join(row[0].split("/")[-depth:]))
        for row in rows.select(uri_column).distinct().collect()
    )


def _next_state(state: TableState, operation: str, now: datetime | None) -> TableState:
    """Return the next version's state. Load IDs sort by version, breaking ties between commits with equal timestamps."""
    version = state.version + 1
    committed_at = as_utc(now or utc_now()).isoformat()
    load_id = f"{version:010d}-{uuid.uuid4().hex[:12]}"
    return replace(
        state,
        version=version,
        load_id=load_id,
        operation=operation,
        committed_at=committed_at,
    )


def _is_valid_partition_value(value: Column, allow_unicode: bool) -> Column:
    """Check that ``value`` round-trips as a partition directory name. Escaping triples a byte; the limit is 255 bytes."""
    escaped_bytes = octet_length(value) + 2 * regexp_count(
        value, lit(r"[\p{Punct}\p{Cntrl}]")
    )
    has_valid_length = (octet_length(value) <= 70) | (escaped_bytes <= 210)
    is_encodable = lit(allow_unicode) | (octet_length(value) == length(value))
    return (
        has_valid_length
        & is_encodable
        & ~value.isin("", _NULL_PARTITION)
        & ~value.contains("\0")
    )
