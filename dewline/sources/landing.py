"""Landing zone access for hourly readings files and weekly config snapshots."""

import re
from collections import defaultdict
from collections.abc import Collection, Iterable
from contextlib import suppress
from datetime import date, datetime, time
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, shiftleft, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from dewline.filesystem import Folder, escape_glob
from dewline.functions.numbers import as_number
from dewline.functions.paths import (
    COMPLETION_MARKER,
    CONFIG_FILE,
    CONFIG_FOLDER,
    READINGS_FILE,
    READINGS_FOLDER,
    hour_of_uri,
    hourly_file,
)
from dewline.operators.evolution import (
    conform_to_schema,
    to_storage_types,
    union_of_feeds,
    merge_schemas,
)
from dewline.schemas import (
    BIGINT,
    LISTING,
    MEASURES,
    RAW_READINGS,
    READING,
    ROW_IDS,
    TEXT,
    build_schema,
)
from dewline.sources.config_csv import read_config
from dewline.sources.frames import create_hours_df, create_local_df

_DATE_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
_READING_DATES_GLOB = f"{READINGS_FOLDER}/{_DATE_GLOB}"
_FILE_OR_MARKER_GLOB = f"{{{READINGS_FILE},{READINGS_FILE}{COMPLETION_MARKER}}}"


class LandingZone:
    """Reads ``raw/telemetry/<date>/<HH>/telemetry.parquet`` and ``raw/config/<date>/devices.csv`` under ``root``.

    Either name may also be a folder of parts, as a large hour has to be. The parts may land one by one: the upload
    counts only once a marker file stands beside the folder, with ``.complete`` added to its name. Readings get their
    ``batch_hour`` from the path.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def mark_complete(self, path: str) -> None:
        """Write the marker indicating that all parts of the hourly file or config snapshot at ``path`` have arrived."""
        self.folder.create_text(path + COMPLETION_MARKER, "")

    def landed_hours(
        self, start: datetime = datetime.min, end: datetime = datetime.max
    ) -> list[datetime]:
        """Return the complete hours from ``start`` to ``end`` inclusive, listing files only for dates in that range."""
        days = [
            day
            for day in _index_by_date(self.folder.glob(_READING_DATES_GLOB))
            if start.date() <= day <= end.date()
        ]
        return [hour for hour in self._arrivals(days) if start <= hour <= end]

    def read_hours(self, hours: Collection[datetime]) -> DataFrame:
        """Read ``hours``, normalizing readings from all devices to the declared schema. Raise if an hour is missing.

        Non-numeric measures become null, and extra columns are kept in their storage types.
        """
        feeds = [_normalize_readings(df, paths) for df, paths in self._feeds(hours)]
        return (
            reduce(union_of_feeds, feeds)
            if feeds
            else create_local_df(self.spark, [], RAW_READINGS)
        )

    def read_files(self, hours: Collection[datetime]) -> DataFrame:
        """Read the files for ``hours``, casting to storage types without conforming to the declared schema."""
        feeds = [to_storage_types(df) for df, _ in self._feeds(hours)]
        return (
            reduce(union_of_feeds, feeds) if feeds else create_hours_df(self.spark, [])
        )

    def stream_arrivals(self, max_hours: int | None = None) -> DataFrame:
        """Stream existing and new arrivals as one file per hour: the hourly file or its completion marker.

        Rate limits therefore never split an hour. Get a micro-batch's hours from :meth:`hours_announced_by` and read those.
        """
        reader = file_stream_reader(self.spark, READING, max_hours)
        reader = reader.options(
            recursiveFileLookup=True, pathGlobFilter=_FILE_OR_MARKER_GLOB
        )
        return reader.parquet(f"{escape_glob(self.folder.root)}/{_READING_DATES_GLOB}")

    def hours_announced_by(self, uris: Iterable[str]) -> list[datetime]:
        """Return the hours whose file or marker is in ``uris``, ignoring same-named files at unexpected paths."""
        paths = {
            f"{READINGS_FOLDER}/{uri.rpartition(f'/{READINGS_FOLDER}/')[2]}"
            for uri in uris
        }
        return [
            hour
            for hour, path in self._arrivals(_index_by_date(sorted(paths))).items()
            if path in paths
        ]

    def listing(self) -> DataFrame:
        """Return one row per complete hour, with the UTC modification time of its file or marker."""
        arrivals = self._arrivals(_index_by_date(self.folder.glob(_READING_DATES_GLOB)))
        entries = [
            (hourly_file(hour), True, self.folder.modified_at(path))
            for hour, path in arrivals.items()
        ]
        return create_local_df(self.spark, entries, LISTING)

    def latest_config_path(self) -> str:
        """Return the complete ``.csv`` upload that sorts last by path in the config directory. Raise if there is none."""
        paths, depth = [], 1
        while self.folder.glob(pattern := CONFIG_FOLDER + "/*" * depth):
            paths += [
                path.removesuffix(COMPLETION_MARKER)
                for path in self.folder.files(
                    f"{pattern}.{{csv,csv{COMPLETION_MARKER}}}"
                )
            ]
            depth += 1
        if uploads := [path for path in paths if ".csv/" not in path]:
            return max(uploads)
        raise FileNotFoundError(
            f"no complete config file under {self.folder.path(CONFIG_FOLDER)}"
        )

    def config_snapshots(self) -> dict[date, str]:
        """Return the path of each complete weekly snapshot, keyed by date."""
        paths = self.folder.files(
            f"{CONFIG_FOLDER}/{_DATE_GLOB}/{{{CONFIG_FILE},{CONFIG_FILE}{COMPLETION_MARKER}}}"
        )
        return _index_by_date([path.removesuffix(COMPLETION_MARKER) for path in paths])

    def read_config(self, path: str | None = None) -> DataFrame:
        """Read the config file at the relative ``path``, defaulting to the latest one."""
        path = path or self.latest_config_path()
        if not self.folder.exists(path):
            raise FileNotFoundError(f"no config file at {self.folder.path(path)}")
        return read_config(self.spark, self.folder.path(path))

    def _arrivals(self, days: Iterable[date]) -> dict[datetime, str]:
        """Map each complete hour in ``days`` to its single file or, for a multi-part upload, its completion marker."""
        arrivals = {}
        for day in days:
            files = self.folder.files(f"{READINGS_FOLDER}/{day}/*/{READINGS_FILE}*")
            for hour in (
                datetime.combine(day, time(hour_of_day)) for hour_of_day in range(24)
            ):
                if paths := files.keys() & {
                    hourly_file(hour),
                    hourly_file(hour) + COMPLETION_MARKER,
                }:
                    arrivals[hour] = min(paths)
        return arrivals

    def _feeds(self, hours: Collection[datetime]) -> list[tuple[DataFrame, list[str]]]:
        """Read the files for ``hours`` in as few scans as their schemas allow, returning each scan with its paths.

        Files are grouped by name prefix up to the first digit, since a shared prefix suggests the same make of device.
        """
        arrivals = self._arrivals(sorted({hour.date() for hour in hours}))
        paths_by_feed = defaultdict(list)
        for hour in sorted(set(hours)):
            if hour not in arrivals:
                raise FileNotFoundError(
                    f"no complete hourly file at {self.folder.path(hourly_file(hour))}"
                )
            paths = [arrivals[hour]]
            if arrivals[hour].endswith(COMPLETION_MARKER):
                paths = [
                    path
                    for path, size in self.folder.files(
                        f"{hourly_file(hour)}/[!_.]*"
                    ).items()
                    if size
                ]
            for path in paths:
                paths_by_feed[re.match(r"\D*", path.rpartition("/")[2])[0]].append(path)
        return [scan for paths in paths_by_feed.values() for scan in self._scans(paths)]

    def _scans(self, paths: list[str]) -> list[tuple[DataFrame, list[str]]]:
        """Read ``paths`` in one scan, recursively splitting the list in half if the schemas cannot be merged."""
        escaped_paths = [escape_glob(self.folder.path(path)) for path in paths]
        try:
            df = self.spark.read.option("mergeSchema", True).parquet(*escaped_paths)
        except Py4JJavaError as error:
            if len(paths) == 1 or "CANNOT_MERGE" not in str(error):
                raise
            return self._scans(paths[: len(paths) // 2]) + self._scans(
                paths[len(paths) // 2 :]
            )
        return [
            (
                df.withColumn("batch_hour", hour_of_uri(col("_metadata.file_path"))),
                paths,
            )
        ]


def file_stream_reader(
    spark: SparkSession, schema: StructType, max_files: int | None
) -> DataStreamReader:
    """Return a stream reader that accepts late files. By default Spark ignores files a week older than the newest."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def _index_by_date(paths: Iterable[str]) -> dict[date, str]:
    """Index paths starting with ``raw/<kind>/<date>`` by date, skipping those with an invalid date."""
    path_by_date = {}
    for path in paths:
        with suppress(ValueError):
            path_by_date[date.fromisoformat(path.split("/")[2])] = path
    return path_by_date


def _normalize_readings(df: DataFrame, paths: list[str]) -> DataFrame:
    """Conform to the raw schema. Rows without an ID get a ``reading_id`` from the part file name and row index."""
    position = col("_metadata.row_index")
    part_names = sorted({path.rpartition("/")[2] for path in paths})
    if len(part_names) > 1:
        ranks = create_local_df(
            df.sparkSession,
            enumerate(part_names),
            build_schema(_rank=BIGINT, _part=TEXT),
        )
        df = df.withColumns({"_part": col("_metadata.file_name"), "_row": position})
        # Broadcast to avoid skew: all hours may share a few file names, so a shuffle join would sort a feed in few tasks.
        df = df.join(broadcast(ranks), "_part", "left")
        position = shiftleft(coalesce("_rank", lit(0)), 40) + col("_row")
    source_row_id = coalesce(
        *(name for name in ROW_IDS if name in df.columns), lit(None)
    )
    reading_id = col("reading_id") if "reading_id" in df.columns else None
    measures = {
        name: as_number(df.schema[name]) for name in MEASURES if name in df.columns
    }
    df = df.withColumns(
        {
            "reading_id": when(source_row_id.isNull(), position).otherwise(reading_id),
            **measures,
        }
    )
    df = to_storage_types(df.drop("_part", "_row", "_rank"))
    return conform_to_schema(df, merge_schemas(RAW_READINGS, df.schema))
