"""Small operational outputs of pipeline runs: issue reports, run history, stage timings and the ledger."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, struct, to_csv
from pyspark.sql.types import StructType

from dewline.filesystem import Folder, escape_glob
from dewline.functions.times import parse_hour_key, hour_key
from dewline.operators.quality import ISSUE_TYPES
from dewline.schemas import ISSUE_HEADER, ISSUES, TEXT, TIME, build_schema
from dewline.sources.frames import create_hours_df, create_local_df
from dewline.sources.swap import FileSwap

_CSV_OPTIONS = {"escape": '"', "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class AppendOnlyLog:
    """An append-only dataset that grows by a few rows per processed hour. Each CSV file has a header."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._swap = FileSwap(spark, path)
        self._folder = self._swap.data
        self._schema = schema
        self._format = file_format
        self._options = (
            {**_CSV_OPTIONS, "header": "true"} if file_format == "csv" else {}
        )

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if nothing has been appended yet."""
        self._swap.complete()
        if not self._folder.exists():
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.load(
            escape_glob(self._folder.root), self._format, self._schema, **self._options
        )

    def append(self, df: DataFrame, dedup_keys: Sequence[str] = ()) -> None:
        """Append ``df``, skipping rows that match an existing row on the ``dedup_keys`` columns."""
        if dedup_keys:
            df = df.join(self.read(), list(dedup_keys), "left_anti")
        # Stage and then move the files, because Spark's append mode would also commit leftovers from a killed append.
        with self._folder.temporary("_append") as staging_dir:
            for staged_file, target_name in self._stage(
                df, self._folder, staging_dir
            ).items():
                self._folder.move(staged_file, target_name)

    def compact(self) -> None:
        """Compact the appended files into a single file."""
        df = self.read()
        files = self._folder.files("part-*")
        if len(files) > 1:
            with self._swap.staging() as staging_dir:
                self._swap.exchange(
                    staging_dir, files, self._stage(df, self._swap.work, staging_dir)
                )

    def _stage(self, df: DataFrame, folder: Folder, staging_dir: str) -> dict[str, str]:
        sorted_df = (
            df.select(*self._schema.names)
            .coalesce(1)
            .sortWithinPartitions(self._schema.names[0])
        )
        sorted_df.write.save(
            folder.path(f"{staging_dir}/rows"), self._format, **self._options
        )
        return {
            part: part.rpartition("/")[2]
            for part in folder.glob(f"{staging_dir}/rows/part-*")
        }


class IssueReports:
    """One CSV report per batch, stored in the partition ``batch=<date>T<HH>``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def write(self, issues: DataFrame, hours: Collection[datetime]) -> None:
        """Overwrite the reports for ``hours``. A batch without issues gets a header-only report."""
        # Spark writes no file for an empty partition, so render the CSV lines here and emit the header as a row.
        headers = create_hours_df(self._spark, hours).select(
            "batch_hour",
            lit(0).alias("rank"),
            lit(",".join(ISSUE_HEADER)).alias("line"),
        )
        lines = issues.select(
            "batch_hour",
            array_position(lit(list(ISSUE_TYPES)), col("issue_type")).alias("rank"),
            to_csv(struct(*ISSUES.names), _CSV_OPTIONS).alias("line"),
        )
        num_partitions = max(
            1, min(len(hours), self._spark.sparkContext.defaultParallelism)
        )
        (
            lines.unionByName(headers)
            .withColumn("batch", hour_key("batch_hour", "T"))
            .repartition(num_partitions, "batch")
            .sortWithinPartitions("batch", "rank", "line")
            .select("batch", "line")
            .write.partitionBy("batch")
            .option("partitionOverwriteMode", "dynamic")
            .csv(self._folder.root, mode="overwrite", sep="\x01", quote="")
        )

    def read(self, hours: Collection[datetime] | None = None) -> DataFrame:
        """Read the issues for ``hours``, or for all batches. Hours without a report yield no rows."""
        report_dirs = self._folder.glob("batch=*")
        if hours is not None:
            report_dirs = sorted(
                {
                    f"batch={hour.isoformat(timespec='hours')}" for hour in hours
                }.intersection(report_dirs)
            )
        if not report_dirs:
            return create_local_df(
                self._spark, [], build_schema(build_schema(batch_hour=TIME), ISSUES)
            )
        paths = [escape_glob(self._folder.path(name)) for name in report_dirs]
        csv_schema = build_schema(
            **{header: field.dataType for header, field in zip(ISSUE_HEADER, ISSUES)},
            batch=TEXT,
        )
        reader = self._spark.read.schema(csv_schema).options(
            **_CSV_OPTIONS, header=True, basePath=self._folder.root
        )
        issues = reader.csv(paths).toDF(*ISSUES.names, "batch")
        return issues.select(parse_hour_key("batch").alias("batch_hour"), *ISSUES.names)
