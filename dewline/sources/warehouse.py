"""All pipeline outputs, stored under one root directory."""

from pyspark.sql import DataFrame, SparkSession

from dewline.filesystem import Folder, escape_glob
from dewline.schemas import LEDGER, RUN_HISTORY, STAGE_ATTEMPTS
from dewline.sources.config_csv import read_config, write_config
from dewline.sources.reports import IssueReports, AppendOnlyLog
from dewline.sources.table import Table

INTERIM_READINGS = "interim/telemetry"
INTERIM_CONFIG = "interim/config"
TRANSFORMED = "processed/transformed"


class Warehouse:
    """The tables, reports and intermediate datasets under ``root``, which may be any Hadoop URI."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        path = self.folder.path

        self.telemetry = self.table("telemetry")
        self.quarantine = self.table("invalid_times")
        self.load_log = self.table("load_log")

        self.issues = IssueReports(spark, path("quality"))
        self.run_history = AppendOnlyLog(
            spark, path("reports/run_history"), RUN_HISTORY, "csv"
        )
        self.stage_times = AppendOnlyLog(
            spark, path("reports/stage_times"), STAGE_ATTEMPTS
        )
        self.ledger = AppendOnlyLog(spark, path("ledger"), LEDGER)

    def table(self, name: str) -> Table:
        return Table(self.spark, self.folder.path(f"tables/{name}"))

    def write_interim(self, readings: DataFrame, config: DataFrame) -> None:
        """Overwrite the interim copies of the input that the ingest stage passes to the transform stage."""
        readings.write.mode("overwrite").parquet(self.folder.path(INTERIM_READINGS))
        write_config(config, self.folder.path(INTERIM_CONFIG))

    def read_interim_readings(self) -> DataFrame:
        return self.spark.read.parquet(escape_glob(self.folder.path(INTERIM_READINGS)))

    def read_interim_config(self) -> DataFrame:
        return read_config(self.spark, self.folder.path(INTERIM_CONFIG))

    def write_transformed(self, batches: DataFrame) -> DataFrame:
        """Overwrite the transform stage's output, which feeds the three downstream stages, and read it back."""
        batches.write.mode("overwrite").parquet(self.folder.path(TRANSFORMED))
        return self.spark.read.schema(batches.schema).parquet(
            escape_glob(self.folder.path(TRANSFORMED))
        )

    def has_transformed(self) -> bool:
        return bool(self.folder.glob(f"{TRANSFORMED}/part-*"))

    def read_transformed(self) -> DataFrame:
        return self.spark.read.parquet(escape_glob(self.folder.path(TRANSFORMED)))
