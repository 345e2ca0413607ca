"""Device config queries: file parsing, change history and impact on readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dewline.operators import calibration, config_history
from dewline.operators.config_text import parse_config_lines
from dewline.queries import workspace
from dewline.schemas import CONFIG_HEADER
from dewline.scratch import materialize
from dewline.sources.archive import read_table
from dewline.sources.config_csv import write_config


def read_config_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sites' config files into typed rows, also writing the well-formed rows to one CSV copy."""
    parsed_df = materialize(
        parse_config_lines(read_table(spark, data_dir, "config_csv_lines"))
    )
    well_formed_df = parsed_df.filter(~col("is_malformed")).select(
        *CONFIG_HEADER.values()
    )
    write_config(well_formed_df, workspace.output_path(spark, "config"))
    return parsed_df


def config_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 device table from the weekly config snapshots."""
    return workspace.write_and_read_back(
        config_history.config_versions(read_table(spark, data_dir, "device_config"))
    )


def config_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues and added and dropped devices for each snapshot."""
    return config_history.audit_snapshots(read_table(spark, data_dir, "device_config"))


def device_config_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each device has both readings and exactly one line in the latest config."""
    readings_df = read_table(spark, data_dir, "telemetry_raw")
    return config_history.config_coverage(
        readings_df, workspace.read_latest_config(spark, data_dir)
    )


def recalibration_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each recalibrated device's values and anomaly flags under the two latest snapshots."""
    readings_df = read_table(spark, data_dir, "telemetry_raw")
    return calibration.recalibration_impact(
        readings_df, read_table(spark, data_dir, "device_config")
    )
