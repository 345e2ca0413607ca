"""Data quality checks. They report issues but never reject a batch."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count_if,
    inline,
    isnan,
    lit,
    printf,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from dewline.concurrency import run_concurrently
from dewline.functions.columns import column
from dewline.functions.numbers import as_number, is_floating, nan_to_null
from dewline.functions.readings import has_key, is_cold, is_dry, is_hot
from dewline.functions.times import to_epoch_hour
from dewline.operators.groups import join_summary
from dewline.rules import DEFAULT_RULES, Rules
from dewline.schemas import CALIBRATED, KEY, MEASURES, ROW_IDS

BATCH_SCOPE = ("batch_hour",)

# Issue types, in report order.
ISSUE_TYPES = (
    "null_check",
    "duplicate_check",
    "calibration_check",
    "outlier_check",
    "type_mismatch",
)

_DUPLICATES = ("duplicate_check", " + ".join(KEY))
_DUPLICATES_FOUND = "%d duplicate records found"


@dataclass(frozen=True)
class Check:
    """The definition of a data quality check.

    ``count`` is an aggregate over a batch that is null when the check passes. ``description`` is a ``printf``
    format string that may include the count.
    """

    issue_type: str
    column_name: str
    count: Column
    description: str


@dataclass(frozen=True)
class ValidationResult:
    """Validation results for a set of batches. Their size is bounded by the number of hours, not rows.

    Each issue is a tuple of ``batch_hour``, type, column, count and description. ``tallies`` maps each non-empty
    batch to its row and anomaly counts, and ``event_hours`` holds the epoch hours of the event timestamps.
    """

    issues: list[tuple[datetime, str, str, int, str]]
    tallies: dict[datetime, tuple[int, int]]
    event_hours: set[int]


def null_checks(schema: StructType) -> list[Check]:
    """Build one check per column that counts null or NaN values."""
    return [
        Check(
            "null_check",
            field.name,
            _positive_or_null(count_if(_is_missing(field))),
            f"Column '{field.name.replace('%', '%%')}' has %d nulls",
        )
        for field in schema
    ]


def calibration_checks(schema: StructType) -> list[Check]:
    """Build a check that fails with a count of 0 if a calibrated column is missing."""
    count = lit(None if set(CALIBRATED) <= set(schema.names) else 0)
    return [
        Check(
            "calibration_check",
            "calibrated_temperature/humidity",
            count,
            "Missing calibrated columns",
        )
    ]


def outlier_checks(schema: StructType, rules: Rules = DEFAULT_RULES) -> list[Check]:
    """Build one check per calibrated column in ``schema`` that counts values outside its thresholds."""
    temperature_col, humidity_col = CALIBRATED
    checks = []
    if temperature_col in schema.names:
        value = _as_number(schema[temperature_col])
        count = count_if(is_hot(rules, value) | is_cold(rules, value))
        checks.append(
            Check(
                "outlier_check",
                temperature_col,
                _positive_or_null(count),
                "%d temperature outliers",
            )
        )
    if humidity_col in schema.names:
        count = count_if(is_dry(rules, _as_number(schema[humidity_col])))
        checks.append(
            Check(
                "outlier_check",
                humidity_col,
                _positive_or_null(count),
                "%d humidity outliers",
            )
        )
    return checks


def type_checks(schema: StructType) -> list[Check]:
    """Build one check per measure that fails on any null or non-numeric value and reports the batch's row count."""
    return [
        Check(
            "type_mismatch",
            name,
            when(bool_or(_as_number(schema[name]).isNull()), F.count("*")),
            f"Non-numeric values found in '{name}'",
        )
        for name in (*MEASURES, *CALIBRATED)
        if name in schema.names
    ]


def run_checks(
    batches: DataFrame, checks: Sequence[Check], scope: Sequence[str] = BATCH_SCOPE
) -> DataFrame:
    """Run all checks in a single pass and return one row per failed check and ``scope`` group."""
    issues = [
        struct(
            lit(check.issue_type).alias("issue_type"),
            lit(check.column_name).alias("column_name"),
            col(f"_count_{index}").cast("long").alias("issue_count"),
            lit(check.description).alias("description"),
        )
        for index, check in enumerate(checks)
    ]
    return (
        batches.groupBy(*scope)
        .agg(
            *[
                check.count.alias(f"_count_{index}")
                for index, check in enumerate(checks)
            ]
        )
        .select(*scope, inline(array(*issues)))
        .filter(col("issue_count").isNotNull())
        .withColumn("description", printf("description", "issue_count"))
    )


def duplicate_issues(
    batches: DataFrame, scope: Sequence[str] = BATCH_SCOPE
) -> DataFrame:
    """Report duplicate rows by key. Three rows with the same key count as two duplicates, and nulls compare equal."""
    key_counts = batches.groupBy(*scope, *KEY).agg(F.count("*").alias("copies"))
    duplicate_count = _positive_or_null(F.sum(col("copies") - 1))
    return run_checks(
        key_counts, [Check(*_DUPLICATES, duplicate_count, _DUPLICATES_FOUND)], scope
    )


def find_issues(
    batches: DataFrame, rules: Rules = DEFAULT_RULES, scope: Sequence[str] = BATCH_SCOPE
) -> DataFrame:
    """Run every check that applies to the schema of ``batches``. An empty ``scope`` treats all rows as one batch.

    Duplicates are counted in a separate pass to avoid shuffling every check's counter along with the key.
    """
    return run_checks(batches, _build_row_checks(batches, rules), scope).unionByName(
        duplicate_issues(batches, scope)
    )


def profile_batches(
    batches: DataFrame, rules: Rules = DEFAULT_RULES
) -> ValidationResult:
    """Collect the same issues as :func:`find_issues`, reusing the key aggregation for load and report statistics."""
    issues, totals = run_concurrently(
        batches.sparkSession,
        lambda: [
            tuple(row)
            for row in run_checks(batches, _build_row_checks(batches, rules)).collect()
        ],
        lambda: _aggregate_key_counts(batches).collect(),
    )
    batch_counts = {
        batch_hour: (row_count, anomaly_count)
        for batch_hour, _, row_count, anomaly_count, _ in totals
        if batch_hour
    }
    duplicate_counts = [
        (batch_hour, count) for batch_hour, *_, count in totals if batch_hour and count
    ]
    issues += [
        (batch_hour, *_DUPLICATES, count, _DUPLICATES_FOUND % count)
        for batch_hour, count in duplicate_counts
    ]
    return ValidationResult(issues, batch_counts, {row.hour for row in totals} - {None})


def temperature_outliers(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the hot and cold readings, with their ``direction`` and their ``excess`` beyond the threshold."""
    temperature = col("calibrated_temperature")
    is_too_hot = is_hot(rules)
    return readings.filter(is_too_hot | is_cold(rules)).withColumns(
        {
            "direction": when(is_too_hot, "hot").otherwise("cold"),
            "excess": when(is_too_hot, temperature - rules.hot).otherwise(
                rules.cold - temperature
            ),
        }
    )


def humidity_outliers(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the low-humidity readings, with their ``shortfall`` below the threshold."""
    return readings.filter(is_dry(rules)).withColumn(
        "shortfall", rules.dry - col("calibrated_humidity")
    )


def coerce_measures(readings: DataFrame) -> DataFrame:
    """Cast measures to numbers, and add a ``<measure>_rejected`` flag for values that are non-null but not numeric."""
    numeric_cols = {name: _as_number(readings.schema[name]) for name in MEASURES}
    rejected_flags = {
        f"{name}_rejected": value.isNull() & col(name).isNotNull()
        for name, value in numeric_cols.items()
    }
    return readings.withColumns(numeric_cols | rejected_flags)


def validate_rows(
    batches: DataFrame, order_col: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply row-level checks, adding the comma-separated failure ``reasons`` and a ``destination``.

    When rows share a key within a batch, all but the first by ``order_col`` are flagged as duplicates.
    """
    dedup_keys = [*BATCH_SCOPE, *KEY]
    duplicate_groups = (
        batches.groupBy(*dedup_keys)
        .agg(F.min(order_col).alias("_original"), F.count("*").alias("_copies"))
        .filter(col("_copies") > 1)
    )
    failure_conditions = {
        "null_key": ~has_key(),
        "missing_measure": nan_to_null("temperature").isNull()
        | nan_to_null("humidity").isNull(),
        "unconfigured": nan_to_null("cal_scale").isNull()
        | nan_to_null("cal_offset").isNull(),
        "duplicate": col(order_col) > col("_original"),
        "temperature_outlier": is_hot(rules) | is_cold(rules),
        "humidity_outlier": is_dry(rules),
    }
    return (
        join_summary(batches, duplicate_groups, dedup_keys)
        .withColumn(
            "reasons",
            concat_ws(
                ",",
                *[
                    when(condition, reason)
                    for reason, condition in failure_conditions.items()
                ],
            ),
        )
        .withColumn(
            "destination", when(col("reasons") == "", "clean").otherwise("quarantine")
        )
        .drop("_original", "_copies")
    )


def _build_row_checks(batches: DataFrame, rules: Rules) -> list[Check]:
    # Skip id columns: a null id is either already reported via the null config columns or due to another device make.
    schema = batches.drop("line_id", *ROW_IDS).schema
    return (
        null_checks(schema)
        + calibration_checks(schema)
        + outlier_checks(schema, rules)
        + type_checks(schema)
    )


def _aggregate_key_counts(batches: DataFrame) -> DataFrame:
    """Count rows, anomalies and duplicates by key, grouped separately by batch and by event-time epoch ``hour``."""
    anomaly_count = count_if(
        "anomaly_flag" if "anomaly_flag" in batches.columns else lit(False)
    ).alias("flagged")
    return (
        batches.groupBy("batch_hour", *KEY)
        .agg(F.count("*").alias("copies"), anomaly_count)
        .withColumn("hour", to_epoch_hour(col("event_ts").try_cast("timestamp_ntz")))
        .groupingSets([["batch_hour"], ["hour"]], "batch_hour", "hour")
        .agg(F.sum("copies"), F.sum("flagged"), F.sum(col("copies") - 1))
    )


def _positive_or_null(count: Column) -> Column:
    return when(count > 0, count)


def _is_missing(field: StructField) -> Column:
    value = column(field.name)
    return (
        value.isNull() | isnan(value) if is_floating(field.dataType) else value.isNull()
    )


def _as_number(field: StructField) -> Column:
    return nan_to_null(as_number(field))
