"""Schemas and column names for files and tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
# Device timestamps have no time zone. Using NTZ keeps results independent of the session time zone.
TIME = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Natural key of a reading. Uniqueness is not enforced at ingestion.
KEY = ("device_id", "event_ts")

# Optional row ID columns in gateway and logger files.
ROW_IDS = ("reading_id", "row_id")

MEASURES = ("temperature", "humidity")
CALIBRATED = ("calibrated_temperature", "calibrated_humidity")
# Maps the suffix of a derived column, as in ``day_avg_temp``, to its calibrated measure.
MEASURE_BY_SUFFIX = {"temp": "calibrated_temperature", "humid": "calibrated_humidity"}

# Pipeline stage names in execution order, as recorded in the run history and stage times.
STAGES = (
    "ingest_raw_data",
    "transform_data",
    "validate_data",
    "load_to_iceberg",
    "generate_report",
)
INGEST, TRANSFORM, VALIDATE, LOAD, REPORT = STAGES

READING = build_schema(
    device_id=TEXT, event_ts=TEXT, temperature=DOUBLE, humidity=DOUBLE, sensor_type=TEXT
)
RAW_READINGS = build_schema(build_schema(reading_id=BIGINT, batch_hour=TIME), READING)

CALIBRATION = build_schema(
    device_type=TEXT, cal_scale=DOUBLE, cal_offset=DOUBLE, calibration_date=DATE
)
CONFIG_SNAPSHOTS = build_schema(
    build_schema(line_id=BIGINT, snapshot_date=DATE, device_id=TEXT), CALIBRATION
)

# Maps the standard config CSV header fields to their column names.
CONFIG_HEADER = {
    "device_id": "device_id",
    "device_type": "device_type",
    "scale": "cal_scale",
    "offset": "cal_offset",
    "calibration_date": "calibration_date",
}

# Initial schema of the telemetry table. Loads may add columns through schema evolution.
TELEMETRY_TABLE = build_schema(
    device_id=TEXT,
    event_ts=TIME,
    device_type=TEXT,
    calibrated_temperature=DOUBLE,
    calibrated_humidity=DOUBLE,
    anomaly_flag=BOOLEAN,
    ingestion_ts=TIME,
    event_date=DATE,
    event_hour=INT,
    day_avg_temp=DOUBLE,
    day_avg_humid=DOUBLE,
    hour_avg_temp=DOUBLE,
    hour_avg_humid=DOUBLE,
    rolling_7d_temp=DOUBLE,
    rolling_7d_humid=DOUBLE,
)

TRANSFORMED = build_schema(
    build_schema(
        device_id=TEXT,
        event_ts=TIME,
        temperature=DOUBLE,
        humidity=DOUBLE,
        sensor_type=TEXT,
    ),
    CALIBRATION,
    calibrated_temperature=DOUBLE,
    calibrated_humidity=DOUBLE,
    ingestion_ts=TIME,
    event_date=DATE,
    event_hour=INT,
    hour_avg_temp=DOUBLE,
    hour_avg_humid=DOUBLE,
    day_avg_temp=DOUBLE,
    day_avg_humid=DOUBLE,
    rolling_7d_temp=DOUBLE,
    rolling_7d_humid=DOUBLE,
    anomaly_flag=BOOLEAN,
)
STAGED_BATCHES = build_schema(build_schema(row_id=BIGINT, batch_hour=TIME), TRANSFORMED)

LOGGER_READINGS = build_schema(
    row_id=BIGINT,
    batch_hour=TIME,
    device_id=BIGINT,
    event_ts=TIME,
    temperature=TEXT,
    humidity=TEXT,
    sensor_type=TEXT,
    battery_pct=INT,
    signal_db=FloatType(),
    on_mains=BOOLEAN,
    booted_at=TIME,
    installed_on=DATE,
    supply_volts=DecimalType(5, 2),
    fault_codes=ArrayType(INT),
    firmware=build_schema(major=INT, channel=TEXT),
)

CONFIG_LINES = build_schema(file_path=TEXT, line_no=BIGINT, line_text=TEXT)
LISTING = build_schema(file_path=TEXT, is_file=BOOLEAN, modified_at=TIME)
LEDGER = build_schema(file_path=TEXT)
STAGE_TIMES = build_schema(
    batch_hour=TIME, stage=TEXT, attempt=INT, start_ts=TIME, end_ts=TIME
)
STAGE_ATTEMPTS = build_schema(STAGE_TIMES, succeeded=BOOLEAN)
LOAD_LOG = build_schema(load_id=TEXT, operation=TEXT, committed_at=TIME)
COMMIT_FOLDERS = build_schema(
    entry_id=BIGINT, load_id=TEXT, folder_path=TEXT, action=TEXT
)
TABLE_FILES = build_schema(file_path=TEXT, size_bytes=BIGINT, modified_at=TIME)

ISSUES = build_schema(
    issue_type=TEXT,
    column_name=TEXT,
    issue_count=BIGINT,
    description=TEXT,
    validation_ts=TIME,
)
# Header of the issues CSV file, in the same field order as ``ISSUES``.
ISSUE_HEADER = ("issue_type", "column", "count", "description", "validation_ts")

RUN_HISTORY = build_schema(
    batch_hour=TIME,
    run_ts=TIME,
    records_processed=BIGINT,
    anomalies_detected=BIGINT,
    validation_issues=BIGINT,
    **{f"{stage}_duration_sec": DOUBLE for stage in STAGES},
)
