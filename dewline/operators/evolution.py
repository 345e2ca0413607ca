"""Additive schema evolution: columns can be added to a table, but never dropped, renamed or retyped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, to_json
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from dewline.functions.columns import column
from dewline.schemas import BIGINT, DOUBLE, TEXT


def storage_type(data_type: DataType) -> DataType:
    """Map an arbitrary source type to the primitive type used to store it."""
    if isinstance(data_type, IntegralType):
        return BIGINT
    if isinstance(data_type, FloatType | DoubleType):
        return DOUBLE
    if isinstance(data_type, BooleanType | TimestampNTZType | TimestampType):
        return data_type
    return TEXT


def to_storage_types(batch: DataFrame) -> DataFrame:
    """Cast every column to its :func:`storage_type`. Arrays, maps and structs are serialized as JSON."""
    return conform_to_schema(
        batch,
        StructType(
            [StructField(f.name, storage_type(f.dataType)) for f in batch.schema]
        ),
    )


def merge_schemas(target: StructType, source: StructType) -> StructType:
    """Return the ``target`` fields followed by those only in ``source``. As in Spark SQL, case is ignored."""
    existing_names = {name.lower() for name in target.names}
    return StructType(
        [
            *target,
            *[field for field in source if field.name.lower() not in existing_names],
        ]
    ).toNullable()


def conform_to_schema(batch: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast ``batch`` columns by name to match ``schema``, filling missing columns with null."""
    source_fields = {field.name.lower(): field for field in batch.schema}
    return batch.select(
        *[
            _cast_column(source_fields.get(f.name.lower()), f.dataType).alias(f.name)
            for f in schema
        ]
    )


def insert_by_name(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Union ``existing`` and ``batch`` by name, extending the existing schema with any new columns."""
    schema = merge_schemas(existing.schema, batch.schema)
    return conform_to_schema(existing, schema).unionByName(
        conform_to_schema(batch, schema)
    )


def union_of_feeds(one: DataFrame, other: DataFrame) -> DataFrame:
    """Union two feeds that use storage types. Conflicting types widen to double if both are numeric, else string."""
    other_types = {field.name.lower(): field.dataType for field in other.schema}

    def widen_field(field: StructField) -> StructField:
        types = {field.dataType, other_types.get(field.name.lower(), field.dataType)}
        return (
            field
            if len(types) == 1
            else StructField(field.name, DOUBLE if types == {BIGINT, DOUBLE} else TEXT)
        )

    return insert_by_name(
        conform_to_schema(
            one, StructType([widen_field(field) for field in one.schema])
        ),
        other,
    )


def _cast_column(source_field: StructField | None, target_type: DataType) -> Column:
    if source_field is None:
        return lit(None).cast(target_type)
    if source_field.dataType == target_type:
        return column(source_field.name)
    if target_type == TEXT and isinstance(
        source_field.dataType, ArrayType | MapType | StructType
    ):
        return to_json(column(source_field.name), {"ignoreNullFields": "false"})
    return column(source_field.name).cast(target_type)
