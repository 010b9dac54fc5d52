"""Explicit input schemas. Schema inference is never used, and every field is nullable."""

from pyspark.sql.types import (
    DataType,
    DateType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Device measures: CO2 in ppm, relative humidity in percent, temperature in degrees Celsius.
MEASURES = ("CO2_level", "humidity", "temperature")
MEASURE_SCHEMA = build_schema(**dict.fromkeys(MEASURES, FloatType()))

# The columns of the catalog's CSV file, in file order.
DEVICE_SCHEMA = build_schema(
    code=StringType(), type=StringType(), area=StringType(), customer=StringType()
)
EXPORT_SCHEMA = build_schema(DEVICE_SCHEMA, exported=DateType())

# The fields of one JSON line. Rows that match on all five fields are duplicates.
READING_SCHEMA = build_schema(
    build_schema(device=StringType(), timestamp=TimestampType()), MEASURE_SCHEMA
)
READING_FIELDS = tuple(READING_SCHEMA.names)

# A reading plus the date of its landing partition.
DELIVERY_SCHEMA = build_schema(READING_SCHEMA, received=DateType())

LINE_SCHEMA = build_schema(path=StringType(), line_no=LongType(), line=StringType())
