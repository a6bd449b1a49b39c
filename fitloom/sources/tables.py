"""Schemas and batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SALE = (
    "town_id bigint, sold_at timestamp, income double, house_age double, rooms double, "
    "bedrooms double, population double, price double, address string"
)

SCHEMAS = {
    "species": "target bigint, name string",
    "flowers": (
        "flower_id bigint, site_id bigint, measured_at timestamp, sepal_length double, "
        "sepal_width double, petal_length double, petal_width double, target bigint"
    ),
    "flower_feed": (
        "reading_id bigint, site_id bigint, measured_at timestamp, received_at timestamp, "
        "measurements array<double>, target bigint"
    ),
    "flower_guesses": (
        "guess_id bigint, flower_id bigint, model_name string, side string, guessed bigint, "
        "probabilities array<float>, guessed_at timestamp"
    ),
    "houses": f"house_id bigint, {_SALE}",
    "house_records": "record_id bigint, file_name string, csv_text string",
    "house_changes": (
        "change_id bigint, house_id bigint, changed_at timestamp, received_at timestamp, "
        f"withdrawn boolean, {_SALE}"
    ),
    "price_estimates": (
        "estimate_id bigint, house_id bigint, model_name string, estimate double, "
        "estimated_at timestamp"
    ),
    "saved_scalers": "feature string, shift double, spread double",
    "saved_units": (
        "unit_id bigint, model_name string, layer int, unit int, bias double, "
        "weights array<double>"
    ),
    "saved_trees": (
        "node_id bigint, model_name string, tree int, node int, feature string, "
        "threshold double, left_node int, right_node int, leaf_value double"
    ),
    "embeddings": "vec_id bigint, embedding array<float>",
}


class SchemaError(ValueError):
    """Raised when an expected column is missing or has the wrong type."""


def validate_schema(df: DataFrame, schema: str, source_name: str) -> DataFrame:
    """Select the columns in ``schema``, or raise ``SchemaError`` listing every mismatch."""
    expected_schema = StructType.fromDDL(schema)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'absent')}, not {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{source_name}: {'; '.join(mismatches)}")
    return df.select(*expected_schema.names)


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate its schema."""
    path = table_path(data_dir, name)
    return validate_schema(spark.read.parquet(path), SCHEMAS[name], path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int
) -> DataFrame:
    """Stream an input table's files as they arrive, about ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source treats a plain path as a directory; a glob also matches a single file.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
