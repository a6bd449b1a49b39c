"""Test helpers for comparing results and building input directories."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf

# Disable auto-broadcast and partition coalescing so small tables are joined like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame, expected, rel: float = 1e-9, tiny: float = 1e-11
) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual_rows = to_sorted_rows(actual)
    is_table = isinstance(expected, DataFrame | pa.Table)
    expected_rows = (
        to_sorted_rows(expected)
        if is_table
        else sorted(map(tuple, expected), key=_sort_key)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, rel, tiny
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match DuckDB's result for ``sql``."""
    expected = run_sql(sql, data_dir)
    assert _column_types(to_arrow_schema(actual.schema)) == _column_types(
        expected.schema
    )
    assert_rows_equal(actual, expected)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            if path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(sql))


def arrow_table(table_name: str, rows: list) -> pa.Table:
    """Build an Arrow input table from tuples or dicts. Missing keys become nulls."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def append_input_file(data_dir, table_name: str, rows: list | pa.Table) -> None:
    """Add a Parquet file to an input table atomically, since a stream may be reading it."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else arrow_table(table_name, rows)
    pq.write_table(table, table_dir / "_incoming")
    (table_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def load_arrow_table(data_dir, table_name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet"))


def copy_tables(data_dir, source_dir, *table_names: str) -> None:
    """Copy the named tables from ``source_dir`` into the input directory ``data_dir``."""
    for table_name in table_names:
        append_input_file(
            data_dir, table_name, load_arrow_table(source_dir, table_name)
        )


def _column_types(schema: pa.Schema) -> list[tuple[str, str]]:
    def format_type(datatype: pa.DataType) -> str:
        if pa.types.is_list(datatype):
            return f"list of {format_type(datatype.value_type)}"
        return "timestamp" if pa.types.is_timestamp(datatype) else str(datatype)

    return [(field.name, format_type(field.type)) for field in schema]


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first, so float differences within tolerance do not reorder rows."""
    exact_values = [
        str(value) for value in row if not isinstance(value, float | list | None)
    ]
    return exact_values, [
        INF if math.isnan(value) else value for value in row if isinstance(value, float)
    ]


def _is_close(left, right, rel: float, tiny: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(*pair, rel, tiny) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=rel, abs_tol=tiny)
    return left == right
