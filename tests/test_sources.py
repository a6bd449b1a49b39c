"""Test input validation, CSV I/O and output folders. Addresses and malformed records are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from fitloom.operators.csv_records import parse_records
from fitloom.sources.csv_files import read_csv, read_written_csv, write_csv
from fitloom.sources.folders import OutputFolder
from fitloom.sources.shared import checkpointed, get_shared_root
from fitloom.sources.small import collect_at_most, create_local_df
from fitloom.sources.tables import SchemaError, read_table
from tests.support import assert_rows_equal, append_input_file

EDGE_CASE_TEXT = st.text(alphabet='ab ,"\\\r\n\t#\x00é🏠﻿ ', min_size=1, max_size=12)
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def test_schema_error_reports_mistyped_and_missing_columns(spark, tmp_path):
    append_input_file(
        tmp_path, "saved_scalers", pa.table({"feature": ["x"], "shift": ["1"]})
    )
    with pytest.raises(
        SchemaError, match="shift is string, not double; spread is absent"
    ):
        read_table(spark, tmp_path, "saved_scalers")


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")


def test_csv_schema_inference_handles_multiline_fields(spark, tmp_path):
    lines = [
        b"Avg. Income,Rooms,Address",
        b'1.5,2,"1 Main St\nTown"',
        b",3,x",
        b"N/A,4,null",
    ]
    (tmp_path / "a.csv").write_bytes(b"\r\n".join(lines))
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [
        ("Avg. Income", "double"),
        ("Rooms", "bigint"),
        ("Address", "string"),
    ]
    assert_rows_equal(
        df, [(1.5, 2, "1 Main St\nTown"), (None, 3, "x"), (None, 4, None)]
    )


@pytest.mark.parametrize("second_file", ["b,a\n1,2\n", "a,b\n1,two\n"])
def test_mismatched_header_or_malformed_record_fails_the_scan(
    spark, tmp_path, second_file
):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text(second_file)
    with pytest.raises(Exception, match="2.csv"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


@few_examples
@given(
    st.lists(
        st.tuples(st.floats(allow_nan=False), EDGE_CASE_TEXT),
        min_size=100,
        max_size=200,
    )
)
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, rows):
    df = create_local_df(spark, rows, "x double, text string")
    path = str(tmp_path_factory.mktemp("csv") / "files")
    write_csv(df, path, rows_per_file=10)
    for reader in (read_csv, read_written_csv):
        assert_rows_equal(reader(spark, path, df.schema), rows, rel=0, tiny=0)


@few_examples
@given(st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=100, max_size=200))
def test_quoted_fields_round_trip_exactly(spark, pairs):
    records = [
        ",".join('"' + text.replace('"', '""') + '"' for text in pair) for pair in pairs
    ]
    df = create_local_df(spark, zip(records), "text string")
    parsed_rows = parse_records(
        df, "text", StructType.fromDDL("a string, b string")
    ).collect()
    expected = [
        tuple(text if text.strip(" ") else None for text in pair) for pair in pairs
    ]
    assert [(row.a, row.b) for row in parsed_rows] == expected


def test_parse_records_reports_first_applicable_error(spark):
    expected = {
        ' 1e3 ,"-7"," a, ""b""\\"': ("ok", 1000.0, -7, ' a, "b"\\'),
        "N/A,, null ": ("ok", None, None, None),
        "1,2.0,a": ("bad_number", None, None, None),
        "inf,2,a": ("bad_number", None, None, None),
        "1e999,2,a": ("bad_number", None, None, None),
        'one,2,"a': ("bad_shape", None, None, None),
        '1,2,"a"b': ("bad_shape", None, None, None),
        "1,2": ("bad_shape", None, None, None),
        "1,2,a,": ("bad_shape", None, None, None),
    }
    df = create_local_df(spark, zip(expected), "text string")
    parsed_df = parse_records(
        df, "text", StructType.fromDDL("`x.1` double, n bigint, s string")
    )
    assert {text: tuple(values) for text, *values in parsed_df.collect()} == expected


def test_existing_entry_is_not_overwritten(spark, output_dir):
    folder = OutputFolder(spark, output_dir)
    folder.write("rows", spark.range(2))
    assert folder.write("rows", spark.range(9)).count() == 2
    assert folder.table("rows", pytest.fail).count() == 2


def test_failed_write_leaves_no_partial_output(spark, output_dir):
    folder = OutputFolder(spark, output_dir)
    with pytest.raises(Exception, match="stopped"):
        folder.write(
            "rows", spark.range(9).filter("assert_true(id < 8, 'stopped') IS NULL")
        )
    assert list(Path(output_dir).iterdir()) == []
    assert folder.write("rows", spark.range(9)).count() == 9


def test_concurrent_publish_fails_and_preserves_first_commit(spark, output_dir):
    folder = OutputFolder(spark, output_dir)

    def write_with_concurrent_commit(path):
        spark.range(9).write.parquet(path)
        folder.write("rows", spark.range(2))

    with pytest.raises(OSError, match="another run"):
        folder.publish("rows", write_with_concurrent_commit)
    assert folder.read("rows").count() == 2


def test_numbered_entries_sort_numerically(spark, tmp_path):
    for name in ("version=10", "version=9", "_staging-1", "other=3"):
        (tmp_path / name).mkdir()
    assert OutputFolder(spark, str(tmp_path)).numbers("version=") == [9, 10]
    assert OutputFolder(spark, str(tmp_path / "absent")).numbers("version=") == []


def test_output_folder_rejects_changed_inputs_and_other_jobs(
    spark, own_dir, output_dir
):
    folder = OutputFolder(spark, output_dir)
    inputs = [f"{own_dir}/species.parquet"]
    folder.bind_inputs("job", inputs)
    folder.bind_inputs("job", inputs)
    with pytest.raises(ValueError, match="another job"):
        folder.bind_inputs("other", inputs)
    append_input_file(own_dir, "species", [(3, "new")])
    with pytest.raises(ValueError, match="other inputs"):
        folder.bind_inputs("job", inputs)


def test_output_defaults_to_unique_path_under_checkpoint_dir(spark):
    first, second = (OutputFolder.open(spark, None, "job").path for _ in range(2))
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_checkpoint_truncates_lineage_and_is_deleted_on_exit(spark, tmp_path):
    def list_checkpoints() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*"))

    append_input_file(tmp_path, "species", [(0, "a"), (1, "b")])
    before = list_checkpoints()
    with checkpointed(read_table(spark, tmp_path, "species")) as checkpointed_df:
        (tmp_path / "species.parquet" / "part-1.parquet").write_bytes(b"")
        spark.catalog.clearCache()
        assert_rows_equal(checkpointed_df, [(0, "a"), (1, "b")])
        assert len(list_checkpoints() - before) == 1
    assert list_checkpoints() == before


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
