"""Tests for byte-range CSV reads, checked against Python's csv module. All data is synthetic."""

import csv
import gzip
import io
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fitloom.cli import main
from fitloom.operators.profile import describe_columns
from fitloom.plans.houses.ingest import HEADER, load_sales_file
from fitloom.sources.csv_files import load_csv, read_csv
from fitloom.sources.csv_ranges import ends_within_quotes
from fitloom.sources.folders import OutputFolder
from tests.support import assert_rows_equal

TEXT_SCHEMA = "a string, b string"
RANGE_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def generate_edge_case_csv(
    seed: int, n_records: int, line_end: str, delimiter: str = ","
) -> str:
    rng, buffer = random.Random(seed), io.StringIO()
    tokens = [*'ab ,"\\\n\té中🏠', '""', "\r\n", "\n\n"]
    tokens += [] if delimiter in tokens else [delimiter]
    fields = [
        "".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(2 * n_records)
    ]
    rows = [("a", "b"), *zip(fields[::2], fields[1::2])]
    csv.writer(buffer, lineterminator=line_end, delimiter=delimiter).writerows(rows)
    return buffer.getvalue()


def parse_with_python_csv(*texts: str, delimiter: str = ",") -> list[tuple]:
    readers = (
        csv.reader(io.StringIO(text, newline=""), delimiter=delimiter) for text in texts
    )
    rows_per_file = ([row for row in reader if row] for reader in readers)
    records = (row for rows in rows_per_file for row in rows[1:])
    return [(n, *(field or None for field in row)) for n, row in enumerate(records)]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text('a,"', max_size=7), min_size=1, max_size=9))
def test_record_boundaries_match_python_csv(lines):
    reader = csv.reader([f"{line}\n" for line in [*lines, "last"]])
    record_end_lines = {reader.line_num for _ in reader}
    expected = [n + 1 not in record_end_lines for n in range(len(lines))]
    assert ends_within_quotes(pa.array(lines, pa.binary()), False).tolist() == expected


@pytest.mark.parametrize("range_bytes, line_end", [(97, "\r\n"), (211, "\n")])
def test_reads_one_file_in_parallel_regardless_of_split_boundaries(
    spark, configured, tmp_path, range_bytes, line_end
):
    long_field = '"' + 'é""\r\n,\n' * 50 + "x" * 300 + '"'
    edge_cases = [
        "",
        '5" disk,it\'s 3"',
        f"{long_field},over many ranges",
        "",
        'same,"\uffff"',
        "same,\uffff z",
    ]
    text = generate_edge_case_csv(range_bytes, 100, line_end) + line_end.join(
        edge_cases
    )
    (tmp_path / "one.csv").write_bytes(text.encode("utf-8-sig"))
    small_split_conf = {
        RANGE_BYTES_KEY: str(range_bytes),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with configured(small_split_conf):
        df = read_csv(spark, str(tmp_path / "one.csv"), TEXT_SCHEMA, position="at")
        rows = df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row[:3] for row in rows) == parse_with_python_csv(text)
    assert len({row.task for row in rows}) > 1_500 // range_bytes


@pytest.mark.parametrize("delimiter", ";\t|")
def test_comma_is_literal_with_custom_delimiter(spark, configured, tmp_path, delimiter):
    edge_cases = [f'1,"5{delimiter}x', f"a,b{delimiter}\uffff,z", delimiter]
    text = generate_edge_case_csv(3, 60, "\n", delimiter) + "\n".join(edge_cases)
    (tmp_path / "one.txt").write_bytes(text.encode())
    with configured({RANGE_BYTES_KEY: "200"}):
        df = read_csv(
            spark, str(tmp_path), TEXT_SCHEMA, position="at", delimiter=delimiter
        )
    assert_rows_equal(df, parse_with_python_csv(text, delimiter=delimiter))


def test_rejects_quote_as_delimiter(spark, tmp_path):
    with pytest.raises(ValueError, match="as delimiter"):
        read_csv(spark, str(tmp_path), TEXT_SCHEMA, delimiter='"')


def test_load_keeps_valid_records_and_quarantines_malformed_ones(
    spark, configured, stopping_at, tmp_path, output_dir
):
    malformed = {
        7: "7",
        20: '20,"a\nb",c',
        21: 'x,"' + "long\r\n" * 60 + '"',
        39: "39,\uffff,",
    }
    records = [malformed.get(n, f'{n},"line\n{n}"') for n in range(40)]
    path = tmp_path / "one.csv"
    output = OutputFolder(spark, output_dir)
    path.write_bytes("\n".join(["number,record", *records]).encode())
    args = output, str(path), "number long, record string"
    with configured({RANGE_BYTES_KEY: "150"}):
        with stopping_at("rows"):
            load_csv(*args, position="at")
        valid_df = load_csv(*args, position="at")
    assert_rows_equal(
        valid_df, [(n, n, f"line\n{n}") for n in range(40) if n not in malformed]
    )
    quarantine_df = (
        output.read("quarantine").filter(F.col("file").endswith("one.csv")).drop("file")
    )
    assert_rows_equal(
        quarantine_df, [(n + 1, n, record) for n, record in malformed.items()]
    )


def test_schema_inference_ignores_malformed_records(
    spark, tmp_path, output_dir, caplog
):
    path = tmp_path / "sales.txt"
    path.write_text('Rooms;Avg. Price\n3;1.5\n"4";NA\ntotal;of;two\n')
    main(["load", str(path), "--delimiter", ";", "--output", output_dir])
    assert "records that do not fit: 1," in caplog.text
    df = load_csv(OutputFolder(spark, output_dir), "a finished load reads nothing")
    assert df.dtypes == [("Rooms", "bigint"), ("Avg. Price", "double")]
    assert_rows_equal(df, [(3, 1.5), (4, None)])


def test_header_only_file_loads_with_columns_and_no_rows(spark, tmp_path, output_dir):
    path = tmp_path / "one.csv"
    output = OutputFolder(spark, output_dir)
    path.write_text("a,b")
    df = load_csv(output, str(path))
    assert (df.columns, df.count(), output.read("quarantine").count()) == (
        ["a", "b"],
        0,
        0,
    )


def test_positions_span_files_and_ranges_survive_config_changes(
    spark, configured, tmp_path
):
    texts = [
        generate_edge_case_csv(1, 40, "\n"),
        "a,b\n",
        "",
        generate_edge_case_csv(2, 40, "\r\n"),
        "A,B\nx,y",
    ]
    for n, text in enumerate(texts):
        (tmp_path / f"{n}.csv").write_bytes(text.encode())
    (tmp_path / "9.csv.gz").write_bytes(gzip.compress(texts[0].encode()))
    with configured({RANGE_BYTES_KEY: "150"}):
        df = read_csv(spark, str(tmp_path), TEXT_SCHEMA, position="at")
    assert_rows_equal(df, parse_with_python_csv(*texts, texts[0]))


@pytest.mark.parametrize(
    "last, fault",
    [('x,"open\n', "never closes"), ("x,y,z", "does not fit"), ("x", "does not fit")],
)
def test_error_identifies_malformed_record(spark, tmp_path, last, fault):
    (tmp_path / "bad.csv").write_text(f'a,b\n"1\n",2\n{last}')
    with pytest.raises(Exception, match=f"record 2 of .*bad.csv {fault}"):
        read_csv(spark, str(tmp_path), TEXT_SCHEMA).select("a").collect()


def test_load_sales_file_casts_types_and_numbers_rows(spark, tmp_path):
    records = [
        '1e3, 2 ,"3",NA,,-.5," Flat ""B"",\\\r\nŁódź\n"',
        '1,1,1,1,1,null," n/a "',
    ]
    path = tmp_path / "sales.csv"
    header = ",".join(HEADER.values())
    path.write_bytes("\r\n".join([header, *records, records[1], ""]).encode())
    first_row = (0, 1000.0, 2.0, 3.0, None, None, -0.5, ' Flat "B",\\\r\nŁódź\n')
    other_rows = [(n, 1.0, 1.0, 1.0, 1.0, 1.0, None, None) for n in (1, 2)]
    assert_rows_equal(load_sales_file(spark, str(path)), [first_row, *other_rows])
    path.write_text(header)
    assert load_sales_file(spark, str(path)).collect() == []


def test_infers_schema_and_profiles_columns_across_all_files(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(
        'id,Avg. Age,Rooms,Address\n1,2,4,"é\r\n🏠"\n'.encode()
    )
    (tmp_path / "2.csv").write_text(
        'id,Avg. Age,Rooms,Address\n"2", 0.5 ,NaN,7\n6,1e1,8,N/A\n'
    )
    expected = [
        (0, "id", "bigint", 3, 0, 1.0, 6.0, 3.0, None),
        (1, "Avg. Age", "double", 3, 0, 0.5, 10.0, 12.5 / 3, None),
        (2, "Rooms", "double", 2, 1, 4.0, 8.0, 6.0, None),
        (3, "Address", "string", 2, 1, None, None, None, 5),
    ]
    assert_rows_equal(describe_columns(read_csv(spark, str(tmp_path))), expected)
