"""Tests for file landing, CSV record splitting, and batch and streaming bronze ingestion."""

import csv
import gzip
import io
import os
import random
import re
import sys
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import udf

from obralens.plans import bronze
from obralens.plans.medallion import Medallion
from obralens.queries import layers, quality, updates
from obralens.sources.csv_blocks import HEADER_READ_BYTES, read_file_header
from obralens.sources.csv_files import read_csv_files
from obralens.sources.download import DOWNLOAD_SCHEMA, download_files
from obralens.sources.landing import land_files
from obralens.sources.storage import MissingTableError
from obralens.sources.tables import SCHEMAS, read_table
from obralens.streaming.bronze import load_landing_files
from tests import brute_force
from tests.support import (
    column,
    sort_rows,
    get_physical_plan,
    table,
    collect_sorted_tuples,
)


def make_fetches_df(spark, *attempts: tuple[str, list[str]]):
    rows = [
        (fetch_id, "detalle", file_name, datetime(2026, 6, 1), record_no, text)
        for fetch_id, (file_name, records) in enumerate(attempts)
        for record_no, text in enumerate(records)
    ]
    return table(spark, SCHEMAS["csv_records"], reversed(rows))


def read_landed_files(landing_dir: Path) -> dict[tuple[str, str], str]:
    files = (path for path in landing_dir.rglob("*") if path.is_file())
    return {(path.parent.name, path.name): path.read_bytes().decode() for path in files}


def write_landing_file(base_dir: Path, relative_path: str, content: str) -> Path:
    path = base_dir / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    return path


@pytest.mark.parametrize("records_per_part", [2, 1_000])
def test_landing_preserves_record_order(spark, odd_dir, tmp_path, records_per_part):
    landing_dir = tmp_path / "año 1"
    land_files(
        read_table(spark, odd_dir, "csv_records"), str(landing_dir), records_per_part
    )
    assert read_landed_files(landing_dir) == brute_force.expected_landed_files(odd_dir)


def test_landing_skips_non_empty_files_and_overwrites_empty_files(spark, tmp_path):
    existing_file = write_landing_file(tmp_path, "detalle/kept.csv", "old\n")
    write_landing_file(tmp_path, "detalle/empty.csv", "")
    attempts = [("kept.csv", ["newer"]), ("empty.csv", [""]), ("empty.csv", ["a", "ñ"])]
    fetches_df = make_fetches_df(spark, *attempts)
    original_mtime = existing_file.stat().st_mtime_ns

    outcomes = collect_sorted_tuples(
        land_files(fetches_df, str(tmp_path)).drop("dataset", "file_name")
    )
    assert outcomes == [(0, "SKIPPED", 6, 4), (1, "EMPTY", 0, 5), (2, "LANDED", 5, 5)]
    assert (
        collect_sorted_tuples(land_files(fetches_df, str(tmp_path)), "outcome")
        == [("SKIPPED",)] * 3
    )
    expected = {("detalle", "kept.csv"): "old\n", ("detalle", "empty.csv"): "a\nñ\n"}
    assert read_landed_files(tmp_path) == expected
    assert existing_file.stat().st_mtime_ns == original_mtime


def test_landing_evaluates_folder_expression_once_per_file_and_is_idempotent(
    spark, tmp_path
):
    call_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def extract_year(timestamp: datetime) -> str:
        call_count.add(1)
        return str(timestamp.year)

    fetches_df = make_fetches_df(spark, ("a.csv", ["x", "1", "2"]))
    folders = {"year": extract_year("fetched_at")}
    assert collect_sorted_tuples(
        land_files(fetches_df, str(tmp_path), folders=folders), "outcome"
    ) == [("LANDED",)]
    assert call_count.value == 1
    assert collect_sorted_tuples(
        land_files(fetches_df, str(tmp_path), folders=folders), "outcome"
    ) == [("SKIPPED",)]
    assert (tmp_path / "2026/detalle/a.csv").read_text() == "x\n1\n2\n"


@pytest.mark.parametrize("name", ["../outside.csv", "a/b.csv", "a\\b.csv", ""])
def test_landing_rejects_invalid_file_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not a plain name"):
        land_files(make_fetches_df(spark, (name, ["a"])), str(tmp_path / "landing"))
    assert read_landed_files(tmp_path) == {}


def test_loads_files_with_names_spark_would_ignore_or_misinterpret(spark, tmp_path):
    names = [
        "_2026.csv",
        "export 10:30.csv",
        "a.csv.gz",
        "a.csv._COPYING_",
        "..",
        ".a.csv.gz.crc",
    ]
    names += ["%5F2026.csv", "%255F2026.csv", "%:", "a=b"]
    landing_dir = f"{tmp_path}/landing"
    fetches_df = make_fetches_df(spark, *((name, ["x", "1"]) for name in names))
    outcomes = collect_sorted_tuples(
        land_files(fetches_df, landing_dir), "file_name", "outcome", "landed_bytes"
    )
    assert outcomes == [(name, "LANDED", 4) for name in sorted(names)]
    assert set(
        collect_sorted_tuples(land_files(fetches_df, landing_dir), "outcome")
    ) == {("SKIPPED",)}

    expected = [(name, 1, "1") for name in sorted(names)]
    assert (
        collect_sorted_tuples(
            bronze.ingest(spark, landing_dir, f"{tmp_path}/whole")["detalle"]
        )
        == expected
    )
    load_landing_files(spark, landing_dir, f"{tmp_path}/streamed").awaitTermination()
    assert (
        collect_sorted_tuples(
            bronze.read_bronze(spark, f"{tmp_path}/streamed/detalle.parquet")
        )
        == expected
    )


def test_csv_parsing_matches_stdlib_for_all_unicode_characters(spark, tmp_path):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    values = ["".join(characters[i : i + 64]) for i in range(0, len(characters), 64)]
    values += [*characters[:256], "\ufeff", "\uffff", "\u2028", '\uffff",\n']
    records = ["a,b,c", "1,a\uffffb,c", "2,d,e"]
    for value in values:
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
            buffer = io.StringIO()
            csv.writer(buffer, quoting=quoting).writerow([value, f"x{value}y", value])
            records.append(buffer.getvalue().removesuffix("\r\n"))
    rows = brute_force.parse_csv_rows("\n".join(records))[1:]
    expected = [
        ("all.csv", position, *row) for position, row in enumerate(rows, start=1)
    ]

    landing_dir = f"{tmp_path}/landing"
    land_files(make_fetches_df(spark, ("all.csv", records)), landing_dir)
    assert (
        collect_sorted_tuples(
            bronze.ingest(spark, landing_dir, f"{tmp_path}/whole")["detalle"]
        )
        == expected
    )
    load_landing_files(spark, landing_dir, f"{tmp_path}/streamed").awaitTermination()
    assert (
        collect_sorted_tuples(
            bronze.read_bronze(spark, f"{tmp_path}/streamed/detalle.parquet")
        )
        == expected
    )


def test_read_file_header_does_not_read_entire_file():
    header = b'a,"' + b"long\n" * HEADER_READ_BYTES + b'"'
    file = io.BytesIO(b"\r\n" + header + b"\n1,2" * 10**6)
    assert read_file_header(file) == header and file.tell() < 2 * len(header)


@pytest.mark.parametrize("is_streamed", [False, True])
def test_pipeline_rejects_partially_written_bronze_table(spark, tmp_path, is_streamed):
    layer_dirs = (
        str(write_landing_file(tmp_path, "landing/f12b/a.csv", "x\n1\n").parents[1]),
        f"{tmp_path}/bronze",
    )
    if is_streamed:
        load_landing_files(spark, *layer_dirs).awaitTermination()
    else:
        bronze.ingest(spark, *layer_dirs)
    next(tmp_path.glob("bronze/f12b.parquet/**/_SUCCESS")).unlink()
    with pytest.raises(MissingTableError, match="f12b"):
        Medallion(spark, str(tmp_path), datetime(2026, 6, 30)).run(first="silver")


def test_download_tries_fallback_urls_and_skips_non_empty_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_file(landing_dir, "f12b/kept.csv", "old\n")
    write_landing_file(landing_dir, "f12b/empty.csv", "")
    valid_url, empty_url = (
        write_landing_file(tmp_path, name, text).as_uri()
        for name, text in (("a", "new"), ("b", ""))
    )
    missing_url = (tmp_path / "gone").as_uri()

    def download(urls_by_name: dict[str, list[str]]) -> list[tuple]:
        rows = [("f12b", *entry) for entry in urls_by_name.items()]
        requests_df = table(spark, DOWNLOAD_SCHEMA, rows)
        return collect_sorted_tuples(
            download_files(requests_df, str(landing_dir)).drop("dataset")
        )

    outcomes = download(
        {"kept.csv": [missing_url], "empty.csv": [missing_url, empty_url, valid_url]}
    )
    assert outcomes == [("empty.csv", "LANDED", 3), ("kept.csv", "SKIPPED", 4)]
    with pytest.raises(PythonException, match="gone.*ended after 0 bytes"):
        download({"never.csv": [missing_url, empty_url]})
    assert read_landed_files(landing_dir) == {
        ("f12b", "kept.csv"): "old\n",
        ("f12b", "empty.csv"): "new",
    }


def test_download_rejects_duplicate_file_names(spark, tmp_path):
    rows = [("f12b", "data.csv", [f"file:///{folder}/data.csv"]) for folder in "ab"]
    requests_df = table(spark, DOWNLOAD_SCHEMA, rows)
    with pytest.raises(ValueError, match="f12b/data.csv"):
        download_files(requests_df, str(tmp_path))


@pytest.mark.parametrize("block_bytes", [20, 10**6])
def test_rejects_compressed_file_for_any_block_size(spark, tmp_path, block_bytes):
    write_landing_file(tmp_path, "f12b/data.csv.gz", "").write_bytes(
        gzip.compress(b"a\n1\n")
    )
    with pytest.raises(PythonException, match="unpack it first"):
        read_csv_files(spark, [str(tmp_path)], block_bytes).headers.collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("block_bytes", [1, 7, 300, 10**6])
def test_parsed_records_are_independent_of_block_size(
    spark, tmp_path, line_end, block_bytes
):
    # Synthetic fields covering CSV parsing edge cases; one spans several blocks.
    fields = ["", "a", " ñ ", "\\", '8" tubo', '""', '"a,b"', '"x""y"']
    fields += ['"1\n2"', '"\n\n"', '",""\n"",\r\n"']
    rng = random.Random(5)
    records = [",".join(rng.choices(fields, k=rng.randint(1, 4))) for _ in range(300)]
    records[100] = '"' + 'a long, ""quoted"" diary\n' * 100 + '",end'
    files = {
        "año 5%+.csv": line_end.join(['\ufeff"a",b,c', *records]),
        "small.csv": "c,a\n1,2\n",
    }
    expected = []
    for name, content in files.items():
        write_landing_file(tmp_path, f"f12b/{name}", content)
        header, *rows = brute_force.parse_csv_rows(content)
        for position, row in enumerate(rows, start=1):
            values = dict(zip(header, row))
            expected.append(
                (name, position, *(values.get(key) or None for key in "abc"))
            )

    csv_files = read_csv_files(spark, [str(tmp_path)], block_bytes)
    assert collect_sorted_tuples(
        bronze.parse_files(csv_files, ["f12b"])["f12b"]
    ) == sort_rows(expected)


def test_block_and_whole_file_reads_match_on_malformed_csv(spark, tmp_path):
    # Random malformed input: stray and unclosed quotes, blank lines and bare carriage returns.
    rng = random.Random(8)
    for file_no in range(60):
        random_chars = rng.choices('"",\n\n\rañ', k=rng.randint(1, 60))
        write_landing_file(
            tmp_path,
            f"f12b/{file_no}.csv",
            rng.choice(["", "\ufeff"]) + "".join(random_chars),
        )
    block_result, whole_file_result = (
        read_csv_files(spark, [str(tmp_path)], size) for size in (5, 1_000)
    )
    assert collect_sorted_tuples(block_result.headers) == collect_sorted_tuples(
        whole_file_result.headers
    )
    assert collect_sorted_tuples(block_result.records) == collect_sorted_tuples(
        whole_file_result.records
    )

    record_pattern = r'(?=[^\r\n]|\r[^\n])(?:"[^"]*+"?|,++|[^,\n]++)++'
    assert collect_sorted_tuples(
        whole_file_result.headers.unionByName(whole_file_result.records)
    ) == sort_rows(
        (*file_key, *indexed_record)
        for file_key, text in read_landed_files(tmp_path).items()
        for indexed_record in enumerate(
            re.findall(record_pattern, text.removeprefix("\ufeff"))
        )
    )


def test_large_file_records_are_read_once_without_shuffle(at_scale, tmp_path):
    for dataset in ("detalle", "cierre"):
        write_landing_file(
            tmp_path, f"{dataset}/data.csv", "a,b\n" + '1,"x\ny"\n' * 100
        )
    cierre_df = bronze.parse_files(read_csv_files(at_scale, [str(tmp_path)], 100))[
        "cierre"
    ]
    downstream_plan, _ = get_physical_plan(cierre_df).split("MapInArrow")
    assert "Exchange" not in downstream_plan
    assert cierre_df.count() == 100


def test_normalised_column_name_collision_fails_ingest_but_not_audit(spark, tmp_path):
    write_landing_file(tmp_path, "landing/cierre/a.csv", 'Mi Col,"""MI_COL"""\n1,2\n')
    with pytest.raises(bronze.HeaderError, match="cierre/a.csv.*MI_COL"):
        bronze.ingest(spark, f"{tmp_path}/landing", f"{tmp_path}/bronze")
    drift_df = bronze.detect_header_drift(
        read_csv_files(spark, [f"{tmp_path}/landing"])
    )
    assert collect_sorted_tuples(drift_df) == [("cierre", "MI_COL", 1, 0, 2, 1, 2)]


def test_rows_are_ordered_by_file_name_and_position(spark, tmp_path):
    write_landing_file(tmp_path, "landing/f12b/b.csv", "x,,row no\n4\n5,,1\n")
    write_landing_file(tmp_path, "landing/f12b/B.csv", "X\n1\n2\n3\n")
    bronze_tables = bronze.ingest(spark, f"{tmp_path}/landing", f"{tmp_path}/bronze")
    assert column(bronze.with_source_order(bronze_tables["f12b"]), "X") == list("12345")
    assert bronze_tables["detalle"].count() == 0


def test_bronze_contains_every_landed_record(spark, data_dir):
    selected_cols = ["CODIGO_UNICO", "ENTIDAD", "COSTO_ACTUALIZADO", "ULT_PROBLEMA"]
    expected = [
        (
            *lineage,
            *map(fields.get, selected_cols),
            len(fields),
            sum(map(len, fields.values())),
        )
        for *lineage, fields in brute_force.expected_bronze_records(data_dir)
    ]
    assert collect_sorted_tuples(layers.bronze_ingest(spark, data_dir)) == sort_rows(
        expected
    )


def test_header_drift_audit_matches_brute_force(spark, data_dir):
    files = brute_force.expected_landed_files(data_dir)
    occurrences_by_column = {}
    for (dataset, file_name), content in files.items():
        for position, raw_name in enumerate(
            brute_force.parse_csv_rows(content)[0], start=1
        ):
            name = brute_force.normalise_column_name(raw_name)
            occurrences_by_column.setdefault((dataset, name), []).append(
                (file_name, raw_name, position)
            )
    expected = []
    for (dataset, name), occurrences in occurrences_by_column.items():
        files_with_column, raw_names, positions = map(set, zip(*occurrences))
        n_missing = sum(file_dataset == dataset for file_dataset, _ in files) - len(
            files_with_column
        )
        position_range = min(positions), max(positions)
        expected.append(
            (
                dataset,
                name,
                len(files_with_column),
                n_missing,
                len(raw_names),
                *position_range,
            )
        )
    assert collect_sorted_tuples(
        quality.header_drift_audit(spark, data_dir)
    ) == sort_rows(expected)


def test_stream_loads_every_landed_record(spark, data_dir):
    counts_by_file = {}
    for dataset, file_name, _, fields in brute_force.expected_bronze_records(data_dir):
        is_missing_key = not fields.get("CODIGO_UNICO", "").replace('"', "").strip()
        counts = (1, is_missing_key, len(fields), sum(map(len, fields.values())))
        counts_by_file.setdefault((dataset, file_name), []).append(counts)
    expected = [
        (*file_key, *map(sum, zip(*counts)))
        for file_key, counts in counts_by_file.items()
    ]
    assert collect_sorted_tuples(
        updates.stream_bronze_files(spark, data_dir)
    ) == sort_rows(expected)


def test_stream_resumes_and_loads_each_file_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    bronze_dir = tmp_path / "bronze"

    def run_stream() -> list[tuple]:
        load_landing_files(spark, str(landing_dir), str(bronze_dir)).awaitTermination()
        return collect_sorted_tuples(
            bronze.read_bronze(spark, f"{bronze_dir}/f12b.parquet")
        )

    first_file = write_landing_file(landing_dir, "f12b/a.csv", "x\n1\n")
    assert run_stream() == [("a.csv", 1, "1")]

    first_file.write_text("x\nnot read again\n")
    os.utime(
        write_landing_file(landing_dir, "f12b/b [1] 5%.csv", "y,X\n2,3\n"),
        (10**9, 10**9),
    )
    assert (
        run_stream()
        == run_stream()
        == [("a.csv", 1, "1", None), ("b [1] 5%.csv", 1, "3", "2")]
    )


def test_streaming_and_batch_ingest_cannot_share_bronze_directory(spark, tmp_path):
    landing_dir = str(
        write_landing_file(tmp_path, "landing/f12b/a.csv", "x\n1\n").parents[1]
    )
    bronze.ingest(spark, landing_dir, f"{tmp_path}/whole")
    load_landing_files(spark, landing_dir, f"{tmp_path}/streamed").awaitTermination()
    with pytest.raises(FileExistsError):
        load_landing_files(spark, landing_dir, f"{tmp_path}/whole")
    with pytest.raises(FileExistsError):
        bronze.ingest(spark, landing_dir, f"{tmp_path}/streamed")
