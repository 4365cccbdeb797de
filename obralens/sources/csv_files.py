"""Split landed CSV files of any size into numbered records.

Quoted fields may contain newlines, which forces Spark's CSV reader to use one task per file. That
reader also does not number records. Files are therefore read in blocks, and Spark's CSV parser is
used only to split each record into fields.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    from_csv,
    from_json,
    left,
    length,
    lit,
    map_from_entries,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    to_json,
    transform,
    url_decode,
    when,
)

from obralens.operators.shaping import union_with_label
from obralens.schema import DATASETS
from obralens.sources.csv_blocks import (
    read_headers,
    read_records,
    compute_record_ranges,
)

FILE_KEY = ["dataset", "file_name"]
BLOCK_BYTES = 8 * 2**20
BLOCKS_PER_TASK = 4
# Opening a file costs about as much as reading this many bytes.
OPENING_BYTES = 2**18

_FIELD_AND_COMMA = r'((?:"[^"]*+")*+[^,]*+),'
_QUOTED_FIELD_PATTERN = r'(?s)^"(.*)"\z'
# Spark's CSV parser reserves these characters internally and misparses records that contain them.
_RESERVED_CHARS = ("\uffff", "\0")

# (pattern, character, escape) for characters that make Spark skip a file or reject its path.
_FILE_NAME_ESCAPES = (
    (r"^_|(?<=\._COPYING)_\z", "_", "%5F"),
    (r"^\.", ".", "%2E"),
    (":", ":", "%3A"),
)
_ESCAPE_CODE_LOOKAHEAD = "(?=5F|2E|3A|25)"


class CsvFiles(NamedTuple):
    """CSV files as rows of `dataset`, `file_name`, `record_no` and `record_text`.

    Headers (record 0) are stored separately from data records, which are numbered from 1.
    """

    headers: DataFrame
    records: DataFrame

    @classmethod
    def of(cls, records_df: DataFrame) -> "CsvFiles":
        """Split a DataFrame of records into headers and data records."""
        return cls(records_df.where("record_no = 0"), records_df.where("record_no > 0"))


def read_csv_files(
    spark: SparkSession, paths: Sequence[str], block_bytes: int = BLOCK_BYTES
) -> CsvFiles:
    """Read `paths` recursively, skipping blank lines. A file's parent directory names its dataset."""
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    binary_files_df = spark.read.load(
        paths, format="binaryFile", recursiveFileLookup=True
    )
    dataset, file_name = parse_file_uri(col("uri"))
    files_df = binary_files_df.select(col("_metadata.file_path").alias("uri"), "length")
    files_df = files_df.where(dataset.isin(*DATASETS))

    def estimate_task_count(n_bytes: Column) -> Column:
        return ceil(coalesce(F.sum(n_bytes), lit(0)) / (block_bytes * BLOCKS_PER_TASK))

    file_size = col("length")
    n_header_tasks, n_probe_tasks, *dataset_task_counts = files_df.agg(
        estimate_task_count(lit(OPENING_BYTES)),
        estimate_task_count(when(file_size > block_bytes, file_size)),
        *(
            estimate_task_count(when(dataset == name, file_size + OPENING_BYTES))
            for name in DATASETS
        ),
    ).first()
    ranges_df = compute_record_ranges(files_df, block_bytes, n_probe_tasks).select(
        "*", file_name
    )
    # Build one DataFrame per dataset so that a query on one dataset skips the others' blocks.
    records_by_dataset = {
        name: read_records(ranges_df.where(dataset == name), n_tasks).where(
            "record_no > 0"
        )
        for name, n_tasks in zip(DATASETS, dataset_task_counts)
    }
    headers_df = read_headers(files_df, n_header_tasks).select(
        dataset, file_name, expr("0L AS record_no"), "record_text"
    )
    return CsvFiles(headers_df, union_with_label(records_by_dataset, "dataset"))


def escape_file_name(file_name: Column) -> Column:
    """Percent-encode characters that would prevent Spark from listing or opening the file."""
    escaped_name = regexp_replace(file_name, f"%{_ESCAPE_CODE_LOOKAHEAD}", "%25")
    for pattern, _, escape in _FILE_NAME_ESCAPES:
        escaped_name = regexp_replace(escaped_name, pattern, escape)
    return escaped_name


def parse_file_uri(file_uri: Column, folders: Sequence[str] = ()) -> list[Column]:
    """Extract `folders`, `dataset` and `file_name` from a URI's trailing path segments.

    The file name is unescaped, reversing `escape_file_name`.
    """
    segments = split(url_decode(replace(file_uri, lit("+"), lit("%2B"))), "/")
    file_name = element_at(segments, -1)
    for _, character, escape in _FILE_NAME_ESCAPES:
        file_name = replace(file_name, lit(escape), lit(character))
    file_name = regexp_replace(file_name, f"%25{_ESCAPE_CODE_LOOKAHEAD}", "%")
    levels = enumerate([*folders, "dataset"], start=-len(folders) - 2)
    parent_columns = (
        element_at(segments, index).alias(level) for index, level in levels
    )
    return [*parent_columns, file_name.alias("file_name")]


def header_spellings(header: Column) -> Column:
    """Split a header of any width into unquoted column names, stripping the byte-order mark."""
    return _split_fields_by_regex(regexp_replace(header, r"^\x{FEFF}|\r\z", ""))


def parse_record_fields(record: Column, n_fields: int) -> Column:
    """Parse the first `n_fields` fields into a struct of strings; empty or missing fields are null."""
    text = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    field_names = [f"field_{index}" for index in range(n_fields)]
    schema = ", ".join(f"{name} string" for name in field_names)
    parsed = from_csv(text, schema, {"escape": '"', "mode": "PERMISSIVE"})

    def to_map_entry(field: Column, index: Column) -> Column:
        return struct(concat(lit("field_"), index), when(field != "", field))

    # A JSON round trip converts the map to the same struct without one expression per field.
    field_map = map_from_entries(transform(_split_fields_by_regex(text), to_map_entry))
    has_reserved_chars = record.contains(_RESERVED_CHARS[0]) | record.contains(
        _RESERVED_CHARS[1]
    )
    return when(has_reserved_chars, from_json(to_json(field_map), schema)).otherwise(
        parsed
    )


def _split_fields_by_regex(record: Column) -> Column:
    def unquote_field(field: Column) -> Column:
        unquoted = replace(
            regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
        )
        return when(field.rlike(_QUOTED_FIELD_PATTERN), unquoted).otherwise(field)

    fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA))
    return transform(fields, unquote_field)
