"""Dirty and empty copies of the sample tables. All injected values are synthetic test data."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from obralens import schema

SCALING_TABLES = ("detalle", "cierre", "f12b", "f12b_feed", "csv_records", "embeddings")
FIXED_SIZE_TABLES = ("problem_anchors", "word_vectors")

HOT_CODE = "700999999"

BLANKS = (None, "", '""', " \t", '"\u2003"')
NUMBERS = (
    "0",
    "-0",
    "10",
    "30",
    "100",
    "100.01",
    "-250",
    "+.5",
    "7.",
    "1E1",
    "1e999",
    "NaN",
    "Infinity",
    "1d",
    "0x1p3",
    "1_0",
    "\u0661",
    ".",
    "500000",
    "5e7",
    ' "12" ',
)
TIMES = (
    "0000-01-01",
    "0001-01-01",
    "1582-10-10 12:00:00",
    "1999-12-31 23:59:59",
    "2024-09-08",
    "2024-09-08 00:30:00",
    "2025-02-29",
    "2025-01-01 24:00:00",
    "2025-01-01T10:00:00",
    "2025-1-1",
    "2026-03-31",
    "2026-04-01",
    "2026-06-29 23:00:00",
    "2026-07-01 02:00:00",
    "2036-12-31 23:59:59",
    "2037-01-01",
)
MONTHS = (
    "000001",
    "000101",
    "158210",
    "202400",
    "202413",
    "999912",
    "2024\n1",
    "20241",
)
PROBLEMS = (
    "PAGO tras la huelga",
    "técnico",
    "normal",
    "DISEÑO",
    "disen\u0303o",
    "¿?",
    "xyzzy",
    "vecinos,\r\nreclaman\rsaldo",
    "#sismo \\ incendio\\",
    "null",
    "fisuras " * 3_000 + "covid",
)


def write_dirty_copy(sample_dir: Path, output_dir: Path) -> str:
    """Copy the tables with malformed values, nulls, duplicates, a hot key and random row order."""
    rng = random.Random(7)
    for name in (*SCALING_TABLES, *FIXED_SIZE_TABLES):
        table = pq.read_table(sample_dir / f"{name}.parquet")
        rows = table.to_pylist()
        if name in schema.DATASETS:
            rows = _make_dirty_source(
                rows, rng, hot_share=1 / 3 if name == "detalle" else 0.03
            )
        elif name == "f12b_feed":
            rows = _make_dirty_feed(rows, rng)
        elif name == "csv_records":
            rows += _make_dirty_fetches()
        elif name == "embeddings":
            rows += _make_dirty_embeddings(rows[0]["embedding"])
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_copy(sample_dir: Path, output_dir: Path) -> str:
    """Copy the word vectors and anchors in full, and only the schema of the other tables."""
    for name in (*SCALING_TABLES, *FIXED_SIZE_TABLES, "export_series"):
        table = pq.read_table(sample_dir / f"{name}.parquet")
        pq.write_table(
            table if name in FIXED_SIZE_TABLES else table.slice(0, 0),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _corrupt_row(row: dict, rng: random.Random, hot_share: float) -> dict:
    edge_cases_by_column = {
        **dict.fromkeys(schema.NUMERIC_COLUMNS, NUMBERS),
        **dict.fromkeys(schema.TIMESTAMP_COLUMNS, TIMES),
        **dict.fromkeys(schema.MONTH_COLUMNS, MONTHS),
        schema.PROBLEM: PROBLEMS,
    }
    overrides = {
        name: rng.choice(BLANKS + edge_cases_by_column.get(name, ()))
        for name, value in row.items()
        if isinstance(value, str | None) and rng.random() < 0.12
    }
    if rng.random() < hot_share:
        overrides[schema.CODE] = rng.choice([HOT_CODE, f' "{HOT_CODE}"\xa0'])
    return row | overrides


def _make_dirty_source(
    rows: list[dict], rng: random.Random, hot_share: float
) -> list[dict]:
    rows = [_corrupt_row(row, rng, hot_share) for row in rows]
    return rows + [row | {"row_no": -row["row_no"]} for row in rng.sample(rows, 15)]


def _make_dirty_feed(rows: list[dict], rng: random.Random) -> list[dict]:
    reports = list(
        {row["report_id"]: _corrupt_row(row, rng, 1 / 3) for row in rows}.values()
    )
    for report in reports[:5]:
        report |= {
            "received_at": datetime(2023, 5, 1),
            schema.DECLARED_AT: "2023-04-01",
        }
    for report in reports[-5:]:
        report["received_at"] = rng.choice(
            [datetime(2026, 6, 30), datetime(2026, 8, 1)]
        )
    return reports + rng.sample(reports, 50) + reports[20:21] * 200


def _make_dirty_fetches() -> list[dict]:
    attempts = [
        ("detalle", "z odd+%.csv", ["", ""]),
        (
            "detalle",
            "z odd+%.csv",
            [
                '\ufeff"Codigo Unico",\xa0sector\t,"a.b `c`",ENTIDAD,costo actualizado',
                '800000001,NUEVO,"x,\n""y""",TUBO DE 8" S.A.,5',
                "",
                " ",
                "800000002,NUEVO,,C:\\,7,surplus",
                f"{HOT_CODE}",
            ],
        ),
        ("detalle", "z odd+%.csv", ["codigo_unico", "800000003"]),
        ("cierre", "header only.csv", ["codigo_unico,Año"]),
        ("f12b", "never.csv", [""]),
    ]
    return [
        {
            "fetch_id": fetch_id,
            "dataset": dataset,
            "file_name": file_name,
            "fetched_at": datetime(2026, 6, 1),
            "record_no": 3 * i,
            "record_text": text,
        }
        for fetch_id, (dataset, file_name, texts) in enumerate(attempts)
        for i, text in enumerate(texts)
    ]


def _make_dirty_embeddings(base_vector: list[float]) -> list[dict]:
    vectors = [
        None,
        [],
        [0.0] * len(base_vector),
        [None, *base_vector[1:]],
        [float("nan"), *base_vector[1:]],
        [float("-inf"), *base_vector[1:]],
        [1.0, 2.0],
        [2.0, 4.0],
        [4.0 * x for x in base_vector],
        [1.0],
    ]
    labels = [0, 1, 2, 3, 4, 5, 78, 77, 99, None]
    return [
        {"vec_id": -1 - i, "embedding": vector, "label": label}
        for i, (vector, label) in enumerate(zip(vectors, labels))
    ]
