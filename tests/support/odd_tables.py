"""Small lending tables with edge-case values. All rows, including the malformed text, are synthetic."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.sources.schemas import TABLE_SCHEMAS, MISSING_DATE_SENTINEL

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}

HOT_APPLICANT_ID = 2**53 + 1

# Category levels that differ only in case, whitespace or Unicode form, or that are special to SQL, CSV or the encoder.
EDGE_CASE_LEVELS = [
    "Shop",
    "shop",
    "Shop ",
    " shop",
    "a.b",
    "a b",
    "a_b",
    "`tick`",
    "it's",
    'say "hi", twice',
    "back\\slash",
    "${spark.app.name}",
    "{x}",
    "café",
    "café",
    "\U0001f3e6",
    "Ａ",
    "MISSING",
    "nan",
    "NA",
    "",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "#note",
    None,
]

_LEVELS = {
    "contract_kind": ["b", "B"],
    "flag_has_car": ["Y"],
    "flag_paperless": [None, "Y", "Y"],
    "flag_has_dwelling": ["MISSING", "N", None],
    "flag_statement_sent": ["A", "A", None],
    "flag_insured": ["\U0001f3e6", "Ａ"],
    "employer_sector": EDGE_CASE_LEVELS,
    "credit_kind": EDGE_CASE_LEVELS[:12],
    "case_note": [None] * 30 + ["x" * 6000, 'see, "notes"\n', ""],
    "credit_active": [
        "Active",
        "Active",
        "Closed",
        "Closed",
        "active",
        "Closed ",
        None,
    ],
    "name_contract_status": [
        "Approved",
        "Approved",
        "Refused",
        "Refused",
        "APPROVED",
        " Refused",
        None,
    ],
    "status": list("CX012345"),
}

_VALID_LINE = "1,2,Closed,Card,local,-10,5.0,-3,0,0,,100.5,0.0,,0.0,7"
_DATA_LINES = [
    _VALID_LINE,
    _VALID_LINE,
    "",
    " ",
    ",",
    "3,4",
    '"5"," 6 ","Act""ive","Payday, short","",-1,NA,"N/A",NaN,nan,NULL,null',
    "7,8, Closed ,Null,none,+5,1.25e4,-0,007, 3 ,.5,5.,-3E-2,+800,1e308,1e-400",
    '9,10,"' + "long, " * 3000 + '","' + '""' * 3000 + '"',
    '11,12,"line\nbreak",\U0001f3e6',
    "9223372036854775807,-9223372036854775808,a,b,c,2147483647",
    "9223372036854775808,1",
    "1,2,a,b,c,2147483648",
    "1,2,a,b,c,1.0",
    "1,2,a,b,c,1e3",
    "1,2,a,b,c,\t1",
    "1,2,a,b,c,1\n",
    "1,2,a,b,c,١",
    *(
        f"1,2,a,b,c,1,{text}"
        for text in ("1e999", "Infinity", "1d", "0x10", ".", "1 000", " NA", " ", "1e")
    ),
    ",2,a,b,c,tbd",
    "NA,2",
    "1",
    _VALID_LINE + ",",
    '1,2,"open',
    '1,2,in"side',
    '1,2,"a"b',
    '1,2, "a"',
    'x,,"',
]


def _random_value(rng: random.Random, column: str, data_type: str):
    if data_type == "string":
        return rng.choice(_LEVELS.get(column, ["one", "two", "three", None]))
    if rng.random() < (
        0.7
        if column in ("own_car_age", "amt_late_fee", "amt_credit_max_overdue")
        else 0.1
    ):
        return rng.choice([None, math.nan]) if data_type == "double" else None
    if column.startswith("ext_source"):
        return rng.choice([0.5, round(rng.random(), 1), rng.random()])
    if rng.random() < 0.25:
        return rng.choice(
            [0, -1, MISSING_DATE_SENTINEL]
            if data_type == "int"
            else [0.0, -0.0, -1.0, float(MISSING_DATE_SENTINEL)]
        )
    return (
        rng.randint(-3000, 40)
        if data_type == "int"
        else round(rng.uniform(-500, 90_000), 2)
    )


def make_rows(rng: random.Random, table: str, partial_rows: list[dict]) -> list[dict]:
    """Return one row per entry in `partial_rows`, filling unspecified columns with random edge-case values."""
    schema = TABLE_SCHEMAS[table]
    return [
        {
            column: _random_value(rng, column, data_type)
            for column, data_type in schema.items()
        }
        | row
        for row in partial_rows
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build tables with a shared train/test id, a hot key in a third of history rows, and orphaned or null foreign keys."""
    rng = random.Random(seed)
    train_ids = [
        HOT_APPLICANT_ID,
        HOT_APPLICANT_ID + 1,
        -5,
        *rng.sample(range(1, 200), 58),
    ]
    test_ids = [train_ids[4], *range(300, 315)]

    def sample_applicant_id() -> int:
        return (
            HOT_APPLICANT_ID
            if rng.random() < 1 / 3
            else rng.choice([*train_ids[:50], *test_ids[:12], 999])
        )

    def make_monthly_rows(table: str, count: int, **overrides) -> list[dict]:
        partial_rows = [
            {
                "sk_id_curr": None if rng.random() < 0.05 else sample_applicant_id(),
                "sk_id_prev": rng.choice([None, *range(1, 9)]),
                **(
                    {"months_balance": rng.choice([-1, -2, -3, None])}
                    if table != "installments_payments"
                    else {}
                ),
                **overrides,
            }
            for _ in range(count)
        ]
        rows = make_rows(rng, table, partial_rows)
        return rows + rows[:10]

    train_rows = [
        {
            "sk_id_curr": key,
            "target": int(i % 4 == 0),
            "device_score": None,
            "district_density": 0.1,
        }
        for i, key in enumerate(train_ids)
    ]
    test_rows = [
        {"sk_id_curr": key, "income_kind": rng.choice(["one", "only in test"])}
        for key in test_ids
    ]
    test_rows[1]["flag_has_car"] = "only in test"
    balance_rows = [
        {"sk_id_bureau": rng.randint(20, 230), "months_balance": -rng.randint(1, 3)}
        for _ in range(500)
    ]
    header = ",".join(TABLE_SCHEMAS["bureau"])
    csv_files = {
        "all.csv": [header, *_DATA_LINES],
        "All.csv": [
            'id,"amount, gross",NA,empty',
            "1,2,x",
            " 2 ,2.5",
            "3,4,5,6,7",
            '4,"5',
        ],
        "header only.csv": [header],
    }
    line_rows = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in csv_files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    line_rows += [
        {"file_name": "no header.csv", "line_no": 3 * n, "line_text": _VALID_LINE}
        for n in range(1, 520)
    ]
    rng.shuffle(line_rows)
    return {
        "application_train": make_rows(rng, "application_train", train_rows),
        "application_test": make_rows(rng, "application_test", test_rows),
        "bureau": make_rows(
            rng,
            "bureau",
            [
                {"sk_id_bureau": n, "sk_id_curr": sample_applicant_id()}
                for n in range(200)
            ],
        ),
        "bureau_balance": make_rows(rng, "bureau_balance", balance_rows),
        "previous_application": make_rows(
            rng,
            "previous_application",
            [
                {"sk_id_prev": n, "sk_id_curr": sample_applicant_id()}
                for n in range(200)
            ],
        ),
        "pos_cash_balance": make_monthly_rows("pos_cash_balance", 300),
        "installments_payments": make_monthly_rows("installments_payments", 300),
        "credit_card_balance": make_monthly_rows(
            "credit_card_balance", 150, amt_limit=49_999
        ),
        "bureau_csv_lines": line_rows,
    }


def write_parquet_file(path: Path, table: str, rows: list[dict]) -> None:
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in TABLE_SCHEMAS[table].items()
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]], files: int = 3) -> str:
    """Write each table as a directory of Parquet part files, so that rows with the same key span multiple tasks."""
    for table, rows in tables.items():
        for part in range(files):
            write_parquet_file(
                data_dir / f"{table}.parquet" / f"part-{part}.parquet",
                table,
                rows[part::files],
            )
    return str(data_dir)
