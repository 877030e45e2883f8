"""Small tables of edge-case test data. All names, addresses and malformed text are synthetic."""

import csv
import io
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.expected.values import AMOUNT_COLUMNS, LINE_COLUMNS

_LONG_NAME = "Kit " + " ".join(f"peça{number}" for number in range(14))

_TEXT_VALUES_BY_COLUMN = {
    "data": [
        "2024-01-05",
        "2024-1-5",
        "2023-12-31",
        "2024-02-29",
        "2024-02-30",
        "05/01/2024",
    ]
    + [
        "1/25/2024",
        "7/7/2024",
        "2024/3/9",
        "9.3.2024",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
    ],
    "hora": [
        "09:05:03",
        "9:5:3",
        "23:59:59",
        "0:0:0",
        "24:00:00",
        "10:00",
        "10:60:00",
        "١٠:٠٠:٠٠",
    ],
    "cliente": [
        "ana souza",
        "ANA SOUZA",
        "Ana Souzza",
        "Ana Sousa",
        "bruno d'ávila",
        "ßeta ǆungla",
    ]
    + [
        'Caio "Cacá", filho',
        "Dora\nLima",
        "Edu\r\nReis",
        "NA",
        "back\\slash\\",
        "İpek ΟΔΟΣ",
    ],
    "produto": ["Notebook"] * 9
    + [
        "Notebok!",
        "NOTEBOOK",
        "Fogão 4²",
        "Foga\u0303o 4",
        "Fogão 6",
        "aaaaa",
        "aaabb",
        "abbbb",
    ]
    + [
        "🔥🔥",
        "- Mesa -",
        "𝒜𝒷𝒸 Mesa",
        _LONG_NAME,
        _LONG_NAME[::-1],
        _LONG_NAME[3:] + " novo",
    ],
    "marca": ["Arbo"] * 5 + ["ARBO", "Belu", "Arb", "Ébano-ltda", "𝒵eta", "ｚeta"],
    "valor": [
        "R$ 12,50",
        "12.50",
        "12,",
        "13",
        "11.995",
        "12.75",
        "R$ -12,00",
        "1.234",
        "-0,001",
    ]
    + ["R$ 1.234,56", "1,234.56", "1.234.567", "1e3", "9999", "abc", ".", "9" * 400],
    "quantidade": ["1"] * 7
    + ["2", "003", "-2", "0", ".5", "1e1", "1,5", "2f", "inf", "1e999"],
    "frete": [
        "10",
        "10.0",
        "0",
        "-0",
        "7.125",
        "1.015",
        "-5",
        "+20",
        "grátis",
        "NaN",
        "0x2",
    ],
    "total": ["22.5", "22.50", "23", "12.5", "-3", "22.505", "R$ 22,50"],
    "status": [
        "PC",
        "pc",
        "Pago",
        "Entg",
        "Entregue",
        "ENTREGUE",
        "Sep",
        "AP",
        "Transp",
        "nan",
    ],
    "pagamento": ["pix", "PIX", "cartão de crédito", "1ªvia", "\u200bboleto"],
    "vendedor": ["joão", "João", "maria", "Zé-luís", "Ávila", "*"],
    "cep": ["01310-100"] * 4
    + ["1310100", "01.310-100", "50000-000", "99999999", "123456789", "s/n"],
    "cidade": ["são paulo", "São Paulo", "Sao Paulo", "Recife", "Recfe", "X"],
    "estado": ["SP", "sp", "PE", "S.P."],
    "pais": ["Brasil", "BRASIL", "BR"],
}
_PADDING = [""] * 12 + [" ", "\t", "\xa0", "\u2003", "\x1f", "\x85"]
_NUMBERS = [10.0] * 4 + [
    10.5,
    11.0,
    12.0,
    9.995,
    1.015,
    0.545,
    14.0,
    19.0,
    40.0,
    300.0,
    1e12,
]
_EDGE_CASE_NUMBERS = [None, None, math.nan, math.inf, -math.inf, 0.0, -0.0, -5.0]

_RAW_LINE_FIELDS = [
    ("id_da_compra", pa.int64()),
    *((name, pa.string()) for name in LINE_COLUMNS[1:]),
]
_UTC_TIMESTAMP = pa.timestamp("us", tz="UTC")
_PURCHASE_ATTRIBUTE_COLUMNS = [
    "status",
    "pagamento",
    "vendedor",
    "cep",
    "cidade",
    "estado",
]

SCHEMAS = {
    "purchase_export": [("line_id", pa.int64()), *_RAW_LINE_FIELDS],
    "purchase_reexport": [
        ("line_id", pa.int64()),
        *(field for field in _RAW_LINE_FIELDS if field[0] != "hora"),
        ("observacao", pa.string()),
    ],
    "marketplace_lines": [
        ("entry_id", pa.int64()),
        ("id_da_compra", pa.int64()),
        ("data", pa.date32()),
        ("produto", pa.string()),
        ("marca", pa.string()),
        *((name, pa.float64()) for name in AMOUNT_COLUMNS),
        *((name, pa.string()) for name in _PURCHASE_ATTRIBUTE_COLUMNS),
    ],
    "purchase_feed": [
        ("message_id", pa.int64()),
        ("line_id", pa.int64()),
        ("changed_at", _UTC_TIMESTAMP),
        ("received_at", _UTC_TIMESTAMP),
        ("is_deleted", pa.bool_()),
        *_RAW_LINE_FIELDS,
    ],
    "csv_records": [
        ("record_id", pa.int64()),
        ("file_name", pa.string()),
        ("raw_text", pa.string()),
    ],
    "name_pairs": [
        ("pair_id", pa.int64()),
        ("name_a", pa.string()),
        ("name_b", pa.string()),
        ("same_product", pa.bool_()),
        ("reviewed_on", pa.date32()),
    ],
    "postal_ranges": [
        ("range_id", pa.int64()),
        ("cep_from", pa.int32()),
        ("cep_to", pa.int32()),
        ("cidade", pa.string()),
        ("estado", pa.string()),
    ],
    "value_synonyms": [
        ("rule_id", pa.int64()),
        ("field_name", pa.string()),
        ("spelling", pa.string()),
        ("preferred", pa.string()),
    ],
}


def write_rows(path, table_name, rows):
    """Write dicts or tuples as one Parquet file with the schema of the named table."""
    schema = pa.schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, **tables):
    """Write one Parquet file per table to ``folder``. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(Path(folder, f"{name}.parquet"), name, tables.get(name, []))
    return str(folder)


def write_files(folder, records):
    """Reconstruct the source files in ``folder`` from csv_records rows."""
    lines_by_file = {}
    for record in records:
        lines_by_file.setdefault(record["file_name"], []).append(record["raw_text"])
    for name, lines in lines_by_file.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\n".join(lines).encode())
    return str(folder)


def generate_edge_case_tables(seed=0):
    """Generate all tables with rows in random order.

    The data is skewed: one purchase and one product each account for about a third of all lines.
    """
    rng = random.Random(seed)
    export = [_generate_line(rng) for _ in range(360)]
    export += [rng.choice(export[:5]) for _ in range(20)]
    export += [
        rng.choice(export) | {"produto": _generate_text(rng, "produto")}
        for _ in range(60)
    ]
    export = [line | {"line_id": index * 7 - 50} for index, line in enumerate(export)]
    tables = {
        "purchase_export": export,
        "purchase_reexport": _generate_reexport(rng, export),
        "marketplace_lines": [
            _generate_marketplace_line(rng, index) for index in range(600)
        ],
        "purchase_feed": _generate_feed(rng),
        "csv_records": _generate_csv_records(rng),
        "name_pairs": [_generate_name_pair(rng, index) for index in range(80)],
        "postal_ranges": [
            (1, 1_000_000, 5_999_999, "São Paulo", "SP"),
            (2, 1_310_100, 1_310_100, " SÃO PAULO", None),
            (3, 1_310_100, 1_310_100, "Osasco", "SP"),
            (4, 49_999_990, 50_000_000, "Recife", "PE"),
            (5, 50_000_000, 50_000_010, "Olinda", "PE"),
            (6, 60_000_000, 50_000_000, "Backwards", ""),
            (7, -(2**31), 5, "", ""),
        ],
        "value_synonyms": [
            (1, "pais", "BR", "Brazil"),
            (2, "pais", "BR", "BRASIL"),
            (3, "pais", "BR", None),
            (4, "pais", "BRASIL", "Brasil"),
            (5, "estado", "S.P.", "SP"),
            (6, "estado", " sp", "SP"),
            (7, "cidade", "", "Unknown"),
            (8, "marca", "Arbo", "Arbo"),
            (9, "status", "PIX", "Paid"),
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _generate_text(rng, column):
    if rng.random() < 0.1:
        return rng.choice([None, None, "", " \xa0"])
    return (
        rng.choice(_PADDING)
        + rng.choice(_TEXT_VALUES_BY_COLUMN[column])
        + rng.choice(_PADDING)
    )


def _generate_purchase_id(rng):
    return rng.choice(
        [0, 0, 0, None, 2**62, *(rng.randrange(-3, 90) for _ in range(4))]
    )


def _generate_line(rng):
    return {"id_da_compra": _generate_purchase_id(rng)} | {
        name: _generate_text(rng, name) for name in LINE_COLUMNS[1:]
    }


def _generate_reexport(rng, export):
    notes = [None, None, "", " note ", 'a,"b"\\"\r\n\rc\n', "\rx", "#1", "\ufeffx", '"']
    notes.append("é\n" * 6000)
    retained_rows = [row for row in export if (row["id_da_compra"] or 0) % 4 != 1]
    inserted_rows = [
        _generate_line(rng) | {"line_id": 10_000 + index} for index in range(30)
    ]
    updates = (
        {
            name: _generate_line(rng)[name]
            for name in rng.sample(LINE_COLUMNS, rng.randrange(3))
        }
        for _ in retained_rows
    )
    updated_rows = [row | update for row, update in zip(retained_rows, updates)]
    return [
        row | {"observacao": rng.choice(notes)} for row in updated_rows + inserted_rows
    ]


def _generate_marketplace_line(rng, entry_id):
    text_fields = {
        name: rng.choice([None, "", *_TEXT_VALUES_BY_COLUMN[name][:12]])
        for name in ["produto", "marca", *_PURCHASE_ATTRIBUTE_COLUMNS]
    }
    amounts = {
        name: rng.choice(_NUMBERS * 2 + _EDGE_CASE_NUMBERS) for name in AMOUNT_COLUMNS
    }
    if text_fields["cidade"] == "X":
        amounts["frete"] = None
    if entry_id % 3 == 0:
        amounts["valor"] = rng.lognormvariate(2.4, 0.8)
    purchase_date = rng.choice(
        [None, *(date(2024, 7, 1) + timedelta(rng.randrange(240)) for _ in range(9))]
    )
    return (
        {
            "entry_id": entry_id,
            "id_da_compra": _generate_purchase_id(rng),
            "data": purchase_date,
        }
        | text_fields
        | amounts
    )


def _generate_feed(rng):
    messages = []
    payloads = [_generate_line(rng) for _ in range(90)] + [
        _generate_line(rng) | {"produto": "Notebooks"}
    ] * 3
    for message_id in rng.sample(range(1000), 220):
        changed_at = datetime(2025, 1, 1, tzinfo=UTC) + timedelta(
            minutes=30 * rng.randrange(12)
        )
        delay_seconds = rng.choice([0, -5, 1, 3600, 3600.000001, 9 * 86400])
        is_deleted = rng.random() < 0.15
        messages.append(
            ({} if is_deleted and rng.random() < 0.8 else rng.choice(payloads))
            | {
                "message_id": message_id,
                "line_id": rng.choice(
                    [6, rng.randrange(60) * 7 - 50, 20_000 + rng.randrange(25)]
                ),
                "changed_at": None if rng.random() < 0.1 else changed_at,
                "received_at": changed_at + timedelta(seconds=delay_seconds),
                "is_deleted": is_deleted,
            }
        )
    return messages + rng.choices(messages, k=40)


def _record(fields, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_csv_records(rng):
    def generate_csv(header, row_count, quoting=csv.QUOTE_MINIMAL):
        rows = [
            [_generate_line(rng).get(name, "NULL") for name in header]
            for _ in range(row_count)
        ]
        return [_record(fields, quoting) for fields in [header, *rows]]

    valid = generate_csv(LINE_COLUMNS, 60)
    malformed = [
        "",
        valid[0],
        "7,2024-01-05",
        " ",
        valid[1] + ",",
        '7,"x"y,z',
        '7,"x\ny"z,z',
    ]
    malformed += ['8,,,"\n",Mesa', '8,,,"\n\n""a"",b\n",Mesa', '9,,,"a\nb","c\nd"']
    malformed += ['7,27",x', '9,,,"never closed']
    files = {
        "a.csv": valid[:30] + malformed + ['9,"then a whole one"'] + valid[30:],
        "b reordered+é%20.csv": [
            "",
            *generate_csv(sorted(LINE_COLUMNS), 30, csv.QUOTE_ALL),
        ],
        "B.csv": [
            "\ufeff" + valid[0],
            *valid[1:9],
            '9,2024-01-05,10:00:00,"broken,\noff',
        ],
        "more/a.csv": generate_csv(
            [*LINE_COLUMNS[:2], *LINE_COLUMNS[3:], "cupom", "marca"], 20
        ),
        "header only.csv": generate_csv(LINE_COLUMNS, 0),
        "blank.csv": ["", "", ""],
        "no_brand.csv": generate_csv(
            [name for name in LINE_COLUMNS if name != "marca"], 3
        ),
        "semicolons.csv": [";".join(LINE_COLUMNS), "1;2;3"],
        "upper.CSV": generate_csv(LINE_COLUMNS, 3),
        "not really packed.csv.gz": valid[:3],
    }
    records = [(name, text) for name, texts in files.items() for text in texts]
    return [(index * 2, name, text) for index, (name, text) in enumerate(records)]


def _generate_name_pair(rng, pair_id):
    label = rng.choice([True, False, None])
    reviewed_on = rng.choice(
        [None, date(2024, 3, 1), date(2024, 9, 30), date(2024, 10, 1)]
    )
    return (
        pair_id,
        _generate_text(rng, "produto"),
        _generate_text(rng, "produto"),
        label,
        reviewed_on,
    )
