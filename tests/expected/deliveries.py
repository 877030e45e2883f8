"""Reference implementations of the CSV jobs.

Files are split into records character by character, then parsed with ``csv.reader`` in strict mode.
"""

import csv

from tests.expected import snapshots
from tests.expected import values as v
from tests.expected.sales import classic

REQUIRED = sorted(set(v.LINE_COLUMNS) - {"data", "hora", "estado", "total"})
NULLS = (
    ",NA,N/A,n/a,#NA,#N/A,#N/A N/A,<NA>,NULL,null,None,NaN,nan,-NaN,-nan,"
    "1.#IND,-1.#IND,1.#QNAN,-1.#QNAN"
).split(",")

csv.field_size_limit(2**30)


def fields(text):
    try:
        return next(csv.reader([text], strict=True))
    except csv.Error:
        return None


def find_record_end(lines, first):
    """Return the exclusive end index of the record at line ``first`` and whether it is malformed.

    A record is malformed if a multiline quoted field is not closed correctly. It is truncated
    after the line on which that field opens.
    """
    state, quote_start_line = "start", first
    for line_index in range(first, len(lines)):
        for character in lines[line_index].removesuffix("\r"):
            if state == "start" and character == '"':
                state, quote_start_line = "quoted", line_index
            elif state in ("quoted", "closed") and character == '"':
                state = "closed" if state == "quoted" else "quoted"
            elif (
                state == "closed" and character != "," and quote_start_line < line_index
            ):
                return quote_start_line + 1, True
            elif state != "quoted":
                state = "start" if character == "," else "plain"
        if state != "quoted":
            return line_index + 1, False
    return quote_start_line + 1, True


def split_records(text):
    """Split a file's text into CSV records.

    After a malformed record, skip lines until a valid record with the header's field count starts.
    """
    lines, records = text.split("\n"), []
    first, header, is_skipping = 0, "", False
    while first < len(lines):
        end, is_malformed = find_record_end(lines, first)
        record = "\n".join(lines[first:end]).removesuffix("\r")
        header = header or record.removeprefix("\ufeff")
        if is_skipping and not 0 < len(fields(record) or []) == len(
            fields(header) or []
        ):
            first += 1
        else:
            records.append(record)
            first, is_skipping = end, is_malformed
    return records


def round_trip_records(tables):
    """Simulate writing the ``csv_records`` table to files and reading it back."""
    file_texts = (
        (name, "\n".join(v.column(rows, "raw_text")))
        for name, rows in v.groups(tables["csv_records"], "file_name").items()
    )
    records = (
        (name, record) for name, text in file_texts for record in split_records(text)
    )
    return {
        "csv_records": [{"file_name": name, "raw_text": text} for name, text in records]
    }


def files(tables):
    for name, rows in sorted(v.groups(tables["csv_records"], "file_name").items()):
        raw_records = list(filter(None, v.column(rows, "raw_text")))
        header = (raw_records and fields(raw_records[0].removeprefix("\ufeff"))) or []
        missing_columns = ",".join(c for c in REQUIRED if c not in header)
        status = (
            "bad_name"
            if not name.endswith(".csv")
            else "bad_header" if missing_columns else "ok"
        )
        valid_records = [
            f
            for f in map(fields, raw_records[1:])
            if f is not None and len(f) <= len(header)
        ]
        counts = {
            "malformed_records": len(raw_records[1:]) - len(valid_records),
            "short_records": sum(len(record) < len(header) for record in valid_records),
        }
        if status != "ok":
            valid_records, counts = [], dict.fromkeys(counts)
        summary = {
            "file_name": name,
            "verdict": status,
            "missing_columns": missing_columns,
        }
        yield summary | counts | {
            "records": len(raw_records[1:])
        }, header, valid_records


def csv_file_validation(tables):
    return [summary for summary, _, _ in files(tables)]


def scan_delivery_rows(tables, columns=v.LINE_COLUMNS):
    for summary, header, records in files(round_trip_records(tables)):
        for record in records:
            raw_row = dict(reversed(list(zip(header, record))))
            row = {
                c: None if raw_row.get(c, "") in NULLS else raw_row[c] for c in columns
            }
            yield {"file_name": summary["file_name"]} | row


def to_export_rows(tables, columns=v.LINE_COLUMNS):
    rows = v.rewritten(scan_delivery_rows(tables, columns), id_da_compra=v.integer)
    return [
        {c: row[c] for c in columns} | {"line_id": index}
        for index, row in enumerate(rows)
    ]


def clean_delivery_rows(tables):
    return classic(to_export_rows(tables)).kept


def clean_delivery_rows_with_extras(tables):
    def to_iso_date(text):
        date_formats = [
            ("ymd", "-"),
            ("ymd", "/"),
            ("dmy", "/"),
            ("dmy", "."),
            ("mdy", "/"),
        ]
        return next(
            (str(parsed) for fmt in date_formats if (parsed := v.day(text, *fmt))), None
        )

    valid_headers = (
        header for summary, header, _ in files(tables) if summary["verdict"] == "ok"
    )
    extra_columns = sorted(
        {name for header in valid_headers for name in header} - set(v.LINE_COLUMNS)
    )
    for row in classic(
        v.rewritten(
            to_export_rows(tables, [*v.LINE_COLUMNS, *extra_columns]), data=to_iso_date
        )
    ).kept:
        extra_entries = (
            f"{name}={v.trim(row[name])}"
            for name in extra_columns
            if row[name] is not None
        )
        yield row | {"extras": "|".join(extra_entries)}


def diff_delivery_rows(tables):
    def normalize_nulls(row):
        return {name: None if value in NULLS else value for name, value in row.items()}

    before, after = (
        [normalize_nulls(row) for row in rows] for rows in snapshots.both(tables)
    )
    keyed_by_line = (
        [row | {"id_da_compra": row["line_id"]} for row in rows]
        for rows in (before, after)
    )
    for diff_row in snapshots.report(*keyed_by_line):
        if diff_row["section"] != "nulls":
            yield diff_row | {"line_id": diff_row["id_da_compra"]}
    for name, old_count, new_count in snapshots.diff_null_counts(before, after):
        yield "nulls", name, None, None, None, old_count - new_count
    yield "columns", "hora", "removed", None, None, None
    yield "columns", "observacao", "added", None, None, None


def control_totals(tables):
    for name, rows in v.groups(scan_delivery_rows(tables), "file_name").items():
        prices = v.drop_nulls(map(v.money, v.column(rows, "valor")))
        dates = v.drop_nulls(map(v.day, v.column(rows, "data")))
        yield {
            "file_name": name,
            "loaded": len(rows),
            "purchases": len(v.groups(rows, "id_da_compra")),
            "priced": len(prices),
            "price_sum": sum(prices),
            "first_date": min(dates, default=None),
            "last_date": max(dates, default=None),
        }


def csv_sink(tables):
    rows = tables["purchase_reexport"]
    return [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]
