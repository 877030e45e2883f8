"""Reference implementations of the jobs that apply the change feed."""

from tests.expected import values as v
from tests.expected.sales import EXPORT, classic
from tests.expected.snapshots import both, report


def messages(tables):
    """Return the deduplicated messages with their event time, oldest first."""
    messages_by_id = {
        row["message_id"]: row | {"time": row["changed_at"] or row["received_at"]}
        for row in tables["purchase_feed"]
    }
    return sorted(
        messages_by_id.values(), key=lambda row: (row["time"], row["message_id"])
    )


def replay_feed(tables, start=()):
    lines_by_id = {row["line_id"]: row | {"message_id": None} for row in start}
    for message in messages(tables):
        if message["is_deleted"]:
            lines_by_id.pop(message["line_id"], None)
        else:
            lines_by_id[message["line_id"]] = message
    return [lines_by_id[line_id] for line_id in sorted(lines_by_id)]


def merge_corrections(tables):
    return replay_feed(tables, start=tables[EXPORT])


def snapshot_history(tables):
    (export, reexport), corrected = both(tables), merge_corrections(tables)
    yield from (
        diff_row | {"snapshot": "corrected"} for diff_row in report(export, corrected)
    )
    yield from (
        diff_row | {"snapshot": "reexport"} for diff_row in report(corrected, reexport)
    )


def clean_sales_refresh(tables):
    merged = [
        {c: row[c] for c in ["line_id", *v.LINE_COLUMNS]}
        for row in merge_corrections(tables)
    ]
    old_rows, new_rows = (
        set(map(v.content, classic(raw_rows).kept))
        for raw_rows in (tables[EXPORT], merged)
    )
    for change_type, rows in {
        "delete": old_rows - new_rows,
        "insert": new_rows - old_rows,
    }.items():
        yield from (dict(zip(v.LINE_COLUMNS, row), change=change_type) for row in rows)
