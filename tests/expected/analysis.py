"""Reference implementations of purchase-level aggregation and monthly distribution drift."""

from datetime import date, timedelta

from tests.expected import values as v
from tests.expected.sales import clean_sales
from tests.expected.standardize import standardize_rows

AMOUNTS = ["valor", "quantidade", "frete", "total"]
TEXTS = ["produto", "marca", "status", "pagamento", "vendedor", "cidade", "estado"]


def consolidate_purchases(tables):
    for purchase_id, rows in v.groups(clean_sales(tables), "id_da_compra").items():
        first_date = min(v.drop_nulls(v.column(rows, "data")), default=None)
        times = v.drop_nulls(
            row["hora"] for row in rows if first_date and row["data"] == first_date
        )
        result = {
            "id_da_compra": purchase_id,
            "data": first_date,
            "hora": min(times, default=None),
        }
        result |= {
            "vendedor": rows[0]["vendedor"],
            "lines": len(rows),
            "disputed": False,
        }
        result |= {name: sum(v.column(rows, name)) for name in AMOUNTS[1:]}
        for columns in (
            ["cliente"],
            ["status"],
            ["pagamento"],
            ["cep", "cidade", "estado"],
        ):
            candidates = (v.content(row, columns) for row in rows)
            valid_values = [
                values
                for values in candidates
                if not {None, "", "nan", "00000-000"} & set(values)
            ]
            result |= zip(columns, v.mode(valid_values) or [None] * len(columns))
            result["disputed"] |= len(set(valid_values)) > 1
        yield result | {"products": len(set(v.column(rows, "produto")))}


def distance(name, current, previous):
    def proportion_diff(predicate):
        return abs(
            sum(map(predicate, current)) / len(current)
            - sum(map(predicate, previous)) / len(previous)
        )

    if not current or not previous:
        return None
    if name in AMOUNTS:
        return max(proportion_diff(value.__ge__) for value in {*current, *previous})
    return sum(proportion_diff(value.__eq__) for value in {*current, *previous}) / 2


def monthly_drift(tables):
    dated_rows = (
        row for row in standardize_rows(tables["purchase_export"]) if row["data"]
    )
    rows_by_month = v.groups(
        (row | {"first": row["data"].replace(day=1)} for row in dated_rows), "first"
    )
    for month_start, rows in rows_by_month.items():
        previous_rows = month_start > date.min and rows_by_month.get(
            (month_start - timedelta(days=1)).replace(day=1)
        )
        for name in AMOUNTS + TEXTS if previous_rows else []:
            current, previous = (
                v.drop_nulls(v.column(lines, name)) for lines in (rows, previous_rows)
            )
            counts = (len(rows), len(previous_rows), len(current), len(previous))
            yield month_start.isoformat()[:7], name, *counts, distance(
                name, current, previous
            )
