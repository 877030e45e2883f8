"""Reference implementation of the end-to-end sales cleaning pipeline."""

from tests.expected import repairs
from tests.expected import values as v
from tests.expected.names import merge
from tests.expected.prices import screened
from tests.expected.snapshots import report
from tests.expected.standardize import NUMBERS

EXPORT = "purchase_export"
TITLES = dict.fromkeys(v.TITLE_CASE_COLUMNS, v.title)


class CleaningResult:
    """Track retained and dropped rows across the cleaning steps."""

    def __init__(self, raw):
        self.kept = v.rewritten(
            v.trim_rows(raw), status=v.status, produto=v.strip_special
        )
        self.dropped = []

    def then(self, step, *args, **rules):
        self.kept = list(step(self.kept, *args, **rules))
        return self

    def drop(self, find_reason):
        tagged_rows = [
            row | {"reason": find_reason(row), "duplicate_of": None}
            for row in self.kept
        ]
        self.kept = [row for row in tagged_rows if not row["reason"]]
        self.dropped += [row for row in tagged_rows if row["reason"]]
        return self

    def drop_repeats(self):
        first_by_key = {}
        for row in self.kept:
            first = first_by_key.setdefault(
                v.content(row, sorted(row.keys() - {"line_id"})), row
            )
            if first is not row:
                self.dropped.append(
                    row | {"reason": "duplicate", "duplicate_of": first["line_id"]}
                )
        self.kept = list(first_by_key.values())
        return self


def merged_products(rows):
    _, mapping = merge(v.column(rows, "produto"), 60)
    return v.rewritten(rows, produto=mapping.get)


def typed(rows):
    datetime_parsers = (
        {"data": v.day, "hora": v.time_of_day} if rows and "hora" in rows[0] else {}
    )
    return v.rewritten(rows, **NUMBERS, **datetime_parsers, cep=v.postal_code)


def incompleteness(row):
    if row["vendedor"] is None:
        return "no_seller"
    return (
        "no_amount" if None in (row["valor"], row["quantidade"], row["total"]) else None
    )


def classic(raw):
    return (
        CleaningResult(raw)
        .then(merged_products)
        .then(v.rewritten, valor=v.money, **TITLES)
        .then(repairs.one_seller)
        .then(screened)
        .drop(lambda row: row["reason"])
        .then(typed)
        .then(repairs.filled_by_midpoint, "frete")
        .then(repairs.totalled)
        .drop(incompleteness)
        .then(repairs.filled, dict.fromkeys(["status", "cep", "pagamento"], "nan"))
        .then(repairs.clamped)
        .then(repairs.repaired, "produto", "marca")
        .drop_repeats()
    )


def corrected(raw):
    return (
        CleaningResult(raw)
        .then(v.rewritten, valor=v.signed_money, **TITLES)
        .then(merged_products)
        .then(repairs.filled_by_mode, "id_da_compra", "vendedor")
        .then(repairs.repaired, "produto", "marca")
        .then(screened)
        .drop(
            lambda row: (
                None if row["reason"] == "no_product_or_brand" else row["reason"]
            )
        )
        .then(typed)
        .then(repairs.filled_by_mode, "cidade", "frete")
        .then(repairs.filled_by_midpoint, "valor", "frete")
        .then(v.rewritten, valor=v.cents, frete=v.cents)
        .then(repairs.clamped)
        .then(repairs.totalled)
        .drop(incompleteness)
        .then(repairs.filled, repairs.DEFAULTS)
        .drop_repeats()
    )


def clean_sales(tables):
    return classic(tables[EXPORT]).kept


def clean_sales_corrected(tables):
    return corrected(tables[EXPORT]).kept


def clean_sales_drifted_schema(tables):
    return classic(tables["purchase_reexport"]).kept


def clean_sales_report(tables):
    return report(tables[EXPORT], clean_sales(tables))
