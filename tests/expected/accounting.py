"""Reference implementations of the cleaning audit and reconciliation reports."""

from collections import Counter, defaultdict

from tests.expected import values as v
from tests.expected.sales import EXPORT, classic, corrected
from tests.expected.standardize import NUMBERS


def clean_sales_quarantine(tables):
    return classic(tables[EXPORT]).dropped


def classify_cell_change(old, new):
    if None in (old, new):
        return "unchanged" if old is new else "filled" if old is None else "lost"
    is_equal = abs(old - new) <= 1e-6 if isinstance(old, float) else old == str(new)
    return "unchanged" if is_equal else "rewritten"


def cleaning_cell_changes(tables):
    raw_by_id = {
        row["line_id"]: row
        for row in v.rewritten(tables[EXPORT], valor=v.money, **NUMBERS)
    }
    clean_rows = classic(tables[EXPORT]).kept
    zero_counts = dict.fromkeys(["unchanged", "rewritten", "filled", "lost"], 0)
    for name in v.LINE_COLUMNS[1:]:
        change_counts = Counter(
            classify_cell_change(raw_by_id[row["line_id"]][name], row[name])
            for row in clean_rows
        )
        yield {"column_name": name, **zero_counts, **change_counts}


def revenue_reconciliation(tables):
    result = classic(tables[EXPORT])
    duplicate_flags = {
        row["line_id"]: row["reason"] == "duplicate" for row in result.dropped
    }
    raw_rows = v.rewritten(tables[EXPORT], data=lambda text: v.month(v.day(text)))
    clean_by_month = v.groups(v.rewritten(result.kept, data=v.month), "data")
    for month, lines in v.groups(raw_rows, "data").items():
        stated_totals = [
            (duplicate_flags.get(row["line_id"]), v.number(row["total"]) or 0.0)
            for row in lines
        ]
        clean_rows = clean_by_month.get(month, [])
        yield {
            "sale_month": month,
            "raw_lines": len(lines),
            "stated_total": sum(amount for _, amount in stated_totals),
            "duplicate_total": sum(
                amount for is_duplicate, amount in stated_totals if is_duplicate
            ),
            "rejected_total": sum(
                amount
                for is_duplicate, amount in stated_totals
                if is_duplicate is False
            ),
            "clean_lines": len(clean_rows),
            "clean_purchases": len(v.groups(clean_rows, "id_da_compra")),
            "clean_total": sum(v.column(clean_rows, "total")),
        }


def profile_differences(tables):
    results = [clean_fn(tables[EXPORT]) for clean_fn in (classic, corrected)]
    reasons_by_profile = [
        {row["line_id"]: row["reason"] for row in result.dropped} for result in results
    ]
    totals_by_profile = [
        {row["line_id"]: row["total"] for row in result.kept} for result in results
    ]
    crosstab = defaultdict(list)
    for line_id in v.column(tables[EXPORT], "line_id"):
        outcome_pair = tuple(
            reasons.get(line_id, "delivered") for reasons in reasons_by_profile
        )
        crosstab[outcome_pair].append(
            [totals.get(line_id) for totals in totals_by_profile]
        )
    for outcome_pair, total_pairs in crosstab.items():
        changed_count = sum(
            None not in pair and pair[0] != pair[1] for pair in total_pairs
        )
        yield *outcome_pair, len(total_pairs), changed_count, *(
            sum(v.drop_nulls(amounts)) for amounts in zip(*total_pairs)
        )
