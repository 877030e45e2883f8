"""Reference data profiling and data quality checks."""

import re
from collections import Counter, defaultdict
from itertools import permutations

from tests.expected import values as v
from tests.expected.repairs import complete, load_marketplace_rows
from tests.expected.snapshots import violations
from tests.expected.standardize import NUMBERS

EXPORT = "purchase_export"


def column_profile(tables):
    for name in v.LINE_COLUMNS[1:]:
        values = v.drop_nulls(v.column(tables[EXPORT], name))
        counts = Counter(values)
        yield {
            "column_name": name,
            "null_values": len(tables[EXPORT]) - len(values),
            "blank_values": sum(not value.strip() for value in values),
            "padded_values": sum(value.strip() not in ("", value) for value in values),
            "distinct_values": len(counts),
            "distinct_folded": len(set(map(v.fold, values))),
            "max_length": max(map(len, values), default=None),
            "top_value": v.top(counts),
            "top_lines": max(counts.values(), default=None),
        }


def value_dictionary(tables):
    for name in ["produto", "marca", "vendedor", "cliente", "pais", "cidade", "estado"]:
        for ordinal, (value, rows) in enumerate(
            v.groups(tables[EXPORT], name).items(), start=1
        ):
            stats = {
                "lines": len(rows),
                "first_line_id": rows[0]["line_id"],
                "ordinal": ordinal,
            }
            yield {"column_name": name, "spelling": value} | stats


@v.null_safe
def pattern(text):
    def mask_char(c):
        return (
            "9"
            if c in "0123456789"
            else "A" if c.isalpha() else " " if c.isspace() else c
        )

    return re.sub(r"([A ])\1+", r"\1", "".join(map(mask_char, text.strip())))


def format_patterns(tables):
    for name, parse in {
        "data": v.day,
        "hora": v.time_of_day,
        "valor": v.money,
        **NUMBERS,
    }.items():
        pattern_rows = (
            {"pattern": pattern(row[name]), "value": row[name]}
            for row in tables[EXPORT]
        )
        for value_pattern, rows in v.groups(pattern_rows, "pattern").items():
            parse_failures = sum(parse(row["value"]) is None for row in rows)
            stats = {
                "lines": len(rows),
                "unreadable": parse_failures,
                "example": rows[0]["value"],
            }
            yield {"column_name": name, "pattern": value_pattern} | stats


def drop_duplicates(tables):
    keyed_rows = (row | {"content": v.content(row)} for row in tables[EXPORT])
    return [
        rows[0] | {"copies": len(rows)}
        for rows in v.groups(keyed_rows, "content").values()
    ]


def near_duplicate_lines(tables):
    keyed_rows = [row | {"content": v.content(row)} for row in tables[EXPORT]]
    rows = v.rewritten(keyed_rows, valor=v.money, quantidade=v.number, produto=v.fold)
    rows_with_product = (row for row in rows if row["produto"])
    for group in v.groups(
        rows_with_product, "id_da_compra", "valor", "quantidade"
    ).values():
        for row in group:
            first_match = next(
                other
                for other in group
                if v.score(other["produto"], row["produto"]) >= 60
            )
            if first_match is not row:
                yield row | {
                    "duplicate_of": first_match["line_id"],
                    "score": v.score(first_match["produto"], row["produto"]),
                    "exact_copy": first_match["content"] == row["content"],
                }


def validate_totals(tables):
    for row in v.rewritten(tables[EXPORT], valor=v.money, **NUMBERS):
        stated = v.cents(row["total"])
        expected = v.total(row["valor"], row["quantidade"], row["frete"])
        if None in (stated, expected):
            difference = None
            verdict = "unverifiable" if expected is None else "missing"
        else:
            difference = v.cents(stated - expected)
            verdict = "ok" if stated == expected else "wrong"
        amounts = {"stated": stated, "expected": expected, "difference": difference}
        yield row | amounts | {"verdict": verdict}


def quality_scorecard(tables):
    defects_by_group = defaultdict(list)
    for row in validate_totals(tables):
        defects = {
            "bad_price": row["valor"] is None,
            "bad_quantity": v.otherwise(row["quantidade"], -1) < 0,
            "bad_fee": v.otherwise(row["frete"], -1) < 0,
            "unknown_status": v.trim(row["status"]) not in v.STATUS_SYNONYMS,
            "wrong_total": row["verdict"] == "wrong",
        }
        seller = v.fold(row["vendedor"]) or ""
        month = v.month(v.day(row["data"]))
        defects_by_group["seller_month", seller, month].append(defects)
        defects_by_group["seller", seller, "*"].append(defects)
        defects_by_group["month", "*", month].append(defects)
        defects_by_group["all", "*", "*"].append(defects)
    for (grain, seller, month), lines in defects_by_group.items():
        valid_count = sum(not any(defects.values()) for defects in lines)
        defect_counts = {name: sum(v.column(lines, name)) for name in lines[0]}
        summary = {
            "grain": grain,
            "seller": seller,
            "sale_month": month,
            "lines": len(lines),
        }
        yield summary | defect_counts | {"sound_share": valid_count / len(lines)}


def purchase_conflicts(tables):
    rows = v.rewritten(tables[EXPORT], status=v.status, cep=v.postal_code)
    for purchase_id, lines in v.groups(rows, "id_da_compra").items():
        for name in [
            "cliente",
            "vendedor",
            "status",
            "pagamento",
            "cep",
            "cidade",
            "estado",
        ]:
            counts = Counter(filter(None, map(v.fold, v.column(lines, name))))
            if len(counts) > 1:
                yield {
                    "id_da_compra": purchase_id,
                    "column_name": name,
                    "distinct_values": len(counts),
                    "majority": v.top(counts),
                    "dissenting_lines": counts.total() - max(counts.values()),
                }


def postal_range_check(tables):
    def has_conflict(row, postal_range, name):
        actual = v.fold(row[name])
        expected = v.fold(postal_range[name])
        return actual and expected and actual != expected

    ranges = sorted(tables["postal_ranges"], key=lambda r: r["cep_to"] - r["cep_from"])
    for row in v.rewritten(tables[EXPORT], cep=v.postal_code):
        matched_range, verdict = {}, "invalid"
        if row["cep"] not in (None, "00000-000") and len(row["cep"]) == 9:
            code = int(v.digits(row["cep"]))
            matched_range = next(
                (r for r in ranges if r["cep_from"] <= code <= r["cep_to"]), {}
            )
            if not matched_range:
                verdict = "unlisted"
            elif has_conflict(row, matched_range, "cidade"):
                verdict = "other_city"
            else:
                verdict = (
                    "other_state"
                    if has_conflict(row, matched_range, "estado")
                    else "ok"
                )
        location = {
            f"listed_{name}": matched_range.get(name) for name in ("cidade", "estado")
        }
        yield row | location | {
            "range_id": matched_range.get("range_id"),
            "verdict": verdict,
        }


def dependency_strength(tables):
    columns = [
        "id_da_compra",
        "produto",
        "marca",
        "vendedor",
        "cep",
        "cidade",
        "estado",
    ]
    for determinant, dependent in permutations(columns, 2):
        rows = complete(tables["marketplace_lines"], determinant, dependent)
        value_counts = [
            Counter(v.column(g, dependent))
            for g in v.groups(rows, determinant).values()
        ]
        violation_count = sum(
            counts.total() - max(counts.values()) for counts in value_counts
        )
        yield {
            "determinant": determinant,
            "dependent": dependent,
            "entries": len(rows),
            "group_count": len(value_counts),
            "conflicting_groups": sum(len(counts) > 1 for counts in value_counts),
            "entries_to_change": violation_count,
            "strength": 1 - violation_count / len(rows) if rows else None,
        }


def dependency_violations(tables):
    return [
        row | {"expected": "|".join(brands)}
        for row, brands in violations(load_marketplace_rows(tables))
    ]


def violation_sample(tables):
    rows = dependency_violations(tables)
    return [row | {"total": len(rows)} for row in rows[:5]]
