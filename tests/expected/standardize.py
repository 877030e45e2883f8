"""Reference row-level standardization."""

from collections import Counter

from tests.expected import values as v

EXPORT = "purchase_export"
NUMBERS = dict.fromkeys(["quantidade", "frete", "total"], v.number)


def standardize_rows(rows):
    rows = v.rewritten(
        v.trim_rows(rows), status=v.status, produto=v.strip_special, valor=v.money
    )
    rows = v.rewritten(rows, **dict.fromkeys(v.TITLE_CASE_COLUMNS, v.title), **NUMBERS)
    return v.rewritten(rows, data=v.day, hora=v.time_of_day, cep=v.postal_code)


def standardize_lines(tables):
    for raw, row in zip(tables[EXPORT], standardize_rows(tables[EXPORT])):
        unparsed_columns = (
            c
            for c in ["data", "hora", *v.AMOUNT_COLUMNS]
            if raw[c] is not None and row[c] is None
        )
        yield row | {"unreadable": ",".join(unparsed_columns)}


def trim_strings(tables):
    return v.trim_rows(tables[EXPORT])


def map_synonyms(tables):
    rows = [
        row | {"recognised": v.trim(row["status"]) in v.STATUS_SYNONYMS}
        for row in tables[EXPORT]
    ]
    return v.rewritten(rows, status=v.status)


def map_synonyms_from_table(tables):
    rules = {
        (rule["field_name"], rule["spelling"]): rule["preferred"]
        for rule in sorted(tables["value_synonyms"], key=lambda rule: rule["rule_id"])
        if rule["preferred"] is not None
    }
    for row in tables[EXPORT]:
        keys = (
            (c, v.trim(row[c]))
            for c in ["pagamento", "pais", "estado", "marca", "cidade"]
        )
        replacements = {key[0]: rules[key] for key in keys if key in rules}
        yield row | replacements | {"replaced": len(replacements)}


def propose_column_synonyms(rows, name):
    grouped_values = (
        v.column(group, name) for group in v.groups(rows, "id_da_compra").values()
    )
    grouped_values = (
        list(filter(None, map(v.trim, values))) for values in grouped_values
    )
    purchases = [set(spellings) for spellings in grouped_values if len(spellings) >= 2]
    support = Counter(spelling for purchase in purchases for spelling in purchase)
    for spelling, count in support.items():
        cooccurrences = Counter(
            other
            for purchase in purchases
            if spelling in purchase
            for other in purchase
        )
        ranked = sorted(
            (-cooccurrences[s], -support[s], s)
            for s in cooccurrences
            if support[s] > count
        )
        if ranked and (pair_count := -ranked[0][0]) >= 3 and 2 * pair_count > count:
            yield name, spelling, ranked[0][2], count, pair_count


def discover_synonyms(tables):
    resolved_rules = (
        rule for rule in tables["value_synonyms"] if rule["preferred"] is not None
    )
    rules = {
        (rule["field_name"], rule["spelling"]): rule["preferred"]
        for rule in resolved_rules
    }
    for name in ["status", "pagamento", "cidade", "estado", "pais"]:
        for proposal in propose_column_synonyms(tables[EXPORT], name):
            verdicts = {None: "new", proposal[2]: "known"}
            yield *proposal, verdicts.get(rules.get(proposal[:2]), "conflict")


def strip_special(tables):
    return v.rewritten(tables[EXPORT], produto=v.strip_special)


def title_case(tables):
    return v.rewritten(tables[EXPORT], **dict.fromkeys(v.TITLE_CASE_COLUMNS, v.title))


def parse_money(tables):
    return v.rewritten(tables[EXPORT], valor=v.money)


def parse_money_signed(tables):
    return v.rewritten(tables[EXPORT], valor=v.signed_money)


def coerce_numeric(tables):
    return v.rewritten(tables[EXPORT], **NUMBERS)


def parse_date_time(tables):
    return v.rewritten(tables[EXPORT], data=v.day, hora=v.time_of_day)


parse_date = parse_time = parse_date_time


def parse_mixed_dates(tables):
    date_formats = [
        ("ymd", "-"),
        ("ymd", "/"),
        ("dmy", "/"),
        ("dmy", "."),
        ("mdy", "/"),
    ]
    for row in tables[EXPORT]:
        dates = [v.day(row["data"], *date_format) for date_format in date_formats]
        first_match = next(filter(None, dates), None)
        format_number = dates.index(first_match) + 1 if first_match else None
        yield row | {
            "data": first_match,
            "layout": format_number,
            "ambiguous": len(set(v.drop_nulls(dates))) > 1,
        }


def format_postal_code(tables):
    return v.rewritten(tables[EXPORT], cep=v.postal_code)


def enforce_schema(tables):
    string_rules = dict.fromkeys(
        ["status", "cep", "pagamento"], lambda t: v.otherwise(v.trim(t), "nan")
    )
    return v.rewritten(tables[EXPORT], valor=v.number, **NUMBERS, **string_rules)


def upper_headers(tables):
    return [
        {name.upper(): value for name, value in row.items()} for row in tables[EXPORT]
    ]
