"""Reference missing value imputation and repair of inconsistent values."""

from tests.expected import values as v

DEFAULTS = {
    "frete": 0.0,
    "status": "Desconhecido",
    "cep": "00000-000",
    "pagamento": "Não Especificado",
}


def load_marketplace_rows(tables):
    return v.rewritten(
        tables["marketplace_lines"], **dict.fromkeys(v.AMOUNT_COLUMNS, v.finite)
    )


def modes(rows, key, name):
    return {
        value: v.mode(v.column(group, name))
        for value, group in v.groups(rows, key).items()
    }


def filled(rows, defaults):
    return [
        row | {c: v.otherwise(row[c], default) for c, default in defaults.items()}
        for row in rows
    ]


def filled_by_mode(rows, key, name):
    mode_by_key = modes(rows, key, name)
    return [
        row | {name: v.otherwise(row[name], mode_by_key.get(row[key]))} for row in rows
    ]


def filled_by_midpoint(rows, *names):
    return filled(rows, {name: v.midpoint(v.column(rows, name)) for name in names})


def one_seller(rows):
    seller_by_purchase = modes(rows, "id_da_compra", "vendedor")
    return [
        row | {"vendedor": seller_by_purchase.get(row["id_da_compra"])} for row in rows
    ]


def repaired(rows, key, name, absent=(None,)):
    def has_key_and_value(row):
        return row[key] not in absent and row[name] not in absent

    mode_by_key = modes(filter(has_key_and_value, rows), key, name)
    return [
        row | {name: mode_by_key[row[key]]} if has_key_and_value(row) else row
        for row in rows
    ]


def totalled(rows):
    rows = [
        row | {"total": v.total(row["valor"], row["quantidade"], row["frete"])}
        for row in rows
    ]
    return v.rewritten(rows, frete=v.cents)


def clamped(rows):
    clamp_to_zero = v.null_safe(lambda amount: max(amount, 0.0))
    return v.rewritten(
        rows, **dict.fromkeys(["valor", "quantidade", "frete"], clamp_to_zero)
    )


def complete(rows, *names):
    return [row for row in rows if None not in v.content(row, names)]


def drop_null_rows(tables):
    return complete(
        load_marketplace_rows(tables), "vendedor", "valor", "quantidade", "total"
    )


def fill_defaults(tables):
    return filled(load_marketplace_rows(tables), DEFAULTS)


def handle_missing(tables):
    return complete(fill_defaults(tables), "valor", "quantidade", "total")


def clamp_min(tables):
    return clamped(load_marketplace_rows(tables))


def round_money(tables):
    return v.rewritten(
        load_marketplace_rows(tables), valor=v.cents, frete=v.cents, total=v.cents
    )


def recompute_total(tables):
    return totalled(load_marketplace_rows(tables))


def group_mode(tables):
    for city, group in v.groups(load_marketplace_rows(tables), "cidade").items():
        fees = v.drop_nulls(v.column(group, "frete"))
        mode = v.mode(fees)
        yield {
            "cidade": city,
            "frete": mode,
            "votes": fees.count(mode),
            "known_fees": len(fees),
        }


def lookup_fill(tables):
    rows = load_marketplace_rows(tables)
    for old, new in zip(rows, filled_by_mode(rows, "cidade", "frete")):
        yield new | {"filled": old != new}


def fee_fill_cascade(tables):
    rows = load_marketplace_rows(tables)
    groups_by_level = {
        c: v.groups(complete(rows, "frete"), c) for c in ["cep", "cidade", "estado"]
    }
    fallback_fee = v.midpoint(v.column(rows, "frete"))

    def impute_fee(row):
        if row["frete"] is not None:
            return {"source": "given"}
        for level, groups in groups_by_level.items():
            if row[level] and len(groups.get(row[level], [])) >= 3:
                return {
                    "frete": v.mode(v.column(groups[row[level]], "frete")),
                    "source": level,
                }
        return {"frete": fallback_fee, "source": "overall"}

    return [row | impute_fee(row) for row in rows]


def impute_mean_median(tables):
    return filled_by_midpoint(load_marketplace_rows(tables), "valor", "frete")


def overwrite_with_mode(tables):
    return one_seller(load_marketplace_rows(tables))


def repair_dependency(tables):
    rows = load_marketplace_rows(tables)
    for old, new in zip(rows, repaired(rows, "produto", "marca")):
        yield new | {"changed": old != new}


def repair_address_chain(tables):
    rows = load_marketplace_rows(tables)
    city_repaired_rows = repaired(rows, "cep", "cidade", absent=(None, ""))
    for old, new in zip(
        rows, repaired(city_repaired_rows, "cidade", "estado", absent=(None, ""))
    ):
        yield new | {"changed": sum(old[name] != new[name] for name in old)}


def imputation_backtest(tables):
    rules = [
        ("valor", "impute_group_median", ["produto", "marca"], v.median),
        ("valor", "impute_mean_median", [], v.midpoint),
        ("frete", "impute_mean_median", [], v.midpoint),
        ("frete", "lookup_fill", ["cidade"], v.mode),
        ("vendedor", "overwrite_with_mode", ["id_da_compra"], v.mode),
        ("marca", "repair_dependency", ["produto"], v.mode),
    ]
    for name, rule, keys, impute in rules:
        observed_rows, pairs = complete(load_marketplace_rows(tables), name), []
        for row in complete(observed_rows, *keys):
            group = (
                other
                for other in observed_rows
                if v.content(other, keys) == v.content(row, keys)
            )
            imputed = impute([other[name] for other in group if other is not row])
            pairs += [] if imputed is None else [(row[name], imputed)]
        errors = [
            abs(actual - imputed)
            for actual, imputed in pairs
            if name in v.AMOUNT_COLUMNS
        ]
        match_count = (
            sum(error <= 1e-6 for error in errors)
            if errors
            else sum(a == b for a, b in pairs)
        )
        mean_error = sum(errors) / len(errors) if errors else None
        yield name, rule, len(observed_rows), len(
            pairs
        ), match_count, mean_error, v.median(errors)
