"""Reference median imputation and price outlier detection per product and brand."""

from itertools import count

from tests.expected import values as v
from tests.expected.repairs import complete, load_marketplace_rows


def group_by_product_and_brand(rows):
    return v.groups(rows, "produto", "marca")


def screened(rows, history=None):
    """Yield all rows in order, with imputed and rounded prices and a rejection reason, if any."""
    statistics = {}
    for key, group in group_by_product_and_brand(
        rows if history is None else history
    ).items():
        prices = v.column(group, "valor")
        if (median := v.median(prices)) is not None:
            statistics[key] = median, v.quartiles(
                [v.otherwise(p, median) for p in prices]
            )
    for row in rows:
        key = row["produto"], row["marca"]
        if key not in statistics:
            yield row | {"reason": "no_product_or_brand" if None in key else "no_price"}
            continue
        median, quartiles = statistics[key]
        price = v.otherwise(row["valor"], median)
        reason = "price_outlier" if v.is_outlier(price, *quartiles) else None
        yield row | {"valor": v.cents(price), "reason": reason}


def impute_group_median(tables):
    rows = load_marketplace_rows(tables)
    medians = {
        key: v.median(v.column(group, "valor"))
        for key, group in group_by_product_and_brand(rows).items()
    }
    for row in rows:
        key = row["produto"], row["marca"]
        price = v.otherwise(row["valor"], medians[key]) if key in medians else None
        yield row | {
            "valor": price,
            "imputed": row["valor"] is None and price is not None,
        }


def iqr_filter(tables):
    for group in group_by_product_and_brand(
        complete(load_marketplace_rows(tables), "valor")
    ).values():
        q1, q3 = v.quartiles(v.column(group, "valor"))
        for row in group:
            if not v.is_outlier(row["valor"], q1, q3):
                yield row | {"q1": q1, "q3": q3}


def clean_prices(tables):
    rows = [
        row | {"imputed": row["valor"] is None} for row in load_marketplace_rows(tables)
    ]
    return [row for row in screened(rows) if not row["reason"]]


def iqr_filter_until_stable(tables):
    for group in group_by_product_and_brand(
        complete(load_marketplace_rows(tables), "valor")
    ).values():
        for iteration in count(1):
            quartiles = v.quartiles(v.column(group, "valor"))
            outliers = [row for row in group if v.is_outlier(row["valor"], *quartiles)]
            if not outliers:
                break
            yield from (row | {"dropped_in_round": iteration} for row in outliers)
            group = [row for row in group if not v.is_outlier(row["valor"], *quartiles)]
        yield from (row | {"dropped_in_round": None} for row in group)


def trailing_price_outliers(tables):
    rows = complete(load_marketplace_rows(tables), "valor", "data")
    rows_with_month = [
        row | {"month": row["data"].year * 12 + row["data"].month} for row in rows
    ]
    by_month = v.groups(rows_with_month, "produto", "marca", "month")
    for (product, brand, month), group in by_month.items():
        prior_months = (
            by_month.get((product, brand, month - lag), []) for lag in (1, 2, 3)
        )
        history = [row["valor"] for month_rows in prior_months for row in month_rows]
        if len(history) < 8:
            continue
        q1, q3 = v.quartiles(history)
        for row in group:
            if v.is_outlier(row["valor"], q1, q3):
                side = "low" if row["valor"] < q1 else "high"
                yield row | {"history": len(history), "q1": q1, "q3": q3, "side": side}
