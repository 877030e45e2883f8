"""Expected streaming results, computed from the full feed as a single batch."""

from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

from tests.expected import repairs, sales
from tests.expected import values as v
from tests.expected.ledger import messages, replay_feed
from tests.expected.names import extend_name_dictionary
from tests.expected.prices import group_by_product_and_brand, screened
from tests.expected.repairs import complete
from tests.expected.standardize import NUMBERS, standardize_rows

EXPORT = "purchase_export"


def changes(tables):
    return [message for message in messages(tables) if not message["is_deleted"]]


def stream_standardize(tables):
    for row in standardize_rows(changes(tables)):
        null_columns = (
            c
            for c in ["id_da_compra", "produto", "marca", "quantidade"]
            if row[c] is None
        )
        yield row | {"problem": next(null_columns, None)}


def stream_price_screen(tables):
    rules = {"produto": v.fold, "marca": v.fold, "valor": v.money}
    priced_rows = complete(v.rewritten(tables[EXPORT], **rules), "valor")
    price_stats = {
        key: (v.median(v.column(group, "valor")), v.quartiles(v.column(group, "valor")))
        for key, group in group_by_product_and_brand(priced_rows).items()
    }
    for row in v.rewritten(changes(tables), **rules):
        median, quartiles = price_stats.get(
            (row["produto"], row["marca"]), (None, None)
        )
        if median is None:
            yield row | {"verdict": "no_history"}
        elif row["valor"] is None:
            yield row | {"verdict": "imputed", "valor": median}
        else:
            yield row | {
                "verdict": "outlier" if v.is_outlier(row["valor"], *quartiles) else "ok"
            }


def stream_drop_duplicates(tables):
    incoming, existing = (
        set(map(v.content, v.trim_rows(r))) for r in (changes(tables), tables[EXPORT])
    )
    return [dict(zip(v.LINE_COLUMNS, row)) for row in incoming - existing]


def stream_upsert_lines(tables):
    for row in v.rewritten(
        v.trim_rows(replay_feed(tables)), status=v.status, valor=v.money, **NUMBERS
    ):
        yield row | {"total": v.total(row["valor"], row["quantidade"], row["frete"])}


def stream_seller_mode(tables):
    for purchase_id, lines in v.groups(replay_feed(tables), "id_da_compra").items():
        sellers = v.drop_nulls(map(v.title, v.column(lines, "vendedor")))
        seller_mode = {
            "vendedor": v.mode(sellers),
            "votes": sellers.count(v.mode(sellers)),
        }
        yield {"id_da_compra": purchase_id, "lines": len(lines)} | seller_mode


def stream_quality_windows(tables):
    hourly_windows = defaultdict(list)
    for row in messages(tables):
        hourly_windows[row["time"].replace(minute=0, second=0, microsecond=0)].append(
            row
        )
    for window_start, rows in hourly_windows.items():
        upserts = [row for row in rows if not row["is_deleted"]]
        yield {
            "window_start": window_start,
            "messages": len(rows),
            "late": sum(
                row["received_at"] - row["time"] > timedelta(hours=1) for row in rows
            ),
            "deletions": len(rows) - len(upserts),
            "bad_price": sum(v.money(row["valor"]) is None for row in upserts),
            "bad_fee": sum(v.number(row["frete"]) is None for row in upserts),
            "no_seller": sum(not v.trim(row["vendedor"]) for row in upserts),
        }


def stream_status_transitions(tables):
    line_ids_by_transition = defaultdict(list)
    for line_id, versions in v.groups(changes(tables), "line_id").items():
        statuses = (v.title(v.status(v.trim(row["status"]))) for row in versions)
        for old, new in pairwise(filter(None, statuses)):
            if old != new:
                line_ids_by_transition[old, new].append(line_id)
    for (old, new), line_ids in line_ids_by_transition.items():
        counts = {"transitions": len(line_ids), "lines": len(set(line_ids))}
        yield {"old_status": old, "new_status": new} | counts


def stream_clean_sales(tables):
    name_mapping = {
        entry["name"]: entry["canonical"] for entry in extend_name_dictionary(tables)
    }

    def preprocess(raw):
        result = sales.CleaningResult(raw).then(v.rewritten, produto=name_mapping.get)
        return result.then(v.rewritten, valor=v.money, **sales.TITLES).then(sales.typed)

    history = preprocess(tables[EXPORT]).kept
    default_fee = v.midpoint(
        [row["frete"] for row in screened(history) if not row["reason"]]
    )
    brands = {row["produto"]: row["marca"] for row in sales.clean_sales(tables)}
    current_rows = sorted(replay_feed(tables), key=lambda row: row["line_id"])
    return (
        preprocess(
            [
                {name: row[name] for name in ("line_id", *v.LINE_COLUMNS)}
                for row in current_rows
            ]
        )
        .then(repairs.one_seller)
        .then(screened, history)
        .drop(lambda row: None if row["reason"] == "no_price" else row["reason"])
        .then(repairs.filled, {"frete": default_fee})
        .then(repairs.totalled)
        .drop(sales.incompleteness)
        .then(repairs.filled, dict.fromkeys(["status", "cep", "pagamento"], "nan"))
        .then(repairs.clamped)
        .then(
            lambda rows: (
                r | {"marca": brands.get(r["produto"], r["marca"])} for r in rows
            )
        )
        .drop_repeats()
        .kept
    )
