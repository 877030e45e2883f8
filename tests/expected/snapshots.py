"""Reference diffs between two snapshots."""

from collections import Counter
from itertools import product

from tests.expected import values as v
from tests.expected.repairs import complete

KEY = "id_da_compra"


def both(tables):
    return tables["purchase_export"], tables["purchase_reexport"]


def get_common_columns(before, after):
    return [
        name
        for name in v.LINE_COLUMNS
        if all(name in rows[0] for rows in (before, after) if rows)
    ]


def count_unmatched_keys(rows, other):
    other_keys = set(v.column(other, KEY))
    return Counter(
        key for key in v.drop_nulls(v.column(rows, KEY)) if key not in other_keys
    )


def diff_null_counts(before, after):
    for name in get_common_columns(before, after):
        old, new = (v.column(rows, name).count(None) for rows in (before, after))
        if old != new:
            yield name, old, new


def transitions(before, after):
    old = v.groups(before, KEY)
    new = v.groups(after, KEY)
    pairs = (
        pair
        for key in old.keys() & new.keys()
        for pair in product(v.column(old[key], "status"), v.column(new[key], "status"))
    )
    return Counter(pair for pair in pairs if None not in pair and pair[0] != pair[1])


def violations(rows):
    """Yield product-to-brand violations in row order, each with its sorted accepted brands."""
    accepted_brands = {}
    for name, group in v.groups(rows, "produto").items():
        counts = Counter(v.drop_nulls(v.column(group, "marca")))
        accepted_brands[name] = sorted(
            b for b in counts if counts[b] == max(counts.values())
        )
    for row in complete(rows, "produto", "marca"):
        if row["marca"] not in accepted_brands[row["produto"]]:
            yield row, accepted_brands[row["produto"]]


def report(before, after):
    def make_row(section, item=None, n=None, **overrides):
        defaults = dict.fromkeys(["detail", "expected", KEY])
        return defaults | {"section": section, "item": item, "n": n} | overrides

    removed_keys = sorted(count_unmatched_keys(before, after))
    brand_violations = list(violations(after))
    yield make_row("rows", "before", len(before))
    yield make_row("rows", "after", len(after))
    yield make_row("keys", "added", len(count_unmatched_keys(after, before)))
    yield make_row("keys", "removed", len(removed_keys))
    yield from (
        make_row("removed_sample", id_da_compra=key) for key in removed_keys[:10]
    )
    yield from (
        make_row("nulls", name, old - new)
        for name, old, new in diff_null_counts(before, after)
    )
    for (old, new), n in transitions(before, after).items():
        yield make_row("status", old, n, detail=new)
    yield make_row("brands", "violations", len(brand_violations))
    for row, accepted_brands in brand_violations[:5]:
        fields = {"detail": row["marca"], "expected": accepted_brands[0], KEY: row[KEY]}
        yield make_row("brand_sample", row["produto"], **fields)


def change_report(tables):
    return report(*both(tables))


def row_counts(tables):
    return [dict(zip(["rows_before", "rows_after"], map(len, both(tables))))]


def key_diff(tables):
    before, after = both(tables)
    for change, snapshots in {
        "removed": (before, after),
        "added": (after, before),
    }.items():
        for key, line_count in count_unmatched_keys(*snapshots).items():
            yield {KEY: key, "change": change, "lines": line_count}


def removed_key_sample(tables):
    removed_keys = sorted(count_unmatched_keys(*both(tables)))
    return [
        {KEY: key, "remaining": len(removed_keys[10:])} for key in removed_keys[:10]
    ]


def null_delta(tables):
    ranked = sorted(
        diff_null_counts(*both(tables)), key=lambda diff: (diff[2] - diff[1], diff[0])
    )
    for ordinal, (name, old, new) in enumerate(ranked, start=1):
        counts = {"nulls_before": old, "nulls_after": new, "nulls_removed": old - new}
        yield {"column_name": name, "ordinal": ordinal} | counts


def value_transitions(tables):
    counts = transitions(*both(tables))
    return [
        {"old_status": old, "new_status": new, "n": n}
        for (old, new), n in counts.items()
    ]


def snapshot_cell_diff(tables):
    before, after = ({row["line_id"]: row for row in rows} for rows in both(tables))
    to_string = v.null_safe(str)

    def make_diff_row(line_id, name, change, old=None, new=None):
        values = {"old_value": to_string(old), "new_value": to_string(new)}
        return {"line_id": line_id, "column_name": name, "change": change} | values

    yield from (
        make_diff_row(line_id, "*", "removed")
        for line_id in before.keys() - after.keys()
    )
    yield from (
        make_diff_row(line_id, "*", "added") for line_id in after.keys() - before.keys()
    )
    for line_id, name in product(
        before.keys() & after.keys(), get_common_columns(*both(tables))
    ):
        old, new = before[line_id][name], after[line_id][name]
        if old != new:
            change = "filled" if old is None else "erased" if new is None else "edited"
            yield make_diff_row(line_id, name, change, old, new)
