"""Reference fuzzy matching using brute-force pairwise name comparison."""

from collections import Counter
from itertools import combinations

from tests.expected import values as v

EXPORT = "purchase_export"


def merge(names, threshold):
    """Return the cluster seeds and canonical name mapping for names given in file order."""
    counts = Counter(v.drop_nulls(names))
    seeds = []
    for name in counts:
        if all(v.score(seed, name) < threshold for seed in seeds):
            seeds.append(name)
    clusters = [
        {n: c for n, c in counts.items() if v.score(seed, n) >= threshold}
        for seed in seeds
    ]
    last_cluster_by_name = {name: cluster for cluster in clusters for name in cluster}
    return seeds, {
        name: v.top(cluster) for name, cluster in last_cluster_by_name.items()
    }


def find_similar_pairs(names, threshold):
    for a, b in combinations(sorted(set(v.drop_nulls(names))), 2):
        if v.score(a, b) >= threshold:
            yield {"name_a": a, "name_b": b, "score": v.score(a, b)}


def find_best_match(name, candidates, prepare=str):
    scores = {candidate: v.score(name, prepare(candidate)) for candidate in candidates}
    best = v.top(scores)
    return (best, scores[best]) if scores and scores[best] >= 60 else (None, None)


def products(tables):
    return [v.product_name(row["produto"]) for row in tables[EXPORT]]


def similarity_join(tables):
    return find_similar_pairs(products(tables), 60)


def fuzzy_canonicalize(tables):
    names = products(tables)
    _, mapping = merge(names, 60)
    return [
        row | {"name": n, "produto": mapping.get(n)}
        for row, n in zip(tables[EXPORT], names)
    ]


def fuzzy_canonicalize_blocked(tables):
    rows = v.rewritten(tables[EXPORT], cliente=v.fold, cep=v.postal_code)
    valid_rows = (row for row in rows if row["cliente"] and row["cep"] != "00000-000")
    for postal_code, group in v.groups(valid_rows, "cep").items():
        names = v.column(group, "cliente")
        for name, canonical in merge(names, 85)[1].items():
            yield {
                "cep": postal_code,
                "name": name,
                "canonical": canonical,
                "lines": names.count(name),
            }


def similar_name_components(tables):
    counts = Counter(v.drop_nulls(products(tables)))
    components = {name: {name} for name in counts}
    for pair in similarity_join(tables):
        if pair["name_a"] not in components[pair["name_b"]]:
            merged = components[pair["name_a"]] | components[pair["name_b"]]
            components.update(dict.fromkeys(merged, merged))
    for name, members in components.items():
        yield {
            "name": name,
            "lines": counts[name],
            "canonical": v.top({member: counts[member] for member in members}),
            "component_names": len(members),
        }


def fuzzy_threshold_sweep(tables):
    names = v.drop_nulls(products(tables))
    for threshold in (60, 70, 80, 90):
        seeds, mapping = merge(names, threshold)
        yield {
            "threshold": threshold,
            "names": len(mapping),
            "seeds": len(seeds),
            "canonical_names": len(set(mapping.values())),
            "changed_names": sum(mapping[name] != name for name in mapping),
            "changed_lines": sum(mapping[name] != name for name in names),
        }


def suspect_name_merges(tables):
    rows_by_name = v.groups(fuzzy_canonicalize(tables), "name")
    brands = {
        n: v.mode(v.fold(row["marca"]) or None for row in rows)
        for n, rows in rows_by_name.items()
    }
    for name, rows in rows_by_name.items():
        canonical = rows[0]["produto"]
        flags = {
            "brand_differs": len(set(v.drop_nulls([brands[name], brands[canonical]])))
            == 2,
            "digits_differ": v.digits(name) != v.digits(canonical),
        }
        if any(flags.values()):
            score = v.score(name, canonical)
            yield {
                "name": name,
                "canonical": canonical,
                "score": score,
                "lines": len(rows),
            } | flags


def fuzzy_lookup_city(tables):
    cities = set(v.column(tables["postal_ranges"], "cidade"))
    spelling_counts = Counter(
        filter(None, (v.fold(row["cidade"]) for row in tables[EXPORT]))
    )
    for spelling, line_count in spelling_counts.items():
        city, score = find_best_match(spelling, cities, prepare=v.fold)
        yield {
            "spelling": spelling,
            "lines": line_count,
            "cidade": city,
            "score": score,
        }


def extend_name_dictionary(tables):
    _, stored = merge(products(tables), 60)
    feed = tables["purchase_feed"]
    incoming = {
        v.product_name(row["produto"]) for row in feed if not row["is_deleted"]
    } - {None}
    for name in incoming | set(stored):
        nearest, score = (
            (None, None) if name in stored else find_best_match(name, stored)
        )
        yield {
            "name": name,
            "canonical": stored.get(v.otherwise(nearest, name), name),
            "origin": (
                "stored" if name in stored else "new" if nearest is None else "matched"
            ),
            "nearest": nearest,
            "score": score,
        }
