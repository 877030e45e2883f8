"""Reference implementation of match threshold tuning, the only ML job with an exact result."""

from tests.expected import values as v
from tests.expected.repairs import complete


def learn_match_threshold(tables):
    pairs = complete(tables["name_pairs"], "name_a", "name_b", "same_product")
    normalized_pairs = v.rewritten(pairs, name_a=v.product_name, name_b=v.product_name)
    scored_pairs = [
        (v.score(row["name_a"], row["name_b"]), row["same_product"])
        for row in normalized_pairs
    ]
    curve = []
    for threshold in range(101):
        tp = sum(is_match and score >= threshold for score, is_match in scored_pairs)
        fp = sum(
            not is_match and score >= threshold for score, is_match in scored_pairs
        )
        fn = sum(is_match and score < threshold for score, is_match in scored_pairs)
        f1 = 2 * tp / (2 * tp + fp + fn) if tp else 0.0
        counts = {"true_matches": tp, "false_matches": fp, "missed": fn}
        curve.append({"threshold": threshold, "f1": f1} | counts)
    best = max(curve, key=lambda point: (point["f1"], point["threshold"]))
    return [point | {"best": point is best} for point in curve]
