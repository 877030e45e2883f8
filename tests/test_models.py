"""Test ML models for holdout accuracy, input invariance and absence of data leakage."""

import math
from datetime import date
from statistics import fmean

import pytest

from ledgerwash.plans import learned
from tests.expected import values as v
from tests.expected.repairs import complete, load_marketplace_rows
from tests.odd_tables import write_tables

CUTOFF = date(2024, 10, 1)


def collect_by_id(df):
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def split(rows, date_col):
    """Split dated rows into training and holdout sets at the cutoff date."""
    dated = complete(rows, date_col)
    return [row for row in dated if row[date_col] < CUTOFF], [
        row for row in dated if row[date_col] >= CUTOFF
    ]


def override_holdout_values(rows, date_col, **overrides):
    return [
        row | overrides if row[date_col] and row[date_col] >= CUTOFF else row
        for row in rows
    ]


def test_name_matcher_is_accurate_on_holdout_pairs(spark, shop):
    predictions = collect_by_id(learned.learned_name_matcher(spark, shop.folder))
    pairs = complete(shop["name_pairs"], "name_a", "name_b")
    _, holdout = split(complete(pairs, "same_product"), "reviewed_on")
    assert predictions.keys() == set(v.column(pairs, "pair_id"))
    assert all(
        row.is_match == (0.5 <= row.probability <= 1) for row in predictions.values()
    )
    assert (
        fmean(
            predictions[row["pair_id"]].is_match == row["same_product"]
            for row in holdout
        )
        >= 0.92
    )


def test_name_matcher_ignores_pair_order_padding_and_holdout_labels(
    spark, odd_shop, tmp_path
):
    pad = v.null_safe(lambda name: f"\t{name}\xa0")
    modified_pairs = [
        row | {"name_a": pad(row["name_b"]), "name_b": row["name_a"]}
        for row in override_holdout_values(
            odd_shop["name_pairs"], "reviewed_on", same_product=True
        )
    ]
    baseline_scores, modified_scores = (
        dict(learned.learned_name_matcher(spark, folder).drop("is_match").collect())
        for folder in (
            odd_shop.folder,
            write_tables(tmp_path, name_pairs=modified_pairs),
        )
    )
    assert baseline_scores == pytest.approx(modified_scores, abs=1e-9)


@pytest.mark.parametrize(
    ("label", "probability"), [(None, 0.0), (False, 0.0), (True, 1.0)]
)
def test_name_matcher_handles_fewer_than_two_classes(
    spark, tmp_path, label, probability
):
    folder = write_tables(tmp_path, name_pairs=[(1, "a", "", label, date(2024, 1, 1))])
    assert (
        learned.learned_name_matcher(spark, folder).first().probability == probability
    )


def test_fee_imputer_outperforms_constant_baseline(spark, shop):
    predictions = collect_by_id(learned.learned_fee_imputer(spark, shop.folder))
    rows_with_fee = [
        row for row in load_marketplace_rows(shop) if (row["frete"] or 0) > 0
    ]
    training, holdout = split(rows_with_fee, "data")
    baseline_fee = v.midpoint(v.column(training, "frete"))
    mae = fmean(
        abs(predictions[row["entry_id"]].predicted - row["frete"]) for row in holdout
    )
    assert mae <= 0.5 * fmean(abs(baseline_fee - row["frete"]) for row in holdout)


def test_fee_imputer_predicts_valid_fees_without_holdout_leakage(
    spark, odd_shop, tmp_path
):
    predictions = collect_by_id(learned.learned_fee_imputer(spark, odd_shop.folder))
    modified_lines = override_holdout_values(
        odd_shop["marketplace_lines"], "data", frete=777.0
    )
    folder = write_tables(tmp_path, marketplace_lines=modified_lines)
    rerun_predictions = collect_by_id(learned.learned_fee_imputer(spark, folder))
    for line in load_marketplace_rows(odd_shop):
        row = predictions[line["entry_id"]]
        assert (
            0
            <= row.predicted
            == rerun_predictions[line["entry_id"]].predicted
            < math.inf
        )
        assert row.frete == v.otherwise(line["frete"], row.predicted)
        assert row.was_missing == (line["frete"] is None)


def test_brand_imputer_is_accurate_on_holdout_and_unseen_products(spark, shop):
    predictions = collect_by_id(learned.learned_brand_imputer(spark, shop.folder))
    labeled_rows = [
        row for row in load_marketplace_rows(shop) if row["produto"] and row["marca"]
    ]
    training, holdout = split(labeled_rows, "data")
    training_products = set(v.column(training, "produto"))

    def compute_accuracy(rows):
        return fmean(
            predictions[row["entry_id"]].predicted == row["marca"] for row in rows
        )

    assert compute_accuracy(holdout) >= 0.9
    assert (
        compute_accuracy(
            row for row in holdout if row["produto"] not in training_products
        )
        >= 0.75
    )


def test_brand_imputer_predicts_known_brands_without_holdout_leakage(
    spark, odd_shop, tmp_path
):
    lines = [row for row in odd_shop["marketplace_lines"] if row["produto"]]
    predictions = collect_by_id(learned.learned_brand_imputer(spark, odd_shop.folder))
    folder = write_tables(
        tmp_path, marketplace_lines=override_holdout_values(lines, "data", marca="Leak")
    )
    rerun_predictions = collect_by_id(learned.learned_brand_imputer(spark, folder))
    training_brands = set(filter(None, v.column(split(lines, "data")[0], "marca")))
    assert len(predictions) == len(lines)
    for line in lines:
        row = predictions[line["entry_id"]]
        assert row.predicted == rerun_predictions[line["entry_id"]].predicted
        assert row.predicted in training_brands
        assert (row.marca, row.was_missing) == (
            line["marca"] or row.predicted,
            not line["marca"],
        )


@pytest.mark.parametrize(
    "job", [learned.learned_fee_imputer, learned.learned_brand_imputer]
)
def test_imputers_predict_null_without_training_rows(spark, tmp_path, job):
    line = {
        "entry_id": 1,
        "data": CUTOFF,
        "produto": "Mesa",
        "marca": "Dom",
        "frete": 5.0,
    }
    assert (
        job(spark, write_tables(tmp_path, marketplace_lines=[line])).first().predicted
        is None
    )


def test_contextual_anomalies_rank_highest(spark, tmp_path):
    def make_line(product, city, price, quantity, fee):
        amounts = dict(
            zip(
                v.AMOUNT_COLUMNS,
                map(float, (price, quantity, fee, price * quantity + fee)),
            )
        )
        return {"produto": product, "cidade": city} | amounts

    normal_lines = [
        make_line(product, city, price + offset, quantity, fee)
        for product, price, quantity in (("Lápis", 10, 20), ("Sofá", 900, 1))
        for city, fee in (("Perto", 5), ("Longe", 90))
        for offset in [0, 0.5, 1] * 10
    ]
    anomalies_by_cause = {
        "valor": make_line("Sofá", "Perto", 10, 1, 5),
        "quantidade": make_line("Sofá", "Perto", 900, 20, 5),
        "frete": make_line("Lápis", "Perto", 10, 20, 90),
        "total": make_line("Sofá", "Longe", 900, 1, 90) | {"total": 205.0},
    }
    lines = [*anomalies_by_cause.values(), {"valor": math.nan}, *normal_lines]
    lines_with_ids = [row | {"entry_id": index} for index, row in enumerate(lines)]
    folder = write_tables(tmp_path, marketplace_lines=lines_with_ids)
    rows = learned.learned_line_anomalies(spark, folder).orderBy("rank").collect()
    assert v.column(rows, "rank") == list(range(1, len(lines) + 1))
    assert {row.entry_id: row.cause for row in rows[:4]} == dict(
        enumerate(anomalies_by_cause)
    )
    assert rows[3].score > 5 * rows[4].score
