"""Reference SQL for median price imputation and outlier detection per product and brand."""

from ledgerwash.plans.sql.fragments import MARKETPLACE, round_to_cents, price_statistics

IMPUTE_GROUP_MEDIAN = f"""
SELECT entry_id, if(middle IS NULL, NULL, coalesce(valor, middle)) AS valor,
    valor IS NULL AND middle IS NOT NULL AS imputed
FROM {MARKETPLACE} LEFT JOIN {price_statistics(MARKETPLACE)} USING (produto, marca)
"""

IQR_FILTER = f"""
SELECT entry_id, produto, marca, valor, q1, q3
FROM {MARKETPLACE} JOIN {price_statistics(MARKETPLACE)} USING (produto, marca)
WHERE valor BETWEEN lowest AND highest
"""

CLEAN_PRICES = f"""
WITH filled AS (
    SELECT medians.*, produto, marca
    FROM ({IMPUTE_GROUP_MEDIAN}) AS medians JOIN marketplace_lines USING (entry_id)
)
SELECT entry_id, produto, marca, {round_to_cents("valor")} AS valor, imputed
FROM filled JOIN {price_statistics("filled")} USING (produto, marca)
WHERE valor BETWEEN lowest AND highest
"""

TRAILING_PRICE_OUTLIERS = f"""
WITH lines AS (SELECT *, year(data) * 12 + month(data) AS period FROM {MARKETPLACE}),
earlier AS (SELECT produto, marca, valor, period + unnest([1, 2, 3]) AS period FROM lines)
SELECT entry_id, valor, prices AS history, q1, q3, if(valor < q1, 'low', 'high') AS side
FROM lines
JOIN {price_statistics("earlier", "produto, marca, period")} USING (produto, marca, period)
WHERE prices >= 8 AND valor NOT BETWEEN lowest AND highest
"""
