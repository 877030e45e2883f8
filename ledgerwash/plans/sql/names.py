"""Reference SQL for pairwise product name similarity and greedy, seed-based canonicalization."""

from ledgerwash.plans.sql import fragments as rule
from ledgerwash.purchases import PRODUCT_SIMILARITY_THRESHOLD

# Longest common subsequence: ends[k] is the shortest prefix of b sharing a length-k subsequence with
# the processed part of a. Each new character can lower ends[k + 1] to its first match after ends[k].
_COMMON_LENGTH = """len(list_reduce(
    [[place FOR place IN range(1, len(b) + 1) IF b[place] = letter] FOR letter IN a],
    lambda ends, places: list_filter(
        [least(ends[k + 1], list_min([p FOR p IN places IF k = 0 OR p > ends[k]]))
         FOR k IN range(len(ends) + 1)],
        lambda reached: reached IS NOT NULL),
    []::BIGINT[]))"""

_SIMILAR = f"""
lines AS (SELECT line_id, {rule.strip_special(rule.trim("produto"))} AS name FROM purchase_export),
names AS (
    SELECT name, count(*) AS uses, min(line_id) AS seen,
        regexp_extract_all(name, '(?s).') AS letters
    FROM lines WHERE name IS NOT NULL GROUP BY name
), pairs AS MATERIALIZED (
    SELECT x.name AS name_a, y.name AS name_b, x.letters AS a, y.letters AS b
    FROM names AS x JOIN names AS y ON x.name < y.name
    WHERE 400 * least(length(x.name) - length(translate(x.name, y.name, '')),
                      length(y.name) - length(translate(y.name, x.name, '')))
        >= {2 * PRODUCT_SIMILARITY_THRESHOLD - 1} * (length(x.name) + length(y.name))
), scored AS MATERIALIZED (
    SELECT name_a, name_b, round_even(200 * {_COMMON_LENGTH} / (len(a) + len(b)), 0)::INT AS score
    FROM pairs
), alike AS (FROM scored WHERE score >= {PRODUCT_SIMILARITY_THRESHOLD})"""

SIMILARITY_JOIN = f"WITH {_SIMILAR} FROM alike"

FUZZY_CANONICALIZE = f"""
WITH RECURSIVE {_SIMILAR}, links AS (
    SELECT unnest([name_a, name_b]) AS own, unnest([name_b, name_a]) AS other FROM alike
    UNION ALL
    SELECT name, name FROM names
), circles AS MATERIALIZED (
    SELECT x.seen, list(y.seen) AS members, first(y.name ORDER BY y.uses DESC, y.name) AS winner
    FROM links JOIN names AS x ON x.name = own JOIN names AS y ON y.name = other
    GROUP BY x.seen
), seeds(seen, covered) AS (
    (SELECT seen, members FROM circles ORDER BY seen LIMIT 1)
    UNION ALL
    (SELECT circles.seen, covered || members FROM seeds JOIN circles ON circles.seen > seeds.seen
     WHERE NOT list_contains(covered, circles.seen) ORDER BY circles.seen LIMIT 1)
), merged AS (
    SELECT member AS seen, arg_max(winner, seed) AS winner
    FROM (SELECT seen AS seed, winner, unnest(members) AS member
          FROM circles SEMI JOIN seeds USING (seen))
    GROUP BY member
)
SELECT line_id, name, winner AS produto
FROM lines LEFT JOIN (names JOIN merged USING (seen)) USING (name)
"""
