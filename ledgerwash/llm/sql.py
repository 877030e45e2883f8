"""DuckDB queries for the corpus jobs expressible in SQL, over views named after the tables."""

import string

FILL_IN_MIDDLE = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS t, length(coalesce(text, '')) AS n,
           [('0x' || substr(sha256('1:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT doc_id, t, n,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS a,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           CASE WHEN n = 0 OR regexp_matches(t, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parts AS (
    SELECT *, '<P>' || substr(t, 1, a) AS p, '<S>' || substr(t, b + 1) AS s,
           '<M>' || substr(t, a + 1, b - a) AS m
    FROM cut
)
SELECT doc_id, n, form,
       CASE WHEN form != 'plain' THEN a END AS prefix_chars,
       CASE WHEN form != 'plain' THEN b - a END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN p || s || m WHEN 'spm' THEN s || p || m ELSE t END)
           AS output_sha256,
       sha256(t) AS restored_sha256
FROM parts
"""

_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

# Test each 12-gram whose start matches a benchmark window with every choice of two skipped words.
# Skipping a word past the end of the window has no effect.
BENCHMARK_DECONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item_id,
           unnest([words[i + 1 : i + 10] FOR i IN range(greatest(len(words) - 9, 1))]) AS phrase
    FROM items WHERE len(words) > 0
), runs AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word FROM texts)
), tried AS (
    SELECT *, unnest(flatten([[[i, j] FOR j IN range(i + 1, 13)] FOR i IN range(2, 12)])) AS out
    FROM (SELECT *, unnest(list_distinct(run[2:4] || [''])) AS second_word FROM runs)
    JOIN windows ON run[1] = phrase[1] AND second_word = coalesce(phrase[2], '')
    WHERE list_has_all(run, phrase)
), found AS (
    SELECT doc_id, item_id, start, len(phrase) AS size,
           min((out[1] <= len(phrase))::INT + (out[2] <= len(phrase) + 1)::INT) AS gaps
    FROM tried
    WHERE [run[i] FOR i IN range(1, len(run) + 1) IF i NOT IN out][1 : len(phrase)] = phrase
    GROUP BY doc_id, item_id, start, phrase
), hit AS (
    SELECT doc_id, item_id, gaps, unnest(range(start, start + size + gaps)) AS place FROM found
)
SELECT doc_id, any_value(n_words) AS n_words,
       count(DISTINCT place) FILTER (gaps = 0) AS n_hit,
       count(DISTINCT item_id) FILTER (gaps = 0) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR)
                       FILTER (gaps = 0), '')) AS items_sha256,
       count(place) FILTER (gaps = 0) > 0 AS contaminated,
       count(DISTINCT place) AS n_near_hit, count(DISTINCT item_id) AS n_near_items
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hit USING (doc_id)
GROUP BY doc_id
"""
