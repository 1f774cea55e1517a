"""DuckDB reference SQL for three corpus queries. These are brute-force implementations, for tests only."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
pairs AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS next_word FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle FROM pairs WHERE next_word IS NOT NULL OR n = 1
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM texts
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, coalesce(min(n), 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id) GROUP BY doc_id
"""

REPEATED_PASSAGES = r"""
WITH
texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(digits) // 2 AS n_bytes FROM documents),
chunks AS (
    SELECT doc_id, place, substring(digits, 2 * place + 1, 2 * 799) AS digits
    FROM (SELECT *, unnest(range(0, n_bytes - 399, 400)) AS place FROM texts)
),
windows AS (
    SELECT doc_id, place + step AS place, md5_number(substring(digits, 2 * step + 1, 800)) AS content
    FROM (SELECT *, unnest(range(strlen(digits) // 2 - 399)) AS step FROM chunks)
),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1),
spaced AS (SELECT doc_id, regexp_extract_all(text, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+') AS words FROM documents),
runs AS (
    SELECT doc_id, sum(strlen(word)) OVER (PARTITION BY doc_id ORDER BY nth) AS high,
        regexp_replace(
            string_agg(word, '') OVER (PARTITION BY doc_id ORDER BY nth ROWS 50 PRECEDING), '^[\x20\x09-\x0D]+', ''
        ) AS content
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS nth FROM spaced) QUALIFY nth > 50
),
passages AS (
    SELECT doc_id, high - strlen(content) AS low, high FROM runs QUALIFY count(*) OVER (PARTITION BY content) > 1
    UNION ALL SELECT doc_id, place, place + 400 FROM repeated
),
gains AS (
    SELECT doc_id, high - greatest(low, coalesce(max(high) OVER earlier, 0)) AS gain FROM passages
    WINDOW earlier AS (PARTITION BY doc_id ORDER BY low, high ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
totals AS (SELECT doc_id, CAST(sum(gain) AS bigint) AS total FROM gains WHERE gain > 0 GROUP BY doc_id),
edges AS (
    SELECT *, lag(place + 400) OVER (PARTITION BY doc_id ORDER BY place) AS covered
    FROM (FROM repeated UNION ALL SELECT doc_id, n_bytes FROM texts)
),
gaps AS (SELECT doc_id, coalesce(covered, 0) AS low, place AS high FROM edges WHERE covered IS NULL OR place > covered)
SELECT doc_id, n_bytes, CAST(n_bytes - sum(high - low) AS bigint) AS n_removed,
    count(*) FILTER (high < n_bytes) AS n_spans,
    sha256(unhex(string_agg(substring(digits, 2 * low + 1, 2 * (high - low)), '' ORDER BY low))) AS kept_sha256,
    coalesce(total, 0) AS n_passage_bytes
FROM texts JOIN gaps USING (doc_id) LEFT JOIN totals USING (doc_id) GROUP BY doc_id, n_bytes, total
"""

_TERMS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH
texts AS (SELECT doc_id, {_TERMS} AS words FROM documents),
items AS (SELECT CAST(item_id AS varchar) AS item_id, {_TERMS} AS words, least(10, len(words)) AS n FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, n, words[place:place + n - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - n + 2)) AS place FROM items WHERE n > 0)
),
places AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
),
phrases AS (
    SELECT doc_id, place, ahead[:n] AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM windows)) AS n FROM places)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + n)) AS hit FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
