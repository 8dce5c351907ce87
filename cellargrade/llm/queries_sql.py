"""Unoptimized reference implementations of the corpus queries in DuckDB SQL."""

_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS_SQL = (
    r"regexp_extract_all(coalesce({}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

SUBSTRING_DEDUP_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS pos
    FROM (SELECT doc_id, {_WHITESPACE_WORDS_SQL.format("text")} AS w FROM documents)
), windows AS (
    SELECT doc_id, pos, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS n
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), later AS (
    SELECT doc_id, pos FROM windows WHERE n = 20
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, pos) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(pos, pos + 20)) AS pos, true AS gone FROM later
), judged AS (
    SELECT *, gone AND lag(gone) OVER (PARTITION BY doc_id ORDER BY pos) IS NULL AS opens
    FROM words LEFT JOIN covered USING (doc_id, pos)
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY pos) FILTER (gone IS NULL), '')) AS kept_sha256,
    (count(*) FILTER (opens))::INTEGER AS n_spans
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_HITS_SQL = f"""
WITH docs AS (
    SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL.format(_LOWER_SQL.format("text"))} AS w FROM documents
), items AS (
    SELECT item_id, w, least(len(w), 10) AS n
    FROM (SELECT item_id, {_ALPHANUMERIC_WORDS_SQL.format(_LOWER_SQL.format("text"))} AS w FROM benchmark)
    WHERE len(w) > 0
), item_windows AS (
    SELECT item_id, unnest([w[i:i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS words FROM items
), doc_windows AS (
    SELECT doc_id, n, unnest(range(1, len(w) - n + 2)) AS pos,
        unnest([w[i:i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS words
    FROM docs, (SELECT DISTINCT n FROM items)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(pos, pos + n)) AS pos
    FROM doc_windows JOIN item_windows USING (words)
)
SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT pos) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(pos) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

SHINGLE_COMPONENTS_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, CASE WHEN len(w) = 0 THEN [] ELSE list_distinct(
        [array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]
    ) END AS shingles
    FROM (SELECT doc_id, {_WHITESPACE_WORDS_SQL.format(_LOWER_SQL.format("text"))} AS w FROM documents)
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""

_UNITS_SQL = (
    r"regexp_extract_all(text, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+')"
)
INFILLING_FORMS_SQL = f"""
WITH drawn AS (
    SELECT doc_id, text, {_UNITS_SQL} AS units, len(units) AS n,
        [('0x' || sha256('42:' || doc_id)[i:i + 7])::BIGINT FOR i IN [1, 9, 17, 25]] AS h
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
        CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
            WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parts AS (
    SELECT *, coalesce(array_to_string(units[1:a], ''), '') AS p,
        coalesce(array_to_string(units[a + 1:b], ''), '') AS m,
        coalesce(array_to_string(units[b + 1:], ''), '') AS s
    FROM cut
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(p)) AS prefix_chars,
    if(form = 'plain', NULL, length(m)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN concat('<P>', p, '<S>', s, '<M>', m)
        WHEN 'spm' THEN concat('<S>', s, '<P>', p, '<M>', m) ELSE text END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM parts
"""
