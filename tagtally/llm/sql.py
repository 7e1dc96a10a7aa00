"""Brute-force DuckDB SQL reference implementations for some of the ``queries``."""

URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict FROM rules
    WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    ORDER BY length(rule) DESC LIMIT 1
) ON true
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS number, vec_id,
        list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL
        AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT asked.number, asked.vec_id AS query_id, other.vec_id,
        list_dot_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.number <> other.number
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY number ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

_PHRASES = """unnest(
    [array_to_string(words[n + 1 : n + size], ' ') FOR n IN range(len(words) - size + 1)])"""

CONTAMINATION_REPORT_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark
), windows AS (
    SELECT item_id, size,
        {_PHRASES} AS phrase
    FROM items WHERE size > 0
), phrases AS (
    SELECT number, unnest(range(len(words) - size + 1)) AS start,
        {_PHRASES} AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT number, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
    FROM phrases JOIN windows USING (phrase)
), totals AS (
    SELECT number, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY number
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (number)
"""
