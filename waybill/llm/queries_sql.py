"""DuckDB reference implementations of the corpus queries, where expressible in SQL. Intended for small tables."""

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
_WORDS_NO_PUNCTUATION_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_WORDS_NO_PUNCTUATION_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_NO_PUNCTUATION_SQL} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS (
    SELECT item_id, width,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items WHERE width > 0
),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
    FROM passages JOIN windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""

NEAR_COPY_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM pairs JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * common >= 85 * (x.size + y.size - common)
),
reached(doc_id, other) AS (SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, size AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

# Bitwise CRC-32 of the id's decimal string, using the polynomial 0xEDB88320.
_ID_CHECKSUM_SQL = """xor(4294967295, list_reduce(
    list_prepend(4294967295, flatten([[ascii(c) >> b & 1 FOR b IN range(8)] FOR c IN split(doc_id::VARCHAR, '')])),
    lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384)
))"""

UNIGRAM_SCORES = f"""
WITH texts AS MATERIALIZED (SELECT doc_id, {_ID_CHECKSUM_SQL} % 7 = 2 AS held_out, {_WORDS_SQL} AS words FROM documents),
tokens AS (SELECT doc_id, held_out, unnest(list_append(words, '')) AS token FROM texts),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""
