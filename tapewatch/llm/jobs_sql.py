"""DuckDB reference queries used to test the ``jobs`` results that can be expressed in plain SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

NEAREST_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.v, other.v)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id WHERE query.vec_id % 20 = 0)
QUALIFY rank <= 20"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0]) AS own
    FROM (
        SELECT doc_id, {_WORDS} AS words FROM (
            SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
            FROM documents))),
shingles AS (SELECT doc_id, len(own) AS size, unnest(own) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, any_value(len(own)) AS n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id"""

BASE_QUALITY_MEASURES = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS content, {_WORDS} AS words,
        [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
repeated AS (
    SELECT doc_id, start FROM (SELECT doc_id, words, unnest(range(1, len(words) - 6)) AS start FROM split)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[start:start + 7]) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(start, start + 8)) AS place FROM repeated)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols, len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN (SELECT doc_id, count(*) AS places FROM covered GROUP BY doc_id) USING (doc_id)"""
