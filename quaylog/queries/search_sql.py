"""Brute-force DuckDB reference SQL for the search queries."""


def _tokenize_sql(column: str) -> str:
    return rf"[lower(run) FOR run IN regexp_extract_all({column}, '[\pL\pN]+')]"


_MATCHES_CTE = rf"""
pieces AS (
    SELECT query_id, group_name, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, regexp_extract_all(q, '"[^"]*"\*?|[^\s"]+') AS parts FROM search_requests)),
terms AS (
    SELECT *, count(*) FILTER (piece = 'OR') OVER so_far AS alternative,
           lag(piece, 1, '') OVER so_far = 'NOT' AS negated, {_tokenize_sql("piece")} AS tokens
    FROM pieces WINDOW so_far AS (PARTITION BY query_id ORDER BY place)),
needles AS (
    SELECT *, ' ' || array_to_string(tokens, ' ') || if(piece LIKE '%*', '', ' ') AS needle
    FROM terms WHERE piece NOT IN ('OR', 'NOT') AND len(tokens) > 0),
texts AS (
    SELECT row_id, group_name, concat(' ', array_to_string({_tokenize_sql("body")}, ' '), ' ') AS text
    FROM messages WHERE body IS NOT NULL),
matches AS (
    SELECT DISTINCT query_id, row_id
    FROM needles n JOIN texts t ON coalesce(n.group_name, '') IN ('', t.group_name)
    GROUP BY query_id, row_id, alternative HAVING bool_and(contains(text, needle) <> negated)),
hits AS (
    SELECT * FROM matches
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY row_id) <= 500)"""

_SCORES_CTE = """
vectors AS (
    SELECT query_id, coalesce(top_k, 5) AS k, row_id,
           coalesce(r.group_name, '') IN ('', m.group_name) AS in_group,
           r.embedding::DOUBLE[] AS a, m.embedding::DOUBLE[] AS b
    FROM search_requests r JOIN messages m ON r.embedding IS NOT NULL AND m.embedding IS NOT NULL),
scores AS (
    SELECT query_id, k, row_id, in_group, coalesce(round(list_dot_product(a, b)
           / nullif(sqrt(list_dot_product(a, a)) * sqrt(list_dot_product(b, b)), 0), 6), 0) AS score
    FROM vectors)"""

_RANK = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, row_id)::INTEGER"
_TOP_CANDIDATES = f"""
SELECT query_id, {_RANK} AS rank, row_id, score, id, date_gst, group_name, sender, body
FROM candidates JOIN messages USING (row_id) QUALIFY rank <= k"""

NUMBERED_UNIT_VECTORS = """
SELECT row_id, id, row_number() OVER (ORDER BY row_id) - 1 AS vec_id,
       [x / if(norm > 0, norm, 1) FOR x IN embedding]::FLOAT[] AS vector
FROM (SELECT *, sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS norm
      FROM messages WHERE embedding IS NOT NULL)"""

TERM_POSITIONS = f"""
WITH places AS (
    SELECT unnest(tokens) AS term, row_id, group_name, generate_subscripts(tokens, 1) - 1 AS place
    FROM (SELECT *, {_tokenize_sql("body")} AS tokens FROM messages))
SELECT term, row_id, group_name, list(place::INTEGER ORDER BY place) AS positions
FROM places GROUP BY ALL"""

FIRST_KEYWORD_HITS = f"""
WITH {_MATCHES_CTE} SELECT query_id, row_id, id FROM hits JOIN messages USING (row_id)"""

NEAREST_MESSAGES = f"""
WITH {_SCORES_CTE}, candidates AS (SELECT * FROM scores QUALIFY {_RANK} <= k)
SELECT query_id, rank, row_id, id, score FROM ({_TOP_CANDIDATES})"""

POSTFILTERED_HYBRID_HITS = f"""
WITH {_MATCHES_CTE}, {_SCORES_CTE},
candidates AS (
    SELECT * FROM (SELECT * FROM scores QUALIFY {_RANK} <= greatest(k, 100)) s
    WHERE query_id NOT IN (SELECT query_id FROM hits)
       OR EXISTS (SELECT 1 FROM hits h WHERE h.query_id = s.query_id AND h.row_id = s.row_id))
{_TOP_CANDIDATES}"""

HITS_BEFORE_AND_AFTER_APPEND = f"""
SELECT 1 AS stage, * FROM (
    WITH messages AS (
        SELECT * FROM main.messages
        WHERE 2 * row_id <= (SELECT min(row_id) + max(row_id) FROM main.messages))
    SELECT * FROM ({POSTFILTERED_HYBRID_HITS}))
UNION ALL
SELECT 2, * FROM ({POSTFILTERED_HYBRID_HITS})"""

PREFILTERED_HYBRID_HITS = f"""
WITH {_MATCHES_CTE}, {_SCORES_CTE},
candidates AS (
    SELECT * FROM scores LEFT JOIN (SELECT *, true AS is_hit FROM matches) USING (query_id, row_id)
    WHERE in_group QUALIFY is_hit OR count(is_hit) OVER (PARTITION BY query_id) = 0)
{_TOP_CANDIDATES}"""
