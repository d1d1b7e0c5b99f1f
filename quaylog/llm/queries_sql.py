"""Brute-force DuckDB reference implementations of the queries, where expressible in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

BASE_QUALITY_MEASURES = rf"""
WITH split AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM places WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT * FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step)
    GROUP BY doc_id),
lined AS (
    SELECT *, [x FOR x IN string_split(text, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')]
              AS lines
    FROM split)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)"""

SOURCE_TARGETS = f"""
WITH RECURSIVE sized AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source),
levels(level) AS (
    SELECT 0::DOUBLE
    UNION
    SELECT (sum(source_size) - sum(if(weight * level > 3 * source_size, 3 * source_size, 0)))
           / sum(weight) FILTER (weight * level <= 3 * source_size)
    FROM levels, sources GROUP BY level)
SELECT doc_id, size, source_size,
       least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""

EMBEDDING_COMPONENTS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS MATERIALIZED (
    SELECT a.vec_id AS a, b.vec_id AS b FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93),
reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT b, reached FROM reach JOIN links ON a = vec_id AND reached < b)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       min(reached) AS component_id, vec_id = component_id AS kept
FROM reach GROUP BY vec_id"""

IDENTICAL_TEXTS = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""

_FINITE_VECTORS = """
finite AS (
    SELECT * FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))"""


def _assign_codes_cte(iteration: int) -> str:
    return f"""
assigned_{iteration} AS MATERIALIZED (
    SELECT place, part, entry, sum((x - y) * (x - y)) AS distance
    FROM components JOIN books_{iteration} USING (part, position) GROUP BY place, part, entry
    QUALIFY row_number() OVER (PARTITION BY place, part ORDER BY distance, entry) = 1)"""


def _update_codebooks_cte(iteration: int) -> str:
    return f"""
books_{iteration + 1} AS MATERIALIZED (
    SELECT part, entry, position, coalesce(mean, y) AS y
    FROM books_{iteration} LEFT JOIN (
        SELECT part, entry, position, floor(sum(x) / count(*))::BIGINT AS mean
        FROM components JOIN assigned_{iteration} USING (place, part) GROUP BY ALL
    ) USING (part, entry, position))"""


PRODUCT_QUANTIZATION_CODES = f"""
WITH {_FINITE_VECTORS},
points AS MATERIALIZED (
    SELECT vec_id, label, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point,
           row_number() OVER (ORDER BY vec_id NULLS LAST, point) - 1 AS place
    FROM finite),
components AS MATERIALIZED (
    SELECT place, x, position, position // length AS part
    FROM (SELECT place, len(point) // 16 AS length, unnest(point) AS x,
                 generate_subscripts(point, 1) - 1 AS position FROM points)),
books_0 AS (SELECT part, place AS entry, position, x AS y FROM components WHERE place < 64),
{_assign_codes_cte(0)}, {_update_codebooks_cte(0)}, {_assign_codes_cte(1)}, {_update_codebooks_cte(1)},
{_assign_codes_cte(2)},
coded AS (
    SELECT place, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
           sum(distance)::BIGINT AS error
    FROM assigned_2 GROUP BY place)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(y, ',' ORDER BY part, entry, position)) FROM books_2)
       AS codebooks_sha256
FROM coded JOIN points USING (place)"""

SCALED_DEVIATIONS = f"""
WITH {_FINITE_VECTORS},
points AS MATERIALIZED (
    SELECT vec_id, [floor(64 * c::DOUBLE)::BIGINT + 1000000 FOR c IN embedding] AS x FROM finite),
fit AS MATERIALIZED (SELECT DISTINCT x FROM points),
sums AS (
    SELECT position, sum(value) AS total
    FROM (SELECT unnest(x) AS value, generate_subscripts(x, 1) AS position FROM fit) GROUP BY ALL),
model AS (SELECT (SELECT count(*) FROM fit) AS n, list(total ORDER BY position) AS s FROM sums)
SELECT vec_id, n,
       list_sum([(n * x[i] - s[i]) * (n * x[i] - s[i]) FOR i IN range(1, len(x) + 1)])::BIGINT
       AS deviation
FROM points, model"""
