"""Brute-force DuckDB reference queries for the corpus jobs with exact results. Input tables are read as views."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text, true AS is_document FROM documents
    UNION ALL SELECT NULL, item_id, text, false FROM benchmark
), split AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 10) AS size, unnest(list_transform(
        range(1, greatest(len(words) - 8, 2)), lambda i: array_to_string(words[i:i + 9], ' '))) AS phrase
    FROM split WHERE NOT is_document AND len(words) > 0
), stretches AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS first, unnest(list_transform(
        range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
    FROM split JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words) WHERE is_document
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + size)) AS place
    FROM stretches JOIN windows USING (size, phrase)
), leaks AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, leaks.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN leaks USING (doc_id) WHERE is_document
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, unnest([1, 2, 3, 4]) AS size FROM pieces
), counts AS (
    SELECT lang, size, phrase, count(*) AS f
    FROM (SELECT lang, size, unnest(list_transform(
              range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
          FROM split)
    GROUP BY ALL
), candidates AS (
    SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND f >= 30
), inside AS (
    SELECT lang, f, array_to_string(words[first:last], ' ') AS phrase
    FROM candidates, range(1, 4) AS firsts (first), range(2, 5) AS lasts (last)
    WHERE first < last AND last <= size AND last - first + 1 < size
), cuts AS (
    SELECT *, unnest(range(1, size)) AS k FROM candidates AS c
    WHERE NOT EXISTS (FROM inside AS i WHERE i.lang = c.lang AND i.phrase = c.phrase AND 100 * i.f >= 80 * c.f)
), scored AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, tail.f AS r,
           (2000000::HUGEINT * c.f // (head.f + tail.f))::BIGINT AS score
    FROM cuts AS c
    JOIN counts AS head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts AS tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
