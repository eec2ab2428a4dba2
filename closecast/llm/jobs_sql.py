"""DuckDB reference queries for the corpus jobs whose output can be expressed in SQL."""

TOP_K_INNER_PRODUCT_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS scaled
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.scaled, c.scaled)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
QUALIFY rank <= 5
"""

RESPONSES_AND_REVISITS_SQL = """
WITH payloads AS (
    SELECT
        page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT
    page_id,
    payload_bytes,
    array_to_string(
        list_transform(
            range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * i + 1, 5))::INTEGER + 1]
        ),
        ''
    ) AS payload_digest,
    CASE WHEN page_id = response THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(response, page_id) AS refers_to
FROM payloads
"""

_LOWER_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TERMS_SQL = rf"unnest(regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BM25_TOP_K_SQL = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY ALL
),
corpus AS (SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS terms FROM postings),
norms AS (
    SELECT doc_id, 25 + 75 * sum(tf) * any_value(documents) // any_value(terms) AS norm
    FROM postings, corpus GROUP BY doc_id
),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(documents) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus GROUP BY term
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS_SQL} AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
WHERE score > 0
QUALIFY rank <= 10
"""

TOP_PHRASES_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array({_LOWER_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
frequent AS (
    SELECT lang, words[start : start + size - 1] AS part, count(*) AS a
    FROM pieces, range(1, 6) AS sizes(size), unnest(range(1, len(words) - size + 2)) AS starts(start)
    GROUP BY ALL HAVING a >= 100
),
absorbed AS (
    SELECT lang, part[start : start + size - 1] AS part, a
    FROM frequent, unnest(range(2, len(part))) AS sizes(size), unnest(range(1, len(part) - size + 2)) AS starts(start)
),
scored AS (
    SELECT
        whole.lang, array_to_string(whole.part, ' ') AS phrase, whole.a, head.a AS l, tail.a AS r, n,
        (1000 * whole.a::HUGEINT * n // (l::HUGEINT * r))::BIGINT AS score, cut::BIGINT AS cut
    FROM (SELECT *, unnest(range(1, len(part))) AS cut FROM (FROM frequent EXCEPT FROM absorbed)) AS whole
    JOIN frequent AS head ON head.lang = whole.lang AND head.part = whole.part[:cut]
    JOIN frequent AS tail ON tail.lang = whole.lang AND tail.part = whole.part[cut + 1:]
    JOIN totals ON totals.lang = whole.lang
    QUALIFY row_number() OVER (PARTITION BY whole.lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE lang
FROM scored
QUALIFY rank <= 2000
"""
