"""DuckDB reference queries used to test the corpus queries."""

_LOWERCASE_TEXT_SQL = """translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        )"""


def _build_components_sql(ngram: int) -> str:
    """Build SQL that assigns each document to a connected component at 85% Jaccard similarity.

    The query compares every pair of documents that share a shingle.
    """
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER ahead" for offset in range(1, ngram)
    )
    return rf"""
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT
        row_number() OVER () AS serial,
        doc_id,
        regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), entries AS MATERIALIZED (
    SELECT DISTINCT serial, shingle
    FROM (
        SELECT serial, place, n_words, concat_ws(' ', word, {lead_exprs}) AS shingle
        FROM (
            SELECT
                serial, len(words) AS n_words, unnest(words) AS word,
                unnest(range(len(words))) AS place
            FROM worded
        )
        WINDOW ahead AS (PARTITION BY serial ORDER BY place)
    )
    WHERE place <= greatest(n_words - {ngram}, 0)
), sized AS MATERIALIZED (
    SELECT serial, doc_id, count(shingle) AS n_shingles
    FROM worded LEFT JOIN entries USING (serial)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.serial AS one, b.serial AS other, count(*) AS n_shared
        FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.serial <> b.serial
        GROUP BY ALL
    )
    JOIN sized x ON x.serial = one
    JOIN sized y ON y.serial = other
    WHERE 100 * n_shared >= 85 * (x.n_shingles + y.n_shingles - n_shared)
), reached(serial, doc_id) AS (
    SELECT serial, doc_id FROM sized
    UNION
    SELECT one, doc_id FROM reached JOIN links ON serial = other
)
SELECT
    doc_id,
    n_shingles,
    (SELECT min(doc_id) FROM reached WHERE reached.serial = sized.serial) AS component_id
FROM sized
"""


SIMILARITY_CLASSES_SQL = _build_components_sql(4)

NEAR_COPY_GROUPS_SQL = f"""
SELECT *, doc_id IS NOT DISTINCT FROM component_id AS kept FROM ({_build_components_sql(5)})
"""

# Builds each document's fill-in-the-middle (FIM) example by slicing its list of text units.
INFILL_EXAMPLES_SQL = """
WITH listed AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units,
        len(units) AS n,
        sha256(concat('1:', doc_id)) AS digest,
        [CAST('0x' || substr(digest, 8 * place + 1, 8) AS BIGINT) FOR place IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT
        *,
        least(h[1] % (n + 1), h[2] % (n + 1)) AS a,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
        coalesce(array_to_string(units[1:a], ''), '') AS head,
        coalesce(array_to_string(units[a + 1:b], ''), '') AS middle,
        coalesce(array_to_string(units[b + 1:n], ''), '') AS tail,
        CASE
            WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM listed
)
SELECT
    doc_id,
    n,
    form,
    CASE WHEN form <> 'plain' THEN length(head) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(
        CASE form
            WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
            WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
            ELSE whole
        END
    ) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""

_TERMS_SQL = rf"unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

# Returns the top BM25 matches per benchmark item, scoring every document that shares a term with it.
BENCHMARK_MATCHES_SQL = f"""
WITH postings AS MATERIALIZED (
    SELECT
        serial, doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY serial) AS n
    FROM (
        SELECT serial, doc_id, {_TERMS_SQL} AS term
        FROM (SELECT row_number() OVER () AS serial, doc_id, text FROM documents)
    )
    GROUP BY serial, doc_id, term
), totals AS (
    SELECT count(DISTINCT serial) AS n_docs, sum(tf) AS n_terms FROM postings
), weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
    FROM postings, totals
    GROUP BY term, n_docs
), asked AS (
    SELECT item, item_id, {_TERMS_SQL} AS term
    FROM (SELECT row_number() OVER () AS item, item_id, text FROM benchmark)
), scored AS (
    SELECT
        item,
        item_id,
        doc_id,
        sum(w * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * n_docs // n_terms)))) AS total
    FROM asked JOIN weights USING (term) JOIN postings USING (term), totals
    GROUP BY item, item_id, serial, doc_id
)
SELECT
    item_id,
    CAST(row_number() OVER (PARTITION BY item ORDER BY total DESC, doc_id NULLS LAST) AS INT)
        AS rank,
    doc_id,
    CAST(total AS BIGINT) AS score
FROM scored
WHERE total > 0
QUALIFY rank <= 20
"""
