"""Brute-force DuckDB SQL reference implementations of the corpus queries. Ids must be unique."""

_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_NOT_SPACE = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _split_words_sql(table: str, id_col: str, text_expr: str, pattern: str) -> str:
    """Build SQL for one row per ``word``, with text ``id``, 1-based index ``i`` and word count ``n``."""
    return f"""
        SELECT id, unnest(found) AS word, generate_subscripts(found, 1) AS i, len(found) AS n
        FROM (SELECT {id_col} AS id, regexp_extract_all({text_expr}, '{pattern}') AS found FROM {table})"""


def _ngrams_sql(words_table: str, width: int) -> str:
    """Build SQL for every n-gram (``phrase``) of ``width`` words. A shorter text is one n-gram."""
    lead_exprs = ", ".join(f"lead(word, {offset}) OVER own" for offset in range(width))
    return f"""(
        FROM (SELECT id, i, n, least(n, {width}) AS width, concat_ws(' ', {lead_exprs}) AS phrase
              FROM {words_table} WINDOW own AS (PARTITION BY id ORDER BY i))
        WHERE i + width <= n + 1
    )"""


NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
    words AS ({_split_words_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _NOT_SPACE)}),
    shingles AS (SELECT DISTINCT id, phrase FROM {_ngrams_sql("words", 5)}),
    sizes AS (
        SELECT doc_id, count(phrase) AS n
        FROM documents LEFT JOIN shingles ON id = doc_id GROUP BY doc_id
    ),
    shared AS (
        SELECT l.id AS a, r.id AS b, count(*) AS n
        FROM shingles l JOIN shingles r USING (phrase) GROUP BY ALL
    ),
    links AS MATERIALIZED (
        SELECT a, b FROM shared JOIN sizes l ON l.doc_id = a JOIN sizes r ON r.doc_id = b
        WHERE 100 * shared.n >= 75 * (l.n + r.n - shared.n)
    ),
    reach(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, b FROM reach JOIN links ON a = other
    )
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

BENCHMARK_CONTAMINATION = f"""
WITH
    items AS ({_split_words_sql("benchmark", "item_id", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC)}),
    words AS MATERIALIZED ({_split_words_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC)}),
    runs AS ({" UNION ALL ".join(_ngrams_sql("words", width) for width in range(1, 11))}),
    hits AS (
        SELECT r.id, t.id::VARCHAR AS item, unnest(range(r.i, r.i + r.width)) AS i
        FROM runs r JOIN {_ngrams_sql("items", 10)} t USING (phrase)
    )
SELECT
    doc_id, count(DISTINCT i) AS n_words, count(DISTINCT i) FILTER (item NOTNULL) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM documents LEFT JOIN words ON id = doc_id LEFT JOIN hits USING (id, i)
GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
WITH
    words AS MATERIALIZED ({_split_words_sql("documents", "doc_id", "text", _NOT_SPACE)}),
    repeated AS (
        FROM {_ngrams_sql("words", 35)} WHERE width = 35
        QUALIFY count(*) OVER (PARTITION BY phrase) > 1
    ),
    removed AS (SELECT DISTINCT id, unnest(range(i, i + width)) AS i, true AS gone FROM repeated)
SELECT
    doc_id, count(word) AS n_words, count(gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words ON id = doc_id LEFT JOIN removed USING (id, i)
GROUP BY doc_id
"""
