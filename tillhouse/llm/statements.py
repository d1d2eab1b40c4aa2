"""Reference DuckDB SQL for the corpus queries, written for clarity rather than speed."""

EXACT_DUPLICATES_SQL = """
SELECT
    doc_id,
    max(doc_id) OVER same_text AS keep_id,
    count(*) OVER same_text AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER same_text AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

REMOVE_REPEATED_WORDS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT *, list(word) OVER onward AS run
    FROM words
    WINDOW onward AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, len(run) = 13 AND doc_id IS DISTINCT FROM min(doc_id) OVER same_run AS is_repeat
    FROM runs
    WINDOW same_run AS (PARTITION BY run)
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY row_no ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT
    texts.doc_id,
    count(word) AS n_words,
    count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (row_no)
GROUP BY row_no, texts.doc_id
"""
