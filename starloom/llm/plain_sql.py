"""DuckDB SQL reference implementations of selected corpus queries over the same tables. Not designed to scale."""

DOCUMENT_WORDS = r"""
    WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)"""

WORDS_AFTER_DEDUP = f"""{DOCUMENT_WORDS},
    windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = 13 AS is_whole FROM words
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
    judged AS (SELECT *, is_whole AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS is_repeat FROM windows),
    marked AS (
        SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes FROM judged)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

RECORD_PER_PAGE = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    originals AS (
        SELECT *, CASE WHEN strlen(payload) >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END
                  AS refers_to
        FROM payloads)
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, 'ok' AS status
    FROM originals"""
