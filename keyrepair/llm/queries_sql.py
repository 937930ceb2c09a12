"""DuckDB SQL reference implementations of some of the corpus reports."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), described AS (
    SELECT page_id, strlen(payload) AS payload_bytes,
           unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY payload) AS original
    FROM payloads
)
SELECT page_id, payload_bytes,
       array_to_string(list_transform(range(32), lambda digit: substr(
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', 1 + ('0b' || substr(bits, 1 + 5 * digit, 5))::INT, 1
       )), '') AS payload_digest,
       if(page_id IS NOT DISTINCT FROM original, 'response', 'revisit') AS record_type,
       if(page_id IS NOT DISTINCT FROM original, NULL, original) AS refers_to
FROM described
"""

REPEATED_WINDOWS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS wording
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, wording IS NOT NULL AND min(doc_id) OVER (PARTITION BY wording) < doc_id AS late
    FROM windows
), covered AS (
    SELECT *, bool_or(late) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

# DuckDB has no CRC-32, so the held-out ids are passed in through the ``held_out_ids`` placeholder.
ADD_ONE_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, list_contains({held_out_ids}, doc_id) AS held_out,
           unnest(list_append(regexp_extract_all(translate(
               coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ), '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
