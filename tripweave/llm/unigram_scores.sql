-- Each document's log10 probability under the smoothed unigram counts of the training documents.
-- A space, which no word can be, stands for the end token.
-- DuckDB has no crc32, so the caller registers one.
WITH tokens AS MATERIALIZED (
    SELECT document, doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out,
        unnest(list_append(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM (SELECT row_number() OVER () AS document, * FROM documents)
), counts AS (
    SELECT token, count(*) AS occurrences FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(occurrences) AS n_known,
    (SELECT coalesce(sum(occurrences), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10(coalesce(occurrences, 0) + 0.1))
        - count(*) * (SELECT log10(coalesce(sum(occurrences), 0) + 0.1 * (count(*) + 1)) FROM counts) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY document, doc_id, held_out
