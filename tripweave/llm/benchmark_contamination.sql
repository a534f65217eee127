-- The words of each document that stand in a window of a benchmark item.
WITH item_words AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), document_words AS MATERIALIZED (
    SELECT row_number() OVER () AS document, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), windows AS (
    SELECT item_id, width,
        unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM (SELECT *, least(len(words), 10) AS width FROM item_words WHERE len(words) > 0)
), phrases AS (
    SELECT document, width, first_word, string_agg(word, ' ') OVER (
        PARTITION BY document, width ORDER BY first_word ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS phrase
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width
        FROM (SELECT document, unnest(range(len(words))) AS first_word, unnest(words) AS word FROM document_words))
), hits AS (
    SELECT document, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM (
        SELECT document, item_id, unnest(range(first_word, first_word + width)) AS word
        FROM phrases JOIN windows USING (phrase, width))
    GROUP BY document
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM document_words LEFT JOIN hits USING (document)
