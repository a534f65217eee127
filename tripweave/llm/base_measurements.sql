-- The words, symbols and repetitions of each document, and whether they fail the base policy.
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS document, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeated_windows AS (
    FROM (
        SELECT document, first_word, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
        FROM (SELECT document, unnest(range(len(words))) AS first_word, unnest(words) AS word FROM split)
        WINDOW text AS (PARTITION BY document ORDER BY first_word))
    WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY document, phrase) > 1
), repeats AS (
    SELECT document, count(DISTINCT word) AS repeated
    FROM (SELECT document, unnest(range(first_word, first_word + 3)) AS word FROM repeated_windows)
    GROUP BY document
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (document)
