-- Near copies are judged here on all their shingles. The job estimates that share from a sketch, so the two can
-- differ for a text that is close to the limit.
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest([start, start + 1, start + 2]) AS word
        FROM (
            SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
                unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS content
            FROM texts
        )
        QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
    )
    GROUP BY doc_id
), lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
        regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS normalised
    FROM (SELECT doc_id, source, md5(body) AS digest, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE len(words) > 0
), distinct_texts AS (
    SELECT source, md5(body) AS digest, min(doc_id) AS first_id, any_value(words) AS words,
        count(*) OVER (PARTITION BY source) AS host_texts
    FROM texts
    GROUP BY source, body
), near_copies AS (
    SELECT first_id
    FROM (
        SELECT first_id, first_id > min(first_id) OVER (PARTITION BY source, shingle) AS is_known
        FROM (
            SELECT source, first_id,
                unnest(list_distinct([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)])) AS shingle
            FROM distinct_texts
        )
    )
    GROUP BY first_id
    HAVING avg(is_known::INT) > 0.67
), held_lines AS (
    SELECT lines.*, first_id, host_texts, first_id NOT IN (FROM near_copies) AS is_original
    FROM lines JOIN distinct_texts AS held ON lines.source IS NOT DISTINCT FROM held.source AND lines.digest = held.digest
), per_document AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS dup_lines, count(*) FILTER (goes) AS removed_lines,
        sum(len(words)) FILTER (goes) AS removed_words
    FROM (
        SELECT *, count(DISTINCT first_id) OVER holders AS n_texts,
            count(DISTINCT first_id) FILTER (is_original) OVER holders AS n_originals,
            first_id = min(first_id) OVER holders AND n_originals <= greatest(5, 0.02 * n_texts) AS is_keeper,
            n_texts > 5 AND (n_texts > 0.05 * host_texts OR n_originals > 10) AND NOT is_keeper AS goes
        FROM held_lines
        WINDOW holders AS (PARTITION BY source, normalised)
    )
    GROUP BY doc_id
), measures AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(dup_lines, 0) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(removed_lines, 0) AS n_removed_lines,
        coalesce(removed_words, 0)::BIGINT AS n_removed_words
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN per_document USING (doc_id)
), verdicts AS (
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        n_words - n_removed_words < 0.5 * n_words AS depleted
    FROM measures
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND NOT depleted AS kept, depleted, n_removed_lines, n_removed_words
FROM verdicts
