WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
raw_lines AS (
    SELECT doc_id, source, md5(text) AS content, unnest(string_split(text, chr(10))) AS line
    FROM texts
),
lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS words
    FROM raw_lines
    WHERE len(words) > 0
),
boilerplate AS (
    SELECT source, words
    FROM lines
    GROUP BY source, words
    HAVING count(DISTINCT content) > 100 OR count(DISTINCT content) > greatest(
        5, 0.005 * (SELECT count(DISTINCT text) FROM texts WHERE texts.source IS NOT DISTINCT FROM lines.source)
    )
),
removed AS (
    SELECT doc_id, count(*) AS n_lines, sum(len(lines.words)) AS n_words
    FROM lines
    JOIN boilerplate ON lines.source IS NOT DISTINCT FROM boilerplate.source AND lines.words = boilerplate.words
    GROUP BY doc_id
),
windows AS (
    SELECT doc_id, start,
        list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)
),
repeated_windows AS (
    SELECT doc_id, start
    FROM windows
    WHERE len(run) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, array_to_string(run, ' ')) > 1
),
repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_words
    FROM repeated_windows, range(8) AS steps(step)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        (SELECT count(*) - count(DISTINCT line) FROM lines WHERE lines.doc_id = texts.doc_id) AS n_dup_lines,
        coalesce(repeated.n_words, 0) AS n_repeat_words,
        coalesce(removed.n_words, 0)::BIGINT AS n_removed_words,
        coalesce(removed.n_lines, 0) AS n_removed_lines
    FROM texts
    LEFT JOIN repeated USING (doc_id)
    LEFT JOIN removed USING (doc_id)
),
judged AS (
    SELECT *,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        n_removed_words > 0 AND (n_words - n_removed_words < 20 OR 2 * n_removed_words > n_words) AS depleted
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND NOT depleted AS kept, depleted, n_removed_words, n_removed_lines
FROM judged
