-- Each document's word counts, and whether it is too short or too repetitive to keep.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
           unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, len(words) - 3)]) AS phrase
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(5) steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(lines.n, 0) AS n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
