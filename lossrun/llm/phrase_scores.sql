WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), windows AS (
    SELECT lang, unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three FROM split
), counts AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (SELECT lang, unnest([one, one || ' ' || two, one || ' ' || two || ' ' || three]) AS phrase
          FROM windows)
    WHERE phrase IS NOT NULL
    GROUP BY lang, phrase
    HAVING count(*) >= 10
), cuts AS (
    SELECT lang, phrase, f AS a, k,
           array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS tail
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts)
), scored AS (
    SELECT c.lang, c.phrase, a, h.f AS l, t.f AS r,
           (1000000::HUGEINT * a * a // (h.f::HUGEINT * t.f))::BIGINT AS score
    FROM cuts c
    JOIN counts h ON h.lang = c.lang AND h.phrase = head
    JOIN counts t ON t.lang = c.lang AND t.phrase = tail
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
), inner_phrases AS (
    SELECT lang, unnest([head, tail]) AS phrase, a AS longer FROM cuts
)
SELECT s.lang, row_number() OVER (PARTITION BY s.lang ORDER BY score DESC, a DESC, s.phrase) AS rank,
       s.phrase, a, l, r, n, score
FROM scored s
JOIN (SELECT lang, count(*) AS n FROM windows GROUP BY lang) totals ON totals.lang = s.lang
ANTI JOIN inner_phrases i ON i.lang = s.lang AND i.phrase = s.phrase AND 100 * longer >= 50 * a
QUALIFY rank <= 2000
