-- Each language's best collocations of 2 and 3 words, with 128-bit arithmetic.
WITH pieces AS (
    SELECT row_number() OVER () AS piece, lang, regexp_extract_all(piece_text, '[^ \t]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[.,;:!?\n\x0B\x0C\r]')) AS piece_text
          FROM documents)
), occurrences AS (
    SELECT lang, size, unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS phrase
    FROM pieces, (SELECT unnest([1, 2, 3]) AS size)
), counts AS (
    SELECT lang, size, phrase, count(*) AS f FROM occurrences GROUP BY ALL
), totals AS (
    SELECT lang, sum(f) AS n FROM counts WHERE size = 1 GROUP BY lang
), phrases AS (
    SELECT * FROM counts WHERE size > 1 AND f >= 10
), cuts AS (
    SELECT p.lang, p.size, p.phrase, p.f AS a, cut, l.f AS l, r.f AS r,
           (1000000::HUGEINT * p.f * p.f) // (l.f::HUGEINT * r.f) AS score
    FROM (SELECT *, unnest(range(1, size)) AS cut FROM phrases) p
    JOIN counts l ON l.lang = p.lang AND l.phrase = p.phrase[:cut]
    JOIN counts r ON r.lang = p.lang AND r.phrase = p.phrase[cut + 1:]
), worst AS (
    SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1
), absorbed AS (
    SELECT lang, part AS phrase, max(f) AS f
    FROM (SELECT lang, f, unnest([phrase[:2], phrase[2:]]) AS part FROM phrases WHERE size = 3) GROUP BY ALL
), ranked AS (
    SELECT w.lang, array_to_string(w.phrase, ' ') AS phrase, a, l, r, score
    FROM worst w LEFT JOIN absorbed b ON b.lang = w.lang AND b.phrase = w.phrase
    WHERE b.f IS NULL OR 100 * b.f < 50 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r,
       n::BIGINT AS n, score::BIGINT AS score
FROM ranked JOIN totals USING (lang)
QUALIFY rank <= 2000
