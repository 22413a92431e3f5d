-- Each language's 2,000 best collocations, from the counts of all phrases of up to three words.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), places AS (
    SELECT lang, unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3 FROM pieces
), counts AS (
    SELECT lang, phrase, count(*) AS f
    FROM (SELECT lang, unnest([w1, w1 || ' ' || w2, w1 || ' ' || w2 || ' ' || w3]) AS phrase FROM places)
    WHERE phrase IS NOT NULL
    GROUP BY ALL
), candidates AS (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words
    FROM counts
    WHERE f >= 10 AND contains(phrase, ' ')
), cuts AS (
    SELECT lang, phrase, a, k, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS tail
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates)
), inner_phrases AS (
    SELECT lang, unnest([head, tail]) AS phrase, a AS longer FROM cuts
), weakest AS (
    SELECT cuts.lang, cuts.phrase, a, heads.f AS l, tails.f AS r,
        (1000000::HUGEINT * a * a // (heads.f::HUGEINT * tails.f))::BIGINT AS score
    FROM cuts
    JOIN counts AS heads ON heads.lang = cuts.lang AND heads.phrase = head
    JOIN counts AS tails ON tails.lang = cuts.lang AND tails.phrase = tail
    ANTI JOIN inner_phrases AS inside
        ON inside.lang = cuts.lang AND inside.phrase = cuts.phrase AND 100 * longer >= 50 * a
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
