WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), occurrences AS (
    SELECT document, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), vocabulary AS (
    SELECT lang, term, 1 + 1000000000 * (count(*)::HUGEINT + 2)
        // sum(count(*) + 2) OVER (PARTITION BY lang) AS q
    FROM occurrences
    GROUP BY lang, term
    HAVING count(DISTINCT document) >= 10
), counts AS (
    SELECT lang, source, term, q, count(document) AS n
    FROM (SELECT DISTINCT lang, source FROM texts)
    LEFT JOIN vocabulary USING (lang)
    LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000 * (n::HUGEINT + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
    FROM counts
), parts AS (
    SELECT own.lang, own.source, 'pair' AS part, other.source AS item,
        sum((own.p - other.p) * (own.p - other.p) // (own.p + other.p)) AS value
    FROM shares AS own
    JOIN shares AS other ON own.lang = other.lang AND own.term IS NOT DISTINCT FROM other.term
        AND own.source <> other.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 10
