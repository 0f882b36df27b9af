-- uses: all_posts, usable_samples
-- The grams of each post, and of each language sample under the split 'sample'.
WITH words AS (
    SELECT split, row_id,
       bare_text
           -- lower() maps one code point at a time, so dotted I and final sigma are done first.
           .replace('İ', 'i' || chr(775))
           .regexp_replace('([\p{Lu}\p{Ll}\p{Lt}]\p{Mn}*)Σ($|[^\p{Lu}\p{Ll}\p{Lt}])', '\1ς\2', 'g')
           .lower()
           .regexp_extract_all('\pL+') AS words
    FROM (SELECT split, row_id, bare_text FROM all_posts
          UNION ALL SELECT 'sample', sample_id, sample_text FROM usable_samples)
),
sized AS (
    SELECT *, unnest([1, 2, 3]) AS size FROM (SELECT split, row_id, ' ' || unnest(words) || ' ' AS padded FROM words)
)
SELECT split, row_id, gram, count(*) AS n
FROM (SELECT split, row_id, substr(padded, unnest(range(1, length(padded) - size + 2)), size) AS gram FROM sized)
WHERE gram <> ' '
GROUP BY ALL
