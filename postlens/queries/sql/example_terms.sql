-- uses: lowered_examples
SELECT recipe, split, row_id, label, term, count(*) AS n
FROM (SELECT *, unnest(regexp_extract_all(lowered, '[\pL\pN_]{2,}')) AS term FROM lowered_examples)
WHERE term NOT IN (SELECT word FROM term_stop_words)
GROUP BY ALL
