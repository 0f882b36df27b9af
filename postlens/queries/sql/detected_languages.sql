-- uses: text_grams
-- Posts are judged by detector -1, which learns from all samples, and each sample by that of its fold.
WITH counts AS (
    SELECT detector, lang, gram, sum(n) AS n
    FROM (SELECT *, unnest(range(-1, 5)) AS detector FROM usable_samples)
    JOIN text_grams ON split = 'sample' AND row_id = sample_id
    WHERE detector <> fold
    GROUP BY ALL
),
known AS (SELECT DISTINCT detector, gram FROM counts),
totals AS (
    SELECT detector, lang, sum(n) + n_grams AS total
    FROM counts JOIN (SELECT detector, count(*) AS n_grams FROM known GROUP BY ALL) USING (detector)
    GROUP BY detector, lang, n_grams
),
texts AS (
    SELECT split, row_id, -1 AS detector FROM all_posts UNION ALL SELECT 'sample', sample_id, fold FROM usable_samples
),
scores AS (
    SELECT split, row_id, lang, sum(text_grams.n * ln((coalesce(counts.n, 0) + 1) / total)) AS score
    FROM texts
    JOIN text_grams USING (split, row_id)
    JOIN known USING (detector, gram)
    JOIN totals USING (detector)
    LEFT JOIN counts USING (detector, lang, gram)
    GROUP BY split, row_id, lang
    QUALIFY max(score) OVER (PARTITION BY split, row_id) - score <= 1e-9
)
SELECT split, row_id, coalesce(min(lang), 'N/A') AS detected
FROM texts LEFT JOIN scores USING (split, row_id)
GROUP BY ALL
