-- uses: prepared_posts
SELECT min(row_id) AS kept_row_id, prepared_text AS example_text, arg_min(merged_label, row_id) AS kept_label,
       count(*) FILTER (merged_label = 'fake') AS n_fake, count(*) FILTER (merged_label = 'real') AS n_real,
       CASE kept_label WHEN 'fake' THEN n_real > n_fake ELSE n_fake > n_real END AS outvoted
FROM prepared_posts
WHERE recipe = 'standard' AND split = 'train' AND usable
GROUP BY prepared_text
HAVING n_fake > 0 AND n_real > 0
