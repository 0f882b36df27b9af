-- uses: all_posts
SELECT row_number() OVER (ORDER BY count(*) DESC, bare_text) AS count_rank, bare_text, count(*) AS n_rows,
       min(row_id) AS first_row_id, count(*) FILTER (merged_label = 'fake') AS n_fake,
       count(*) FILTER (merged_label = 'real') AS n_real
FROM all_posts
WHERE split = 'train' AND bare_text IS NOT NULL
GROUP BY bare_text
QUALIFY count_rank <= 100
