-- uses: all_posts
SELECT row_id, post_id, bare_text, merged_label AS label, count(*) OVER (PARTITION BY bare_text) AS n_copies
FROM all_posts
WHERE split = 'train'
QUALIFY row_number() OVER (PARTITION BY bare_text ORDER BY row_id) = 1
