-- uses: all_posts
SELECT row_id, bare_text, nullif(count(bare_text) OVER (PARTITION BY bare_text), 0) AS frequency
FROM all_posts
WHERE split = 'train'
