-- uses: flagged_posts
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_no, post_id, post_text, merged_label AS label
FROM flagged_posts
WHERE split = 'train' AND NOT is_repost
