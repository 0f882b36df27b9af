-- uses: all_posts
SELECT split, row_id, row_number() OVER (ORDER BY split DESC, row_id) - 1 AS example_no, post_id, event, post_text,
       merged_label AS label
FROM all_posts
