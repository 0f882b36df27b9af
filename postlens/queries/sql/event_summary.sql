-- uses: flagged_posts
SELECT split, event, count(*) AS n_rows, count(DISTINCT post_id) AS n_posts,
       count(*) FILTER (merged_label = 'fake') AS n_fake, count(*) FILTER (label = 'real') AS n_real,
       n_fake / nullif(n_fake + n_real, 0) AS fake_share,
       count(*) FILTER (is_repost) AS n_reposts, count(DISTINCT bare_text) AS n_texts
FROM flagged_posts
WHERE image_ids IS NOT NULL
GROUP BY split, event
