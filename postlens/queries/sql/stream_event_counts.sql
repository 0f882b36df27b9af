SELECT split_part(image_ids, '_', 1) AS event, count(DISTINCT feed_id) AS n_messages,
       count(DISTINCT post_id) AS n_posts, count(DISTINCT user_id) AS n_authors
FROM post_feed
WHERE image_ids IS NOT NULL
GROUP BY event
