SELECT row_number() OVER (ORDER BY row_id) - 1 AS row_no, post_id, nullif(post_text, '') AS post_text, user_id,
       nullif(image_ids, '') AS image_ids, nullif(username, '') AS username, nullif(posted_at, '') AS posted_at,
       nullif(label, '') AS label
FROM train_posts
