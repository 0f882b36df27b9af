-- uses: all_posts
SELECT split,
       unnest(range(7))::INTEGER AS column_no,
       unnest(['post_id', 'post_text', 'user_id', 'image_ids', 'username', 'posted_at', 'label']) AS column_name,
       unnest([post_id::VARCHAR, post_text, user_id::VARCHAR, image_ids, username, posted_at, label]) AS cell
FROM all_posts
