SELECT row_id, post_id, image_ids, post_text, label
FROM train_posts
WHERE contains(image_ids, 'sandy')
ORDER BY row_id
LIMIT 61
