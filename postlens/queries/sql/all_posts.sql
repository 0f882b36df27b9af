SELECT *,
       split_part(image_ids, '_', 1) AS event,
       CASE WHEN label = 'humor' THEN 'fake' ELSE label END AS merged_label,
       regexp_replace(post_text, 'http[^\pZ\t-\r\x1c-\x1f\x85]+', '', 'g') AS bare_text
FROM (SELECT 'train' AS split, * FROM train_posts UNION ALL SELECT 'test', * FROM test_posts)
