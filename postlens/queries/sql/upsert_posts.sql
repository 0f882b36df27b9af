-- uses: load_post_files
WITH stored AS (
    SELECT post_id, struct_pack(post_text, user_id, image_ids, username, posted_at, label) AS earlier
    FROM train_posts WHERE post_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY row_id DESC) = 1
),
delivered AS (
    SELECT post_id, struct_pack(post_text, user_id, image_ids, username, posted_at, label) AS later
    FROM load_post_files WHERE post_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY file_name DESC, record_no DESC) = 1
)
SELECT post_id, unnest(coalesce(later, earlier)),
       CASE WHEN earlier IS NULL THEN 'inserted'
            WHEN later IS NOT NULL AND later IS DISTINCT FROM earlier THEN 'updated'
            ELSE 'unchanged' END AS status
FROM stored FULL JOIN delivered USING (post_id)
