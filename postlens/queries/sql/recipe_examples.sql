-- uses: prepared_posts
SELECT recipe, split, row_id,
       CASE WHEN split = 'test' AND recipe IN ('no_reposts', 'light') THEN raw_text ELSE prepared_text END
           AS example_text,
       merged_label AS label
FROM prepared_posts
WHERE split = 'test' OR (usable AND NOT (recipe = 'no_reposts' AND is_repost))
QUALIFY split = 'test' OR recipe IN ('no_reposts', 'light') OR 1 = row_number() OVER (
    PARTITION BY recipe, split, CASE recipe WHEN 'standard' THEN prepared_text ELSE bare_text END ORDER BY row_id
)
