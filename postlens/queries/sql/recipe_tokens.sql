-- uses: clean_standard, clean_lowercase, cleaned_posts
SELECT recipe, split, row_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
FROM (SELECT *, regexp_extract_all(clean_text, '[^\pZ\t-\r\x1c-\x1f\x85]+') AS tokens
      FROM (SELECT 'standard' AS recipe, * FROM clean_standard
            UNION ALL SELECT 'lowercase', * FROM clean_lowercase
            UNION ALL SELECT 'no_reposts', split, row_id, no_reposts_text FROM cleaned_posts
            UNION ALL SELECT 'light', split, row_id, light_text FROM cleaned_posts))
