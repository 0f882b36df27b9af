-- uses: cleaned_posts
SELECT split, row_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
FROM (SELECT *, regexp_extract_all(no_reposts_text, '[^\pZ\t-\r\x1c-\x1f\x85]+') AS tokens FROM cleaned_posts)
