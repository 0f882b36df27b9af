-- uses: flagged_posts
SELECT split, row_id,
       raw_text
           -- lower() maps one code point at a time, so dotted I and final sigma are done first.
           .replace('İ', 'i' || chr(775))
           .regexp_replace('([\p{Lu}\p{Ll}\p{Lt}]\p{Mn}*)Σ($|[^\p{Lu}\p{Ll}\p{Lt}])', '\1ς\2', 'g')
           .lower()
           .regexp_extract_all('[\pL\pN_]{2,}')
           .list_filter(lambda term: NOT list_contains(listed, term)) AS terms
FROM (SELECT *, (SELECT coalesce(list(word), []) FROM term_stop_words) AS listed FROM flagged_posts)
