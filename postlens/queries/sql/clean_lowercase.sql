-- uses: all_posts
SELECT split, row_id,
       bare_text
           .regexp_replace('&[^\pZ\t-\r\x1c-\x1f\x85]+', '', 'g')
           .replace('\n', '')
           .regexp_replace('[^\pL\pN_\pZ\t-\r\x1c-\x1f\x85]', '', 'g')
           -- lower() maps one code point at a time, so dotted I and final sigma are done first.
           .replace('İ', 'i' || chr(775))
           .regexp_replace('([\p{Lu}\p{Ll}\p{Lt}]\p{Mn}*)Σ($|[^\p{Lu}\p{Ll}\p{Lt}])', '\1ς\2', 'g')
           .lower()
           .regexp_replace('[0-9\x{24C2}-\x{1F251}]', '', 'g') AS clean_text
FROM all_posts
