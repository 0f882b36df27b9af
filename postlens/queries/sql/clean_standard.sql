-- uses: all_posts
SELECT split, row_id,
       bare_text
           .regexp_replace('\\/[^\pZ\t-\r\x1c-\x1f\x85]+', '', 'g')
           .regexp_replace('@[\pL\pN_]+', '', 'g')
           .replace('&amp;', '')
           .replace('\n', '')
           .regexp_replace('[^\pL\pN_\pZ\t-\r\x1c-\x1f\x85]|[0-9]', '', 'g') AS clean_text
FROM all_posts
