-- uses: flagged_posts
-- The two cleaners that keep punctuation, on both splits.
SELECT *,
       post_text
           .regexp_replace('@[\pL\pN_]*', '', 'g')
           .regexp_replace('[\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]', '', 'g')
           .regexp_replace('&amp;|\\n', '', 'g')
           .regexp_replace('http[^\pZ\t-\r\x1c-\x1f\x85]+', '', 'g')
           .regexp_replace('\\/[^\pZ\t-\r\x1c-\x1f\x85]+', '', 'g')
           .regexp_replace('[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g')
           .trim(' ') AS no_reposts_text,
       bare_text
           .regexp_replace('\\/[^\pZ\t-\r\x1c-\x1f\x85]+', '', 'g')
           .regexp_replace('@[\pL\pN_]+', '', 'g')
           .regexp_replace('&amp;|\\n', '', 'g')
           .regexp_replace('[\x{1F1E0}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]', '', 'g') AS light_text
FROM flagged_posts
