SELECT cleaner, count(*) FILTER (cleaned <> post_text) AS n_changed,
       sum(length(post_text) - length(cleaned))::BIGINT AS n_removed
FROM (
    SELECT post_text,
           regexp_replace(post_text, 'http[^\pZ\t-\r\x1c-\x1f\x85]+', '', 'g') AS link,
           regexp_replace(post_text, '\\/[^\pZ\t-\r\x1c-\x1f\x85]+', '', 'g') AS escaped_link,
           regexp_replace(post_text, '&[^\pZ\t-\r\x1c-\x1f\x85]+', '', 'g') AS entity,
           replace(post_text, '&amp;', '') AS amp,
           regexp_replace(post_text, '@[\pL\pN_]+', '', 'g') AS mention,
           regexp_replace(post_text, '@[\pL\pN_]*', '', 'g') AS bare_mention,
           replace(post_text, '\n', '') AS escaped_newline,
           regexp_replace(post_text, '[^\pL\pN_\pZ\t-\r\x1c-\x1f\x85]', '', 'g') AS non_word,
           regexp_replace(post_text, '[0-9]', '', 'g') AS digit,
           regexp_replace(post_text, '[\x{1F1E0}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]', '', 'g') AS emoji,
           regexp_replace(post_text, '[\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]', '', 'g')
               AS wide_emoji,
           trim(regexp_replace(post_text, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ' ') AS white_space
    FROM train_posts
) UNPIVOT (cleaned FOR cleaner IN (COLUMNS(* EXCLUDE (post_text))))
GROUP BY cleaner
