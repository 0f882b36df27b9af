SELECT feed_id, post_id, regexp_replace(post_text, 'http[^\pZ\t-\r\x1c-\x1f\x85]+', '', 'g') AS bare_text,
       count(*) OVER (PARTITION BY bare_text) AS n_copies
FROM (SELECT DISTINCT * FROM post_feed)
QUALIFY row_number() OVER (PARTITION BY bare_text ORDER BY feed_id) = 1
