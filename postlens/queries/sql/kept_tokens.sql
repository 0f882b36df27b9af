-- uses: no_reposts_tokens, punctuated_stop_words
SELECT row_id, coalesce(list(token ORDER BY place) FILTER (NOT listed), []) AS tokens,
       count(*) FILTER (listed) AS n_removed
FROM train_posts
LEFT JOIN (SELECT *, token IN (SELECT word FROM punctuated_stop_words) AS listed
           FROM no_reposts_tokens WHERE split = 'train') USING (row_id)
GROUP BY row_id
