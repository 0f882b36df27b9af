-- uses: no_reposts_tokens, punctuated_stop_words
SELECT word, n_lists, count(row_id) AS n_removed, count(DISTINCT row_id) AS n_rows
FROM (SELECT word, count(DISTINCT lang) AS n_lists FROM punctuated_stop_words GROUP BY word)
LEFT JOIN (FROM no_reposts_tokens WHERE split = 'train') ON word = token
GROUP BY ALL
