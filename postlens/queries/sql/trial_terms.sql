-- uses: trial_examples, example_terms
SELECT trial, term, n_train, count(*) AS df, count(*) FILTER (label = 'fake') AS df_fake,
       df * 100 <= n_train * max_df_percent AS kept, ln((1 + n_train) / (1 + df)) + 1 AS idf
FROM (SELECT *, count(*) OVER (PARTITION BY trial) AS n_train FROM trial_examples WHERE learns)
JOIN example_terms USING (recipe, split, row_id, label)
GROUP BY trial, term, n_train, max_df_percent
