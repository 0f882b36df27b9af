-- uses: trial_metrics
SELECT max_df_percent, n_terms, n_test, accuracy, f1_fake, f1_real
FROM trial_metrics
WHERE recipe = 'standard' AND held_fold IS NULL AND split = 'test'
