-- uses: trial_predictions
SELECT trial, recipe, max_df_percent, held_fold, split, n_train, n_terms,
       count(label) AS n_test,
       count(*) FILTER (label = 'fake' AND prediction = 'fake') AS tp,
       count(*) FILTER (label = 'real' AND prediction = 'fake') AS fp,
       count(*) FILTER (label = 'real' AND prediction = 'real') AS tn,
       count(*) FILTER (label = 'fake' AND prediction = 'real') AS fn,
       coalesce(count(*) FILTER (label = prediction) / nullif(n_test, 0), 0) AS accuracy,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_fake,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_fake, coalesce(tp / nullif(tp + fn, 0), 0) AS recall_fake,
       coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0) AS f1_real
FROM trial_predictions
JOIN (SELECT trial, n_train, count(*) FILTER (kept) AS n_terms FROM trial_terms GROUP BY ALL) USING (trial)
GROUP BY trial, recipe, max_df_percent, held_fold, split, n_train, n_terms
