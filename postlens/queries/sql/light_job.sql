-- uses: trial_metrics
SELECT n_train, n_terms, n_test, tp, fp, tn, fn, 100 * accuracy AS accuracy_percent, f1_fake
FROM trial_metrics
WHERE trial = 'light' AND split = 'test'
