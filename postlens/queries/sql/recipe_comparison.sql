-- uses: trial_metrics
SELECT recipe, n_train, n_terms, n_test, tp, fp, tn, fn, accuracy, f1_fake, f1_real
FROM trial_metrics
WHERE trial = recipe AND split = 'test'
