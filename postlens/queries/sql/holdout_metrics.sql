-- uses: trial_metrics
SELECT n_test, tp, fp, tn, fn, accuracy, precision_fake, recall_fake, f1_fake, f1_real
FROM trial_metrics
WHERE trial = 'standard' AND split = 'test'
