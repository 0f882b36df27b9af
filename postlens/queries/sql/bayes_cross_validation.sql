-- uses: trial_metrics
SELECT held_fold AS fold, n_train, n_terms, n_test AS n_held, accuracy FROM trial_metrics WHERE split = 'train'
