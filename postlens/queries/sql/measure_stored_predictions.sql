-- uses: holdout_metrics
SELECT (SELECT count(*) FROM test_posts) AS n_predictions,
       (SELECT count(*) FROM test_posts WHERE label IS NULL) AS n_unlabelled, *
FROM holdout_metrics
