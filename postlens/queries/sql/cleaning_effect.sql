-- uses: trial_metrics
SELECT recipe, CASE split WHEN 'test' THEN 'raw' ELSE split END AS test_text, n_test, n_flipped,
       accuracy, f1_fake, f1_real
FROM trial_metrics
JOIN (SELECT trial, own.split, count(*) FILTER (own.prediction <> raw.prediction) AS n_flipped
      FROM trial_predictions AS own JOIN trial_predictions AS raw USING (trial, row_id)
      WHERE raw.split = 'test' GROUP BY ALL) USING (trial, split)
WHERE trial IN ('no_reposts', 'light')
