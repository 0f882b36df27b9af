-- uses: trial_models
SELECT trial_examples.*,
       bias_fake + coalesce(sum_fake, 0) AS score_fake, bias_real + coalesce(sum_real, 0) AS score_real,
       CASE WHEN score_real - score_fake > 1e-9 THEN 'real' ELSE 'fake' END AS prediction
FROM trial_examples
JOIN (SELECT trial, max(bias) FILTER (label = 'fake') AS bias_fake, max(bias) FILTER (label = 'real') AS bias_real
      FROM trial_models GROUP BY trial) USING (trial)
LEFT JOIN (SELECT trial, split, row_id,
                  sum(f.weight * m.weight) FILTER (m.label = 'fake') AS sum_fake,
                  sum(f.weight * m.weight) FILTER (m.label = 'real') AS sum_real
           FROM trial_features AS f JOIN trial_models AS m USING (trial, term)
           WHERE NOT learns GROUP BY ALL) USING (trial, split, row_id)
WHERE NOT learns
