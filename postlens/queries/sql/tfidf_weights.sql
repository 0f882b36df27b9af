-- uses: trial_features, term_vocabulary
SELECT split, row_id, term, term_id, weight
FROM trial_features JOIN term_vocabulary USING (term)
WHERE trial = 'standard' AND split <> 'prepared'
