-- uses: trial_predictions
SELECT row_id, label, score_fake, score_real, prediction
FROM trial_predictions
WHERE trial = 'standard' AND split = 'test'
