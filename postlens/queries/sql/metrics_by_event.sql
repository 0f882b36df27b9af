-- uses: multinomial_predictions
SELECT event, event IN (SELECT event FROM all_posts WHERE split = 'train' AND image_ids IS NOT NULL)
           AS seen_in_training,
       count(label) AS n_test,
       count(*) FILTER (label = 'fake' AND prediction = 'fake') AS tp,
       count(*) FILTER (label = 'real' AND prediction = 'fake') AS fp,
       count(*) FILTER (label = 'real' AND prediction = 'real') AS tn,
       count(*) FILTER (label = 'fake' AND prediction = 'real') AS fn,
       coalesce(count(*) FILTER (label = prediction) / nullif(n_test, 0), 0) AS accuracy,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_fake
FROM multinomial_predictions
JOIN (SELECT row_id, event FROM all_posts WHERE split = 'test' AND image_ids IS NOT NULL) USING (row_id)
WHERE label IS NOT NULL
GROUP BY event
