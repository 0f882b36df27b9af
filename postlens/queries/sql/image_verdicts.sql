-- uses: multinomial_predictions
SELECT image_id, count(*) AS n_rows, count(*) FILTER (prediction = 'fake') AS n_predicted_fake,
       CASE WHEN 2 * n_predicted_fake >= n_rows THEN 'fake' ELSE 'real' END AS verdict,
       count(*) FILTER (label = 'fake') AS n_fake, count(*) FILTER (label = 'real') AS n_real,
       CASE WHEN n_fake > n_real THEN 'fake' WHEN n_real > n_fake THEN 'real' END AS majority_label
FROM (SELECT DISTINCT row_id, unnest(string_split(image_ids, ',')) AS image_id FROM test_posts)
JOIN multinomial_predictions USING (row_id)
WHERE image_id <> ''
GROUP BY image_id
