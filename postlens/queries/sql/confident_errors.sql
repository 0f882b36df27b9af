-- uses: multinomial_predictions
SELECT label, row_number() OVER (PARTITION BY label ORDER BY round(margin, 9) DESC, row_id)::INTEGER AS error_rank,
       row_id, post_text, margin
FROM (SELECT *, abs(score_fake - score_real) AS margin FROM multinomial_predictions)
JOIN (SELECT row_id, post_text FROM test_posts) USING (row_id)
WHERE label IN ('fake', 'real') AND label <> prediction
QUALIFY error_rank <= 50
