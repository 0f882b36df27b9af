-- uses: bernoulli_model, bag_of_words, examples_no_reposts
WITH scores AS (
    SELECT row_id, examples.label,
           (SELECT max(bias) FROM bernoulli_model WHERE label = 'fake')
               + coalesce(sum(ln(presence / (1 - presence))) FILTER (model.label = 'fake'), 0) AS score_fake,
           (SELECT max(bias) FROM bernoulli_model WHERE label = 'real')
               + coalesce(sum(ln(presence / (1 - presence))) FILTER (model.label = 'real'), 0) AS score_real
    FROM examples_no_reposts AS examples
    LEFT JOIN bag_of_words USING (split, row_id)
    LEFT JOIN bernoulli_model AS model USING (term)
    WHERE split = 'test'
    GROUP BY row_id, examples.label
)
SELECT *, CASE WHEN score_real - score_fake > 1e-9 THEN 'real' ELSE 'fake' END AS prediction FROM scores
