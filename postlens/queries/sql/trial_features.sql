-- uses: trial_terms
SELECT trial, split, row_id, trial_examples.label, learns, term,
       n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY trial, split, row_id)) AS weight
FROM trial_examples
JOIN example_terms USING (recipe, split, row_id)
JOIN trial_terms USING (trial, term)
WHERE kept
