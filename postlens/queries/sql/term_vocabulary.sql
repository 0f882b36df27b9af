-- uses: trial_terms
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id, df, idf
FROM trial_terms
WHERE trial = 'standard' AND kept
