-- uses: example_terms
SELECT split, row_id, term, n
FROM example_terms
WHERE recipe = 'no_reposts' AND split <> 'prepared'
QUALIFY bool_or(split = 'train') OVER (PARTITION BY term)
