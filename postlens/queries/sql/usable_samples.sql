SELECT *, (row_number() OVER (PARTITION BY lang ORDER BY sample_id) - 1) * 5
              // count(*) OVER (PARTITION BY lang) AS fold
FROM language_samples
WHERE lang IS NOT NULL AND sample_text IS NOT NULL
