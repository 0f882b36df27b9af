-- uses: detected_languages
SELECT lang, detected, count(*) AS n_samples, count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share
FROM detected_languages JOIN usable_samples ON split = 'sample' AND row_id = sample_id
GROUP BY lang, detected
