-- uses: text_grams
SELECT lang, gram, n, ln((n + 1) / (sum(n) OVER (PARTITION BY lang) + count(DISTINCT gram) OVER ())) AS log_prob
FROM (SELECT lang, gram, sum(n)::BIGINT AS n
      FROM text_grams JOIN usable_samples ON split = 'sample' AND row_id = sample_id GROUP BY ALL)
