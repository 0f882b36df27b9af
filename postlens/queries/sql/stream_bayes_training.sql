-- uses: example_terms, examples_light
WITH counts AS (
    SELECT model_label AS label, term, coalesce(sum(n) FILTER (label = model_label), 0)::BIGINT AS n
    FROM (SELECT *, unnest(['fake', 'real']) AS model_label
          FROM example_terms WHERE recipe = 'light' AND split = 'train')
    GROUP BY model_label, term
)
SELECT label, term, n, ln((n + 1) / sum(n + 1) OVER (PARTITION BY label)) AS weight, bias
FROM counts
JOIN (SELECT label, ln(count(*) / sum(count(*)) OVER ()) AS bias
      FROM examples_light WHERE split = 'train' GROUP BY label) USING (label)
