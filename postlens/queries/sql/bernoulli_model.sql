-- uses: example_terms
WITH present AS (
    SELECT model_label AS label, term, count(*) FILTER (label = model_label) AS n_present
    FROM (SELECT *, unnest(['fake', 'real']) AS model_label
          FROM example_terms WHERE recipe = 'no_reposts' AND split = 'train')
    GROUP BY model_label, term
),
sizes AS (
    SELECT label, count(*) AS n, sum(count(*)) OVER () AS n_all
    FROM recipe_examples WHERE recipe = 'no_reposts' AND split = 'train' GROUP BY label
)
SELECT label, term, n_present, (n_present + 1) / (n + 2) AS presence,
       ln(n / n_all) + sum(ln(1 - presence)) OVER (PARTITION BY label) AS bias
FROM present JOIN sizes USING (label)
