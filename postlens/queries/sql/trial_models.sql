-- uses: trial_features
WITH masses AS (
    SELECT trial, model_label AS label, term, coalesce(sum(weight) FILTER (label = model_label), 0) AS mass
    FROM (SELECT *, unnest(['fake', 'real']) AS model_label FROM trial_features WHERE learns)
    GROUP BY trial, model_label, term
),
priors AS (
    SELECT trial, label, ln(count(*) / sum(count(*)) OVER (PARTITION BY trial)) AS bias
    FROM trial_examples WHERE learns GROUP BY trial, label
)
SELECT trial, label, term, ln((mass + 1) / sum(mass + 1) OVER (PARTITION BY trial, label)) AS weight, bias
FROM masses JOIN priors USING (trial, label)
