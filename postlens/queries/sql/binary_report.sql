-- uses: multinomial_predictions
SELECT tally,
       count(*) FILTER (positive AND prediction = 'fake') AS tp,
       count(*) FILTER (NOT positive AND prediction = 'fake') AS fp,
       count(*) FILTER (NOT positive AND prediction = 'real') AS tn,
       count(*) FILTER (positive AND prediction = 'real') AS fn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_fake, coalesce(tp / nullif(tp + fn, 0), 0) AS recall_fake,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (SELECT *, label IS NOT DISTINCT FROM 'fake' AS positive, unnest(['lenient', 'strict']) AS tally
      FROM multinomial_predictions)
WHERE tally = 'lenient' OR label IN ('fake', 'real')
GROUP BY tally
