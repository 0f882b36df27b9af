-- uses: multinomial_predictions
WITH margins AS MATERIALIZED (
    SELECT round(score_fake - score_real, 6) + 0 AS margin, label = 'fake' AS fake
    FROM multinomial_predictions WHERE label IN ('fake', 'real')
),
points AS (
    SELECT row_number() OVER (ORDER BY threshold DESC) AS point_no, threshold,
           (SELECT count(*) FROM margins WHERE fake AND margin >= threshold) AS tp,
           (SELECT count(*) FROM margins WHERE NOT fake AND margin >= threshold) AS fp,
           (SELECT count(*) FROM margins WHERE NOT fake AND margin < threshold) AS tn,
           (SELECT count(*) FROM margins WHERE fake AND margin < threshold) AS fn
    FROM (SELECT DISTINCT margin AS threshold FROM margins)
)
SELECT *, tp / (tp + fp) AS precision_fake, coalesce(tp / nullif(tp + fn, 0), 0) AS recall_fake,
       2 * tp / (2 * tp + fp + fn) AS f1_fake,
       (SELECT avg((sign(one.margin - other.margin) + 1) / 2)
        FROM margins AS one JOIN margins AS other ON one.fake > other.fake) AS roc_auc
FROM points
