-- uses: trial_terms
SELECT event, count(DISTINCT row_id) AS n_rows,
       coalesce(sum(n) FILTER (kept), 0)::BIGINT AS n_known,
       coalesce(sum(n) FILTER (NOT kept), 0)::BIGINT AS n_pruned,
       coalesce(sum(n) FILTER (kept IS NULL), 0)::BIGINT AS n_unseen,
       n_rows - count(DISTINCT row_id) FILTER (kept) AS n_blind_rows
FROM all_posts
LEFT JOIN (FROM example_terms WHERE recipe = 'standard') USING (split, row_id)
LEFT JOIN (FROM trial_terms WHERE trial = 'standard') USING (term)
WHERE split = 'test' AND image_ids IS NOT NULL
GROUP BY event
