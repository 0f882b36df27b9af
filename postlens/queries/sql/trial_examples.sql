-- uses: lowered_examples, stratified_folds
-- A trial is one TF-IDF model: a recipe's own, one with another pruning limit, or one that holds out a fold.
WITH trials(trial, recipe, max_df_percent, held_fold) AS (
    VALUES ('standard', 'standard', 5, NULL), ('lowercase', 'lowercase', 20, NULL),
           ('no_reposts', 'no_reposts', 20, NULL), ('light', 'light', 10, NULL),
           ('limit 10', 'standard', 10, NULL), ('limit 20', 'standard', 20, NULL),
           ('limit 100', 'standard', 100, NULL)
    UNION ALL
    SELECT 'fold ' || fold, 'standard', 5, fold::INTEGER FROM range(5) AS folds(fold)
)
SELECT trial, recipe, max_df_percent, held_fold, split, row_id, label,
       split = 'train' AND (held_fold IS NULL OR held_fold <> fold // 4) AS learns
FROM lowered_examples
JOIN trials USING (recipe)
LEFT JOIN (SELECT row_id, fold FROM stratified_folds) USING (row_id)
