-- uses: lemmas, punctuated_stop_words
-- Every post under every recipe, before any row is dropped.
SELECT *, coalesce(lemmatised, '') AS prepared_text, coalesce(merged_label IN ('fake', 'real'), false) AS usable
FROM (SELECT *, unnest(['standard', 'lowercase', 'no_reposts', 'light']) AS recipe FROM flagged_posts)
LEFT JOIN (
    SELECT recipe, split, row_id, string_agg(lemma, ' ' ORDER BY place) AS lemmatised
    FROM recipe_tokens JOIN lemmas USING (token)
    WHERE token NOT IN (SELECT word FROM stop_words)
      AND (recipe <> 'no_reposts' OR token NOT IN (SELECT word FROM punctuated_stop_words))
    GROUP BY ALL
) USING (recipe, split, row_id)
