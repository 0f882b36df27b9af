-- uses: lemmas
SELECT token, lemma, count(*) AS n_uses
FROM recipe_tokens JOIN lemmas USING (token)
WHERE recipe = 'standard' AND split = 'train'
GROUP BY ALL
