-- uses: recipe_examples
SELECT recipe, n_input, n_bad_label, n_reposts, n_input - n_bad_label - n_reposts - n_train AS n_duplicates,
       n_train, n_fake, n_empty
FROM (SELECT recipe, count(*) AS n_input, count(*) FILTER (NOT usable) AS n_bad_label,
             count(*) FILTER (usable AND is_repost AND recipe = 'no_reposts') AS n_reposts
      FROM prepared_posts WHERE split = 'train' GROUP BY recipe)
JOIN (SELECT recipe, count(*) AS n_train, count(*) FILTER (label = 'fake') AS n_fake,
             count(*) FILTER (example_text = '') AS n_empty
      FROM recipe_examples WHERE split = 'train' GROUP BY recipe) USING (recipe)
