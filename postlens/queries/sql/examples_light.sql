-- uses: recipe_examples
SELECT * EXCLUDE (recipe) FROM recipe_examples WHERE recipe = 'light'
