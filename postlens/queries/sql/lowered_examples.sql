-- uses: recipe_examples
-- The examples in lower case, with the test posts once more in prepared form as the split 'prepared'.
SELECT *,
       example_text
           -- lower() maps one code point at a time, so dotted I and final sigma are done first.
           .replace('İ', 'i' || chr(775))
           .regexp_replace('([\p{Lu}\p{Ll}\p{Lt}]\p{Mn}*)Σ($|[^\p{Lu}\p{Ll}\p{Lt}])', '\1ς\2', 'g')
           .lower() AS lowered
FROM (FROM recipe_examples
      UNION ALL
      SELECT recipe, 'prepared', row_id, prepared_text, merged_label FROM prepared_posts WHERE split = 'test')
