-- uses: recipe_tokens
WITH tokens AS (SELECT DISTINCT token FROM recipe_tokens),
-- Endings of regular plural nouns, each with the ending of its singular.
endings(plural, singular) AS (
    VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'), ('shes', 'sh'),
           ('men', 'man'), ('ies', 'y')
),
candidates AS (
    SELECT token, token AS lemma FROM tokens
    UNION ALL
    SELECT token, lemma FROM tokens JOIN noun_exceptions ON token = form
    UNION ALL
    SELECT token, left(token, length(token) - length(plural)) || singular
    FROM tokens JOIN endings ON ends_with(token, plural)
    WHERE token NOT IN (SELECT form FROM noun_exceptions)
)
SELECT token, coalesce(first(lemma ORDER BY length(lemma), lemma <> token, lemma), token) AS lemma
FROM tokens LEFT JOIN (FROM candidates SEMI JOIN noun_lemmas USING (lemma)) USING (token)
GROUP BY token
