-- uses: trial_terms
SELECT trial AS recipe, term, df, df_fake, df / n_train AS df_share
FROM trial_terms
WHERE trial IN ('standard', 'lowercase', 'no_reposts', 'light') AND NOT kept
