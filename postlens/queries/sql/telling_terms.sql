-- uses: multinomial_model, term_vocabulary
SELECT label, row_number() OVER (PARTITION BY label ORDER BY round(log_ratio, 9) DESC, term)::INTEGER AS term_rank,
       term, log_ratio, df
FROM (SELECT own.label, term, own.weight - other.weight AS log_ratio
      FROM multinomial_model AS own JOIN multinomial_model AS other USING (term)
      WHERE own.label <> other.label)
JOIN term_vocabulary USING (term)
QUALIFY term_rank <= 50
