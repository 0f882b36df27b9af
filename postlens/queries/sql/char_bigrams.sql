-- uses: lowered_examples
WITH tokens AS (
    SELECT split, row_id, ' ' || unnest(regexp_extract_all(lowered, '[^\pZ\t-\r\x1c-\x1f\x85]+')) || ' ' AS padded
    FROM lowered_examples
    WHERE recipe = 'no_reposts' AND split <> 'prepared'
)
SELECT split, row_id, bigram, count(*) AS n
FROM (SELECT split, row_id, substr(padded, unnest(range(1, length(padded))), 2) AS bigram FROM tokens)
GROUP BY split, row_id, bigram
QUALIFY bool_or(split = 'train') OVER (PARTITION BY bigram)
