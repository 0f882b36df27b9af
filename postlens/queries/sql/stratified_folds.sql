-- uses: examples_standard
SELECT row_id, label,
       ((row_number() OVER (PARTITION BY label ORDER BY row_id) - 1) * 20
           // count(*) OVER (PARTITION BY label))::INTEGER AS fold
FROM examples_standard
WHERE split = 'train'
