-- uses: load_post_files
SELECT source, source_no, post_id, regexp_replace(post_text, 'http[^\pZ\t-\r\x1c-\x1f\x85]+', '', 'g') AS bare_text,
       CASE WHEN label = 'humor' THEN 'fake' ELSE label END AS label,
       count(*) OVER (PARTITION BY bare_text) AS n_copies
FROM (SELECT 0 AS arrival, 'train_posts' AS source, row_id AS source_no, post_id, post_text, label FROM train_posts
      UNION ALL SELECT 1, file_name, record_no, post_id, post_text, label FROM load_post_files)
QUALIFY row_number() OVER (PARTITION BY bare_text ORDER BY arrival, source, source_no) = 1
