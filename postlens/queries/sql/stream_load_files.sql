-- uses: file_records
SELECT file_name, count(record_no) AS n_records, n_records - count(reason) AS n_accepted,
       count(reason) AS n_rejected,
       count(*) FILTER (reason IS NULL AND label IN ('real', 'fake', 'humor')) AS n_labelled
FROM (SELECT DISTINCT file_name FROM post_lines) LEFT JOIN file_records USING (file_name)
GROUP BY file_name
