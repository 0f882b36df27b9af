-- Each file is put together as one text and cut by a pattern that matches a whole record.
WITH bodies AS (
    SELECT file_name, array_to_string(list(line_text ORDER BY line_id)[2:], chr(10)) || chr(10) AS body
    FROM post_lines GROUP BY file_name
),
cut AS (
    SELECT file_name,
           body.regexp_extract_all('((?:"(?:[^"]|"")*"|[^\t\n]*)(?:\t(?:"(?:[^"]|"")*"|[^\t\n]*))*)\n', 1)
               .list_filter(lambda record: record <> '') AS records
    FROM bodies
),
split_up AS (
    SELECT file_name, record_no,
           regexp_extract_all(record || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1).list_transform(
               lambda field: nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
           ) AS fields
    FROM (SELECT file_name, unnest(records) AS record, generate_subscripts(records, 1) AS record_no FROM cut)
)
SELECT file_name, record_no,
       if(regexp_full_match(fields[1], '-?[0-9]+'), try_cast(fields[1] AS BIGINT), NULL) AS post_id,
       fields[2] AS post_text,
       if(regexp_full_match(fields[3], '-?[0-9]+'), try_cast(fields[3] AS BIGINT), NULL) AS user_id,
       fields[4] AS image_ids, fields[5] AS username, fields[6] AS posted_at, fields[7] AS label,
       CASE WHEN len(fields) > 7 THEN 'too_many_fields'
            WHEN fields[1] IS NOT NULL AND post_id IS NULL THEN 'bad_post_id'
            WHEN fields[3] IS NOT NULL AND user_id IS NULL THEN 'bad_user_id' END AS reason
FROM split_up
