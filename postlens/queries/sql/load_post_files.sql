-- uses: file_records
SELECT * EXCLUDE (reason) FROM file_records WHERE reason IS NULL
