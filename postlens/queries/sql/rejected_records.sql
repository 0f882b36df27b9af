-- uses: file_records
SELECT file_name, record_no, reason FROM file_records WHERE reason IS NOT NULL
