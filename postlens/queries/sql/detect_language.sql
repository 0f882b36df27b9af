-- uses: detected_languages
SELECT split, row_id, detected AS lang FROM detected_languages WHERE split <> 'sample'
