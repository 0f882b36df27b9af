-- uses: column_info
SELECT split, n_rows, count(*)::INTEGER AS n_cols, table_nulls AS n_nulls FROM column_info GROUP BY ALL
