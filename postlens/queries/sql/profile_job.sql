-- uses: table_shapes, label_counts, event_counts, language_counts
SELECT split, n_rows, n_cols, n_nulls, n_posts, n_texts,
       coalesce(n_labels, 0) AS n_labels, coalesce(n_events, 0) AS n_events, n_languages,
       top_label, top_event, top_language
FROM table_shapes
JOIN (SELECT split, count(DISTINCT post_id) AS n_posts, count(DISTINCT post_text) AS n_texts
      FROM all_posts GROUP BY split) USING (split)
LEFT JOIN (SELECT split, count(*) AS n_labels, arg_min(label, count_rank) AS top_label
           FROM label_counts GROUP BY split) USING (split)
LEFT JOIN (SELECT split, count(*) AS n_events, arg_min(event, count_rank) AS top_event
           FROM event_counts GROUP BY split) USING (split)
JOIN (SELECT split, count(*) AS n_languages, arg_min(lang, count_rank) AS top_language
      FROM language_counts GROUP BY split) USING (split)
