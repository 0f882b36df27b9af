-- uses: flagged_posts
SELECT rule_no::INTEGER AS rule_no,
       ['marker_handle', 'marker_word', 'handle_colon', 'hashtag', 'via'][rule_no] AS rule_name,
       count(*) FILTER (flags[rule_no]) AS n_matching,
       count(*) FILTER (first_rule = rule_no) AS n_dropped,
       count(*) FILTER (first_rule = rule_no AND merged_label = 'fake') AS n_dropped_fake,
       count(*) FILTER (first_rule IS NULL OR first_rule > rule_no) AS n_left
FROM (SELECT merged_label, [marker_handle, marker_word, handle_colon, hashtag, via] AS flags,
             list_position(flags, true) AS first_rule, unnest(range(1, 6)) AS rule_no
      FROM flagged_posts WHERE split = 'train')
GROUP BY ALL
