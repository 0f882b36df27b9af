-- uses: all_posts
-- The patterns are the retweet, modified-tweet and repost markers and tags.
SELECT *,
       coalesce(post_text, '') AS raw_text,
       regexp_matches(raw_text, '(RT|rt|MT|mt|RP|rp):? @') AS marker_handle,
       regexp_matches(raw_text, '\x08(RT|rt|MT|mt|RP|rp)\x08') AS marker_word,
       regexp_matches(raw_text, '@[\pL\pN_]*:') AS handle_colon,
       regexp_matches(raw_text,
           '#(rt|RT|mt|MT|rp|retweet|Retweet|modifiedtweet|modifiedTweet|ModifiedTweet|repost|Repost)') AS hashtag,
       contains(raw_text, 'via @') AS via,
       marker_handle OR marker_word OR handle_colon OR hashtag OR via AS is_repost,
       list_has_any(regexp_extract_all(raw_text, '[\pL\pN_]+'), ['RT', 'rt', 'MT', 'mt', 'RP', 'rp'])
           AS whole_word_marker
FROM all_posts
