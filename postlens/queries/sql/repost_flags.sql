-- uses: flagged_posts
SELECT row_id, marker_handle, marker_word, handle_colon, hashtag, via, is_repost, whole_word_marker
FROM flagged_posts
WHERE split = 'train'
