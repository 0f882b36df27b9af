-- uses: cleaned_posts
SELECT row_id, light_text AS clean_text FROM cleaned_posts WHERE split = 'train'
