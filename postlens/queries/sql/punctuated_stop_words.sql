-- The stop words with the lone punctuation tokens that some recipes also drop.
SELECT word, lang FROM stop_words
UNION ALL
SELECT unnest([':', ';', '[', ']', '"', '''', '(', ')', '.', '?', '#', '@', '...']), NULL
