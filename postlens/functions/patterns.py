r"""Java regular expressions for noise removal, tokenization and repost detection.

Java's ``\w`` and ``\s`` only match ASCII, so both classes are defined explicitly. Matching on the
Unicode whitespace property is about four times faster than listing its ranges.
"""

import numpy as np

from postlens.functions.code_points import build_char_class_body, find_code_point_ranges

# Character class bodies. LETTER is Unicode letters, WORD adds numbers and "_", and SPACE is Unicode
# whitespace plus the four ASCII separator control characters.
LETTER = build_char_class_body(find_code_point_ranges(np.strings.isalpha))
WORD = build_char_class_body(find_code_point_ranges(np.strings.isalnum)) + "_"
SPACE = r"\p{IsWhite_Space}\x1c\x1d\x1e\x1f"

# Noise patterns removed by the cleaners.
LINK = rf"http[^{SPACE}]+"
ESCAPED_LINK = rf"\\/[^{SPACE}]+"
ENTITY = rf"&[^{SPACE}]+"
MENTION = rf"@[{WORD}]+"
BARE_MENTION = rf"@[{WORD}]*"
ESCAPES = r"&amp;|\\n"
NON_WORD = rf"[^{WORD}{SPACE}]"
DIGIT = "[0-9]"
# Flags, pictographs and emoticons, and transport symbols.
EMOJI = r"[\x{1F1E0}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]"
# The first range also covers Chinese, Japanese and Korean scripts.
WIDE_EMOJI = r"[\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]"

# Tokenization patterns.
SPACE_RUN = rf"[{SPACE}]+"
TOKEN = rf"[^{SPACE}]+"
TERM = rf"[{WORD}]{{2,}}"
LETTER_RUN = f"[{LETTER}]+"

# Repost indicators: markers and hashtags for retweets, modified tweets and reposts.
MARKER = "(?:RT|rt|MT|mt|RP|rp)"
MARKER_HANDLE = f"{MARKER}:? @"
MARKER_IN_BACKSPACES = rf"\x08{MARKER}\x08"
# Java's lookbehind sees only half of a surrogate pair (letters above U+FFFF), so match the preceding character instead.
MARKER_AS_WORD = rf"(?:^|[^{WORD}]){MARKER}(?![{WORD}])"
HANDLE_COLON = rf"@[{WORD}]*+:"
REPOST_HASHTAG = "#(?:rt|RT|mt|MT|rp|retweet|Retweet|modifiedtweet|modifiedTweet|ModifiedTweet|repost|Repost)"
VIA_HANDLE = "via @"
