"""DuckDB expressions shared by the expected-result statements of the plans.

They restate the word and character rules of ``functions.text`` for DuckDB, whose
lists are one-based and whose ``length`` counts code points.
"""

# Words: pieces between single spaces, trailing empty pieces dropped.
TOKENS = ("(CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] "
          "ELSE string_split(rtrim(text, ' '), ' ') END)")

# Length in UTF-16 code units; code points above U+FFFF count two, empty text one.
CHARS = ("(CASE WHEN text = '' THEN 1 ELSE "
         "length(regexp_replace(text, '[\\x{10000}-\\x{10FFFF}]', 'xx', 'g')) END)")

# Hashtags: words starting with '#'.
TAGS = f"list_filter({TOKENS}, lambda w: starts_with(w, '#'))"

# Distinct statuses of the feed with their earliest delivery.
STATUSES = ("(SELECT status_id, any_value(user_id) AS user_id, any_value(created_at) AS created_at, "
            "any_value(lang) AS lang, arg_min(text, received_at) AS text, "
            "min(received_at) AS first_received_at FROM feed_posts GROUP BY status_id)")
