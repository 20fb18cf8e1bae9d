-- uses: searched, dictionary
SELECT origin, id, kind, term, term_no FROM searched JOIN dictionary ON contains(search_text, term)
