-- uses: checked_lines
SELECT * EXCLUDE (cache_date, good) FROM checked_lines WHERE good
