-- uses: numbered_loaded_lines
SELECT * EXCLUDE (line_id) FROM numbered_loaded_lines
