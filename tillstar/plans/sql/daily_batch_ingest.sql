-- uses: loaded_lines
SELECT * FROM loaded_lines WHERE load_date = (SELECT max(file_date) FROM landing_lines)
