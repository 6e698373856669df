-- The lines that keep their file from loading.
-- uses: landed_lines
SELECT file_name, line_no, reason, line_text FROM landed_lines WHERE reason IS NOT NULL
