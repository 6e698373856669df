-- The raw rows of the files without a bad line.
-- uses: landed_rows
SELECT * EXCLUDE (file_name) FROM landed_rows
