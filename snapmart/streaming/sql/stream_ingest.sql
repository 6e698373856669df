-- What the raw table holds once every file has landed.
-- uses: landed_rows
SELECT * FROM landed_rows
