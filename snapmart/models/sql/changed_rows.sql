-- The daily ranks that open a version.
-- uses: previous_value
SELECT * FROM previous_value WHERE coalesce(previous <> market_cap_rank, previous IS NULL)
