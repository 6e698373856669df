-- The fact rows of the newest day.
-- uses: fct_prices, latest_date
SELECT * FROM fct_prices SEMI JOIN latest_date USING (full_date)
