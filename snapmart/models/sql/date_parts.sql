-- The UTC year, month and day of every fetch.
-- uses: utc_day
SELECT *, year(full_date) AS year, month(full_date) AS month, day(full_date) AS day FROM utc_day
