-- A view shows what its tables hold when it is read, not when it was published.
-- uses: daily_summary
SELECT * FROM daily_summary
