-- Each day's total market cap over coins, as a number and as text, and over raw snapshots.
-- uses: fct_prices, snapshots
WITH daily AS (
    SELECT full_date AS snapshot_date, count(*) AS coin_count,
        coalesce(sum(nullif(market_cap, 'NaN')), 0) AS total_market_cap
    FROM fct_prices
    GROUP BY ALL
), raw AS (
    SELECT snapshot_date, coalesce(sum(nullif(market_cap, 'NaN')), 0) AS raw_total_market_cap
    FROM snapshots
    GROUP BY ALL
)
SELECT daily.*,
    '$' || coalesce(
        format('{:,}', TRY_CAST(round_even(total_market_cap, 0) AS HUGEINT)),
        replace(total_market_cap::VARCHAR, '-nan', 'nan')
    ) AS total_label,
    raw_total_market_cap
FROM daily JOIN raw USING (snapshot_date)
