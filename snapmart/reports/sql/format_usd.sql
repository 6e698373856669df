-- Every coin's daily market cap as dollar text.
-- uses: fct_prices
SELECT coin_id, full_date, market_cap,
    format('${:,}', TRY_CAST(round_even(market_cap, 0) AS HUGEINT)) AS market_cap_label
FROM fct_prices
