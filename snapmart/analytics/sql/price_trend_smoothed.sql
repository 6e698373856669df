-- Exponential moving averages and relative strength, one close after the other.
-- uses: closes
WITH RECURSIVE steps AS (
    SELECT coin_id, full_date, close_price, row_number() OVER days AS step,
        close_price - lag(close_price) OVER days AS move
    FROM closes
    WINDOW days AS (PARTITION BY coin_id ORDER BY full_date)
), smoothed AS (
    SELECT coin_id, full_date, step, close_price AS ema_12, close_price AS ema_26,
        NULL::DOUBLE AS gain, NULL::DOUBLE AS loss
    FROM steps
    WHERE step = 1
    UNION ALL
    SELECT steps.coin_id, steps.full_date, steps.step,
        ema_12 + 2 / 13 * (close_price - ema_12), ema_26 + 2 / 27 * (close_price - ema_26),
        coalesce(gain + (greatest(move, 0) - gain) / 14, greatest(move, 0)),
        coalesce(loss + (greatest(-move, 0) - loss) / 14, greatest(-move, 0))
    FROM smoothed JOIN steps ON steps.coin_id = smoothed.coin_id AND steps.step = smoothed.step + 1
)
SELECT coin_id, full_date, ema_12, ema_26, 100 * gain / nullif(gain + loss, 0) AS rsi_14
FROM smoothed
