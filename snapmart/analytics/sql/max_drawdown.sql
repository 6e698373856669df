-- Each coin's worst fall from an earlier peak, and when it recovered.
-- uses: closes
WITH peaks AS (
    SELECT *, max(close_price) OVER (PARTITION BY coin_id ORDER BY full_date) AS peak FROM closes
), worst AS (
    SELECT coin_id, full_date AS trough, peak, 1 - close_price / peak AS drawdown
    FROM peaks
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY drawdown DESC, full_date) = 1
)
SELECT coin_id, drawdown AS max_drawdown,
    min(full_date) FILTER (drawdown > 0 AND close_price = peak) AS peak_date,
    min(trough) FILTER (drawdown > 0) AS trough_date,
    min(full_date) FILTER (
        drawdown > 0 AND full_date > trough AND close_price >= peak
    ) AS recovered_on
FROM worst JOIN closes USING (coin_id)
GROUP BY ALL
