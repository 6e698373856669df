-- The daily ranks that open a version, with the dates between which each holds.
-- uses: changed_rows
SELECT *, full_date AS valid_from, min(full_date) OVER later AS valid_to,
    count(*) OVER later = 0 AS is_current
FROM changed_rows
WINDOW later AS (
    PARTITION BY coin_id ORDER BY full_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
)
