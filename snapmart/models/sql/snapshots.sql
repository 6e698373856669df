-- The collected snapshots, with times as UTC wall-clock values and the day of each fetch.
SELECT
    * REPLACE (
        make_timestamp(epoch_us(fetched_at)) AS fetched_at,
        make_timestamp(epoch_us(loaded_at)) AS loaded_at
    ),
    make_timestamp(epoch_us(coin_snapshots.fetched_at))::DATE AS snapshot_date
FROM coin_snapshots
