-- Whether each commentary names its list's top gainer and top loser.
-- uses: commentary_append, list_scorecards, latest_per_day
SELECT reply_id,
    top_gainer, contains(commentary, nullif(gainer.coin_name, '')) AS gainer_named,
    top_loser, contains(commentary, nullif(loser.coin_name, '')) AS loser_named
FROM commentary_append reply
LEFT JOIN list_scorecards card
    ON card.watchlist_id = reply.watchlist_id AND card.full_date = snapshot_date
LEFT JOIN latest_per_day gainer ON gainer.coin_id = top_gainer AND gainer.full_date = snapshot_date
LEFT JOIN latest_per_day loser ON loser.coin_id = top_loser AND loser.full_date = snapshot_date
