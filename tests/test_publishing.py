"""Test commentary validation and publishing. All chat replies are synthetic."""

import json

from snapmart.commentary.publishing import publish_commentary, read_published
from snapmart.sources.inputs import INPUT_SCHEMAS
from snapmart.tables import COMMENTARY, HELD_COMMENTARY
from tests.compare import assert_same_rows
from tests.market import MAR_03, MARKET_SNAPSHOTS, at, create_df

VALID_COMMENTARY = "Gamma rose 25.0%. Beta Two fell 10.0%."


def make_reply(
    reply_id, watchlist_id, text, time="23:00", status=200, finish="stop"
) -> tuple:
    body = json.dumps(
        {"choices": [{"message": {"content": text}, "finish_reason": finish}]}
    )
    return (reply_id, watchlist_id, MAR_03, "writer", at(f"03-03 {time}"), status, body)


def test_publishes_latest_valid_reply_across_runs(spark, warehouse):
    watchlists = create_df(
        spark, [(1, "beta,gamma"), (2, "beta,gamma")], INPUT_SCHEMAS["watchlists"]
    )
    first_batch = [
        make_reply(1, 1, VALID_COMMENTARY),
        make_reply(2, 1, f"{VALID_COMMENTARY} Nobody gained 3%."),
        make_reply(3, 2, VALID_COMMENTARY, finish="length"),
        make_reply(4, 2, ""),
        make_reply(5, 3, None, status=429),
        make_reply(6, 4, "A list that nobody knows."),
    ]
    second_batch = [
        *first_batch[2:4] * 2,
        make_reply(7, 1, "Gamma fell 25.0%. Beta Two fell 90.0%.", "23:30"),
        make_reply(8, 1, VALID_COMMENTARY, "22:00"),
    ]
    for rows in (first_batch, second_batch):
        replies = create_df(spark, rows, INPUT_SCHEMAS["model_replies"])
        publish_commentary(
            warehouse, replies, watchlists, create_df(spark, MARKET_SNAPSHOTS)
        )

    assert_same_rows(
        read_published(warehouse),
        [
            (
                1,
                MAR_03,
                "published",
                4,
                1,
                2,
                "writer",
                f"{VALID_COMMENTARY} Nobody gained 3%.",
            ),
            (2, MAR_03, "held", 2, 2, None, None, None),
            (3, MAR_03, "unanswered", 0, 0, None, None, None),
            (4, MAR_03, "published", 1, 0, 6, "writer", "A list that nobody knows."),
        ],
    )
    assert_same_rows(
        warehouse.read(HELD_COMMENTARY).select("reply_id", "reasons"),
        [
            (3, ["cut_short"]),
            (4, ["empty", "gainer_not_named", "loser_not_named"]),
            (7, ["wrong_direction", "wrong_figure"]),
        ],
    )
    assert warehouse.read(COMMENTARY).count() == 7
