"""Small input tables covering the edge cases that their schemas allow.

All data is synthetic, including the malformed JSON and the model replies.
"""

import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from snapmart.sources.inputs import INPUT_SCHEMAS

START = datetime(2023, 12, 20, tzinfo=timezone.utc)
DAYS = 80
GAP_DAYS = (9, 40, 41)
MICROSECOND = timedelta(microseconds=1)

# The fullwidth letter sorts before the emoji by code point, but after it in UTF-16.
EDGE_CASE_IDS = [None, "", " hot", "Hot", "hot ", "ｚ", "🪙", "\u00e9", "e\u0301"]
REGULAR_IDS = ["hot", "pegged", "frozen", "twin", "early", "late", "back", *"abcdefgh"]
EDGE_CASE_LABELS = [None, "", " ", "Same", "same", "Same ", "É", "é"]
EDGE_CASE_LABELS += ['a "b", c | d', "two\nlines", "x" * 1200]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -5.0]

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a flat Spark DDL schema."""
    fields = (column.split() for column in schema.split(","))
    struct_type = pa.struct(
        {name: _ARROW_TYPES[data_type] for name, data_type in fields}
    )
    return pa.Table.from_struct_array(pa.array(rows, struct_type))


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``output_dir``. Tables that are not provided are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _is_reported_on(coin_id: str | None, day: int) -> bool:
    active_by_coin = {"early": day < 8, "late": day > 74, "back": not 5 < day < 73}
    return day not in GAP_DAYS and active_by_coin.get(coin_id, True)


def _make_snapshots(rng: random.Random) -> list[tuple]:
    def maybe_replace(value, edge_cases, probability):
        return rng.choice(edge_cases) if rng.random() < probability else value

    hour_offsets = [timedelta(hours=hour) for hour in (0, 11, 12, 12.5, 13, 23)]
    fetch_offsets = [
        *hour_offsets,
        timedelta(hours=13) + MICROSECOND,
        timedelta(days=1) - MICROSECOND,
    ]
    load_delays = [
        timedelta(hours=hour) for hour in (0, 0, 0, 0, 0, 1, 1.5, -2, 30, 500)
    ]
    rows = []
    for index, coin_id in enumerate(REGULAR_IDS + EDGE_CASE_IDS):
        price = 10.0 ** rng.randint(-9, 5)
        for day in range(DAYS):
            for _ in range(
                12
                if coin_id == "hot"
                else rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 2, 2, 3])
            ):
                if coin_id != "pegged" and (coin_id != "frozen" or day % 10 > 5):
                    price *= rng.choice([1.0, 0.9, 1.125, math.exp(rng.gauss(0, 0.05))])
                fetched_at = START + timedelta(days=day) + rng.choice(fetch_offsets)
                rank = rng.choice(
                    [index, index, index + 1, 10, 11, 100, 101, 1000, 1001]
                )
                row = (
                    coin_id,
                    maybe_replace(
                        f"Coin {index // 2}", EDGE_CASE_LABELS, 0.05 * (index % 3)
                    ),
                    maybe_replace(
                        f"{'Ss'[index % 2]}{index // 4}",
                        EDGE_CASE_LABELS,
                        0.05 * (index % 2),
                    ),
                    maybe_replace(
                        price,
                        [*EDGE_CASE_NUMBERS, price * 10, price / 10, price * 3],
                        0.06,
                    ),
                    maybe_replace(
                        float(rng.randint(1, 4) * 3 ** (index % 9)),
                        EDGE_CASE_NUMBERS,
                        0.06,
                    ),
                    maybe_replace(rank, [None, None, None, 0, -3, 2**40], 0.2),
                    maybe_replace(
                        float(rng.randint(1, 10**6)), EDGE_CASE_NUMBERS, 0.06
                    ),
                    maybe_replace(
                        float(rng.randint(-5, 5) * 5), EDGE_CASE_NUMBERS, 0.1
                    ),
                    fetched_at,
                )
                num_copies = (
                    rng.choice([1] * 12 + [2, 3])
                    if _is_reported_on(coin_id, day)
                    else 0
                )
                rows += [
                    (*row, fetched_at + rng.choice(load_delays))
                    for _ in range(num_copies)
                ]
    latest_row = max(rows, key=lambda row: row[8])
    rows += [latest_row] * 300 + [(*[None] * 8, START - timedelta(days=45), START)]
    rng.shuffle(rows)
    return rows


def _make_feed_responses() -> list[tuple]:
    def make_coin(coin_id, **fields):
        return {
            "id": coin_id,
            "name": "Coin 0",
            "symbol": "s0",
            "current_price": 2,
            **fields,
        }

    valid_body = json.dumps(
        [make_coin("hot", market_cap_rank=3, price_change_24h=999), make_coin("a"), {}]
    )
    bodies = [
        valid_body,
        "[]",
        f" \n{valid_body}\t",
        json.dumps(
            [make_coin(7, name={"x": [1, None]}, symbol=True, links={"id": "nested"})]
        ),
        json.dumps(
            [
                make_coin(None, market_cap=1e-9, total_volume=10**18),
                make_coin("🪙"),
                make_coin("🪙"),
            ]
        ),
        json.dumps(
            [
                make_coin(
                    "b", ID="other", Market_Cap="high", _seal=1, items=[], misfit="x"
                )
            ]
        ),
        json.dumps([make_coin("b", market_cap_rank=2.5)]),
        json.dumps([make_coin("b", market_cap="12")]),
        json.dumps([make_coin("b", market_cap="NaN")]),
        json.dumps([make_coin("b", total_volume=[1])]),
        json.dumps([make_coin("b", price_change_percentage_24h=False)]),
        json.dumps([make_coin("b"), None]),
        *(
            "[[]]",
            "[1]",
            '[""]',
            '{"id": "b"}',
            "null",
            "12",
            '"text"',
            '""',
            "",
            " ",
            None,
        ),
        *(
            valid_body[:-1],
            valid_body + "]",
            valid_body + " x",
            f"{valid_body},{valid_body}",
            f"{valid_body} {valid_body}",
            "<html>",
        ),
        *("[{'id': 'b'}]", '[{"id": "b"}]],"items":[[{"id": "c"}]'),
    ]
    rows = []
    for run_id, body in enumerate(bodies):
        received_at = START + timedelta(days=DAYS - 1 - run_id % 7, hours=23)
        rows.append(
            (2 * run_id, run_id, run_id % 3, 1, 5, received_at, 200, valid_body)
        )
        rows.append(
            (
                2 * run_id + 1,
                run_id,
                run_id % 4,
                2,
                5,
                received_at + timedelta(minutes=5),
                200,
                body,
            )
        )
    for run_id, status in enumerate([None, 204, 399, 400, 502], start=100):
        rows.append(
            (
                2 * run_id,
                run_id,
                1,
                1,
                100,
                START + timedelta(days=run_id - 95),
                status,
                valid_body,
            )
        )
    return [*rows, (999, 999, 1, 1, 100, START, 200, "[]")]


def _make_landing_files() -> list[tuple]:
    def make_line(**fields):
        return json.dumps(
            {"coin_id": "a", "fetched_at": "2024-01-01T10:00:00Z", **fields}
        )

    valid_line = make_line(
        price_usd=1.5, market_cap=3, market_cap_rank=4, extra={"coin_id": "nested"}
    )
    bodies = [
        "",
        "\n \n\t\r\n",
        valid_line,
        valid_line,
        f"{valid_line}\r\n\r\n {valid_line} \r\n",
        "{}\n" + make_line(fetched_at=None, coin_id=12, coin_name=["x"], symbol="🪙\n"),
        make_line(fetched_at="2024-01-01T23:30:00.000001-05:30") + "\n",
        make_line(fetched_at="1969-12-31T23:59:59.5+00:00"),
        '{"coin_id":\r"split by a carriage return"}',
    ]
    invalid_lines = [
        *(
            valid_line[:-1],
            valid_line + "}",
            valid_line + valid_line,
            f"{valid_line},{valid_line}",
            f"[{valid_line}]",
            "null",
            "7",
            '"x"',
        ),
        *(make_line(price_usd="1.5"), make_line(volume_24h="")),
        *(make_line(market_cap_rank=1.5), make_line(market_cap={})),
        *(
            make_line(fetched_at=value)
            for value in ("now", "", "2024-01-01", "2024-02-30T00:00:00Z", 17)
        ),
        make_line(fetched_at="2024-01-01T10:00:00"),
    ]
    bodies += [
        f"{valid_line}\n\n{invalid_line}\r\n{valid_line}\n{invalid_line}"
        for invalid_line in invalid_lines
    ]
    file_names = [
        "",
        "_under",
        ".dot",
        "a b+c%20.json",
        "../up/ü.gz",
        "x:y*[1]",
        "X:y*[1]",
        "长" * 300,
    ]
    file_names += [f"plain-{index}.ndjson" for index in range(len(bodies))]
    return [
        (file_name, START + timedelta(days=index % 5), body)
        for index, (file_name, body) in enumerate(zip(file_names, bodies))
    ]


def _make_watchlists() -> list[tuple]:
    coin_lists = ["hot,a,b", " hot , a,,a,HOT,gone,", None, "", ","]
    coin_lists += ["🪙,ｚ,é,\thot", "b,a,hot", "early"]
    return list(enumerate([*coin_lists, ",".join(REGULAR_IDS)]))


def _make_report_requests(rng: random.Random) -> list[tuple]:
    rows = []
    for request_id in range(300):
        day, hour = rng.randint(-2, DAYS + 2), rng.choice([0, 12, 13, 14])
        requested_at = START + timedelta(days=day, hours=hour)
        coin_id = rng.choice(["hot", "unknown", *REGULAR_IDS, *EDGE_CASE_IDS])
        watchlist_id = rng.choice([None, *range(10)])
        selected_date = rng.choice([None, requested_at.date()])
        row = (request_id, requested_at, watchlist_id, coin_id, selected_date)
        rows += [row] * rng.choice([1, 1, 1, 2])
    extreme_dates = enumerate([date(1900, 1, 1), date(9999, 12, 31)], start=1000)
    return rows + [
        (request_id, START, 0, "hot", day) for request_id, day in extreme_dates
    ]


def make_reply_body(*contents, finish_reason="stop") -> str:
    """Build a chat completion response body with one choice per item in ``contents``."""
    choices = [
        {"message": {"content": text}, "finish_reason": finish_reason}
        for text in contents
    ]
    return json.dumps({"choices": choices, "usage": {}})


def _make_model_replies(rng: random.Random) -> list[tuple]:
    valid_body = make_reply_body(
        'Coin 0 rose 5%.\n"Coin 3" fell 25.0%, and COIN 4 too. 📈', "Coin 4"
    )
    bodies = [
        *[valid_body] * 40,
        make_reply_body("Coin 0 ro", finish_reason="length"),
        make_reply_body("", finish_reason=None),
        make_reply_body("null", finish_reason=7),
        *(
            make_reply_body(),
            make_reply_body(None, "second"),
            make_reply_body(12),
            make_reply_body({"text": "x"}),
        ),
        *(valid_body[:-1], valid_body + "x", f"[{valid_body}]", "{}", "null", "", None),
        '{"choices": [null, {"message": {"content": "second"}}]}',
        '{"choices": [{"message": "text"}]}',
        '{"choices": {"message": {"content": "not a list"}}}',
        '{"choices": [{"index": "one", "message": {"content": "kept"}}, 7], "usage": "none"}',
    ]
    rows = []
    for reply_id, body in enumerate(bodies):
        generated_at = START + timedelta(days=rng.randrange(DAYS))
        status = {0: None, 1: 429, 2: 201}.get(reply_id, 200)
        row = (
            reply_id,
            reply_id % 10,
            generated_at.date(),
            "model",
            generated_at,
            status,
            body,
        )
        rows += [row] * (1 + reply_id % 2)
    return rows


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write input tables with nulls, NaN, ties, duplicates, late-arriving rows and unusual text."""
    rng = random.Random(seed)
    return write_tables(
        output_dir,
        coin_snapshots=_make_snapshots(rng),
        feed_responses=_make_feed_responses(),
        landing_files=_make_landing_files(),
        watchlists=_make_watchlists(),
        tracked_coins=[("hot",), ("",), ("\u00e9",), ("gone",)],
        report_requests=_make_report_requests(rng),
        model_replies=_make_model_replies(rng),
    )
