"""Tests for prompts, model calls and fact checks. All chat messages and API keys are synthetic."""

import io
import json
import re
import urllib.error
import urllib.request
from collections import defaultdict

import pytest

from snapmart.commentary import checks, prompts, queries, replies, writing
from snapmart.reports.days import at_grain, snapshot_on
from snapmart.sources.chat import ChatResponse, HttpChatModel, OfflineChatModel
from snapmart.sources.inputs import INPUT_SCHEMAS, read_input
from snapmart.tables import COMMENTARY
from tests.compare import (
    assert_same_rows,
    collect_column,
    reference_result,
    collect_rows,
)
from tests.faults import stopping_after_write_to
from tests.hostile_data import make_reply_body
from tests.market import MAR_01, MAR_03, MARKET_SNAPSHOTS, at, create_df, quote

PROMPT_SCHEMA = "watchlist_id bigint, snapshot_date date, prompt string"
TEXT_SCHEMA = (
    "reply_id bigint, watchlist_id bigint, snapshot_date date, commentary string"
)


def make_echo_model(spark, failing: str = ""):
    """Return a stub model that uppercases prompts, counts calls and times out on ``failing``."""

    class EchoModel:
        name = "echo"
        calls = spark.sparkContext.accumulator(0)

        def complete(self, system, prompt, max_tokens):
            self.calls.add(1)
            if prompt == failing:
                raise TimeoutError("no answer")
            return ChatResponse(prompt.upper())

    return EchoModel()


def get_top_ranked_coins(coins: list[dict]) -> list[dict]:
    def sort_key(coin: dict) -> tuple:
        return coin["market_cap_rank"] is None, coin["market_cap_rank"], coin["coin_id"]

    return sorted(coins, key=sort_key)[:100]


def assert_prompt_lists_coins(prompt: str, coins: list[dict]) -> list[str]:
    """Assert that the prompt ends with one line per coin, in order, and return those lines."""
    lines = prompt.split("\n")[3:]
    assert len(lines) == len(coins)
    for line, coin in zip(lines, coins):
        cells = [coin[name] for name in ("coin_name", "symbol", "market_cap_rank")]
        name, symbol, rank = (
            "n/a" if x is None else str(x).replace("\n", " ") for x in cells
        )
        assert line.startswith(f"{name} | {symbol} | ") and f" | {rank} | " in line
    return lines


def test_daily_commentary_covers_top_100_coins(spark, data_dir):
    coins_by_day = defaultdict(list)
    for coin in (
        reference_result("rank_board", data_dir).sort_by("position").to_pylist()
    ):
        if coin["position"] <= 100:
            coins_by_day[coin["snapshot_date"]].append(coin)
    commentary_df = queries.daily_commentary(spark, data_dir)
    assert collect_column(commentary_df, "snapshot_date") == sorted(coins_by_day)
    for day, count, ids, prompt, model, commentary in collect_rows(commentary_df):
        assert (count, model) == (
            len(coins_by_day[day]),
            "offline-writer",
        ) and commentary
        assert ids == ",".join(coin["coin_id"] or "" for coin in coins_by_day[day])
        assert_prompt_lists_coins(prompt, coins_by_day[day])
    prompts_df = queries.commentary_prompts(spark, data_dir)
    assert_same_rows(prompts_df, commentary_df.drop("model", "commentary"))
    preview_df = queries.generate_commentary(spark, data_dir).select(
        "snapshot_date", "commentary"
    )
    assert_same_rows(preview_df, commentary_df.select(preview_df.columns))


def test_rank_move_commentary_lists_climbers_and_fallers(spark, data_dir):
    top_coins = get_top_ranked_coins(
        reference_result("daily_summary", data_dir).to_pylist()
    )
    (result,) = queries.rank_move_commentary(spark, data_dir).collect()
    ids_by_move = defaultdict(list)
    for line, coin in zip(
        assert_prompt_lists_coins(result.prompt, top_coins), top_coins
    ):
        rank = coin["market_cap_rank"]
        previous_rank = coin["previous_rank"]
        if None not in (rank, previous_rank) and rank != previous_rank:
            verb = "climbed" if rank < previous_rank else "fell"
            ids_by_move[verb].append(coin["coin_id"])
            assert line.endswith(
                f"{verb} from {previous_rank} on {coin['rank_changed_on']}"
            )
    assert result.climbers == ",".join(ids_by_move["climbed"])
    assert result.fallers == ",".join(ids_by_move["fell"])
    assert result.coin_count == len(top_coins) and result.commentary
    assert collect_rows(queries.rank_move_prompts(spark, data_dir)) == [result[:5]]


def test_watchlist_commentary_covers_member_coins(spark, data_dir):
    summary = {
        coin["coin_id"]: coin
        for coin in reference_result("daily_summary", data_dir).to_pylist()
    }
    coins_by_watchlist = defaultdict(list)
    for watchlist, coin in collect_rows(
        reference_result("watchlist_members", data_dir)
    ):
        if coin in summary:
            coins_by_watchlist[watchlist].append(summary[coin])
    rows = collect_rows(queries.watchlist_commentary(spark, data_dir))
    prompt_by_ids = {}
    assert sorted(row[0] for row in rows) == sorted(coins_by_watchlist)
    for watchlist, day, count, ids, prompt, commentary in rows:
        top_coins = get_top_ranked_coins(coins_by_watchlist[watchlist])
        assert (day, count) == (
            top_coins[0]["full_date"],
            len(top_coins),
        ) and commentary
        assert ids == ",".join(coin["coin_id"] for coin in top_coins)
        assert prompt_by_ids.setdefault(ids, prompt) == prompt
        assert_prompt_lists_coins(prompt, top_coins)


def test_offline_model_reports_top_movers_and_respects_token_limit(spark):
    prompt = (
        prompts.build_commentary_prompts(
            snapshot_on(create_df(spark, MARKET_SNAPSHOTS))
        )
        .first()
        .prompt
    )
    assert prompt.endswith("\nOmega | ome | 0.25 | n/a | n/a")
    response = OfflineChatModel().complete("", prompt, 400)
    assert (
        "Gamma rose 25.0%. Beta Two fell 10.0%." in response.text
        and not response.cut_short
    )
    assert OfflineChatModel().complete("", prompt, 3).cut_short


def test_missing_model_returns_null_commentary_and_persists_nothing(spark, warehouse):
    result_df = writing.write_daily_commentary(
        warehouse, at_grain(create_df(spark, MARKET_SNAPSHOTS)), None
    )
    assert collect_rows(result_df.select("model", "commentary")) == [(None, None)] * 4
    assert warehouse.read(COMMENTARY).isEmpty()


def test_rerun_calls_model_only_for_failed_or_changed_prompts(spark, warehouse):
    def generate(model, *texts):
        rows = [(watchlist_id, MAR_03, text) for watchlist_id, text in enumerate(texts)]
        result_df = writing.get_or_generate_commentary(
            warehouse, "lists", create_df(spark, rows, PROMPT_SCHEMA), model
        )
        result_df.count()
        return (
            collect_column(result_df, "commentary", "watchlist_id"),
            model.calls.value,
        )

    assert generate(make_echo_model(spark, failing="b"), "a", "a", "b", "c") == (
        ["A", "A", None, "C"],
        3,
    )
    assert (
        collect_column(warehouse.read(COMMENTARY), "error")[-1]
        == "TimeoutError('no answer')"
    )
    assert generate(make_echo_model(spark), "a", "a", "b", "new") == (
        ["A", "A", "B", "NEW"],
        2,
    )
    assert generate(make_echo_model(spark), "a", "a", "b", "new") == (
        ["A", "A", "B", "NEW"],
        0,
    )
    assert writing.read_stored_commentary(warehouse, "lists").count() == 5


def test_interrupted_run_keeps_completed_batches(spark, warehouse):
    prompts_df = create_df(
        spark, [(n, MAR_03, f"prompt {n}") for n in range(30)], PROMPT_SCHEMA
    )
    model = make_echo_model(spark)
    with stopping_after_write_to(COMMENTARY):
        writing.get_or_generate_commentary(
            warehouse, "lists", prompts_df, model, calls_per_wave=10
        )
    assert 0 < warehouse.read(COMMENTARY).count() < 30
    writing.get_or_generate_commentary(
        warehouse, "lists", prompts_df, model, calls_per_wave=10
    )
    assert warehouse.read(COMMENTARY).count() == model.calls.value == 30


def test_http_model_retries_only_transient_errors(monkeypatch):
    payloads, statuses = [], [429, 503, 200, 401]

    def fake_urlopen(request, timeout):
        payloads.append(json.loads(request.data))
        status = statuses.pop(0)
        if status != 200:
            raise urllib.error.HTTPError(
                request.full_url, status, "refused", {}, io.BytesIO()
            )
        return io.BytesIO(
            make_reply_body("first", "second", finish_reason="length").encode()
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    model = HttpChatModel(
        "https://chat.invalid", "tiny", "made-up-key", retry_after_seconds=(0, 0)
    )
    assert model.complete("be brief", "hello", 400) == ChatResponse(
        "first", cut_short=True
    )
    assert [message["role"] for message in payloads[0]["messages"]] == [
        "system",
        "user",
    ]
    with pytest.raises(urllib.error.HTTPError):
        model.complete("be brief", "hello", 400)
    assert len(payloads) == 4 and "made-up-key" not in repr(model)


def test_append_replies_skips_already_stored_replies(spark, warehouse, hostile):
    replies_df = read_input(spark, hostile, "model_replies")
    initial_count = replies.append_replies(warehouse, replies_df.where("reply_id < 10"))
    expected = reference_result("commentary_append", hostile)
    assert (
        initial_count + replies.append_replies(warehouse, replies_df)
        == expected.num_rows
    )
    assert_same_rows(replies.read_stored_replies(warehouse), expected)


def test_claims_are_checked_against_their_snapshot_date(spark):
    end_of_day = "03-01 23:00"
    snapshots = [
        quote("sun", end_of_day, change=12.0),
        quote("big-sun", end_of_day, change=-8.0, name="Big Sun"),
        quote("odd", end_of_day, change=1500.0, name='St. Mark, the | "星币" '),
        quote("flat", "02-29 23:00", price=1.0),
        quote("flat", end_of_day, price=1.1, change=0.0),
        quote("dawn", "03-01 02:00", change=1.0),
        quote("dip", end_of_day, change=-1.1, name="Dip Up"),
        quote("swing", "03-01 21:00", change=0.4),
        quote("swing", end_of_day, change=-0.6),
        quote("blank", end_of_day, change=None),
        quote("unlisted", end_of_day, change=5.0),
    ]
    expected = {
        "A calm day. **SUN** added 11.4% on thin volume.": [("sun", "consistent")],
        "Big Sun gave up 8.0%.\n\nSun slid 12%.": [
            ("big-sun", "consistent"),
            ("sun", "wrong_direction"),
        ],
        "Sun was up by about 40 percent while BIG fell 7.5%": [
            ("sun", "wrong_figure"),
            ("big-sun", "consistent"),
        ],
        'St. Mark, the | "星币" soared 1,500.0%!': [("odd", "consistent")],
        "Flat rose 10.0%, and Dawn lost 4.0%.": [
            ("flat", "consistent"),
            ("dawn", "wrong_direction"),
        ],
        "Dawn gained 6%.": [("dawn", "unverifiable")],
        "Dip Up gained 1.1%.": [("dip", "wrong_direction")],
        "Swing added 0.4%. Swing added 9%.": [
            ("swing", "unverifiable"),
            ("swing", "wrong_direction"),
        ],
        "Sun falls 20%. Sun fell sharply. Sun posted a 12% loss. Sun is up -12%.": [
            ("sun", "wrong_direction")
        ]
        * 4,
        "Sun: +12%. Sun saw a gain of 12%. Sun closed 12% higher. Sun rallied as volume fell.": [
            ("sun", "consistent")
        ]
        * 4,
        "Blank rose 3%. Unlisted fell 5%. Datsun fell 9%.": [
            ("blank", "unverifiable"),
            (None, "unverifiable"),
            (None, "unverifiable"),
        ],
        "Sun held 60% of the list and was cut off as it ros": [(None, "unverifiable")],
    }
    reply_rows = [(reply_id, 1, MAR_01, text) for reply_id, text in enumerate(expected)]
    member_ids = "sun,big-sun,odd,flat,dawn,blank,dip,swing"
    inputs = (
        create_df(spark, reply_rows, TEXT_SCHEMA),
        create_df(spark, [(1, member_ids)], INPUT_SCHEMAS["watchlists"]),
        create_df(spark, snapshots),
    )
    verdicts_df = checks.check_claims(*inputs).orderBy("reply_id", "claim_no")
    assert collect_rows(verdicts_df.select("reply_id", "coin_id", "verdict")) == [
        (reply_id, *claim)
        for reply_id, claims in enumerate(expected.values())
        for claim in claims
    ]
    unconfirmed = collect_column(
        checks.find_unconfirmed_claims(*inputs).where("reply_id < 6"), "statement"
    )
    assert unconfirmed == [
        "gained 6%",
        "lost 4.0%",
        "slid 12%",
        "up by about 40 percent",
    ]


def test_fact_check_classifies_unambiguous_recorded_claims(spark, regular):
    """Expected labels for unambiguous claims come from a literal search for each member's name."""
    joined = (
        reference_result("commentary_append", regular)
        .join(reference_result("watchlist_members", regular), "watchlist_id")
        .join(
            reference_result("rank_board", regular),
            ["coin_id", "snapshot_date"],
            join_type="inner",
        )
    )
    correct, incorrect = set(), set()
    for row in joined.to_pylist():
        actual = row["price_change_24h"]
        # A morning snapshot's price change cannot verify commentary written in the evening.
        if not (actual and row["coin_name"] and row["fetched_at"].hour >= 20):
            continue
        move_pattern = r"\W* (added|gained|climbed|(slid|shed|gave up)) ([\d.]+)%"
        pattern = re.escape(row["coin_name"]) + move_pattern
        for _, decline_verb, percent in re.findall(
            pattern, row["commentary"], re.IGNORECASE
        ):
            stated = -float(percent) if decline_verb else float(percent)
            if abs(stated - actual) < 1 and stated * actual > 0:
                correct.add((row["reply_id"], row["coin_id"], stated))
            elif stated * actual < 0 and min(abs(stated), abs(actual)) > 2:
                incorrect.add((row["reply_id"], row["coin_id"], stated))

    result_df = queries.commentary_fact_check(spark, regular)
    claim_key = ("reply_id", "coin_id", "stated_change")
    flagged = set(collect_rows(result_df.select(*claim_key)))
    wrong_direction = set(
        collect_rows(result_df.where("verdict = 'wrong_direction'").select(*claim_key))
    )
    assert len(incorrect) > 20 and incorrect <= wrong_direction
    assert len(correct) > 200 and not correct & flagged


def test_most_recorded_claims_match_a_coin(spark, regular):
    answers_df = replies.extract_first_answers(
        read_input(spark, regular, "model_replies")
    )
    tables = (
        read_input(spark, regular, name) for name in ("watchlists", "coin_snapshots")
    )
    claims = checks.check_claims(answers_df, *tables).toPandas()
    assert len(claims) >= sum(
        text.count("%") for text in collect_column(answers_df, "commentary")
    )
    assert claims.actual_change.isna().mean() < 0.1
    consistent_claims = claims[claims.verdict == "consistent"]
    stated = consistent_claims.stated_change
    actual = consistent_claims.actual_change
    assert not ((stated * actual < 0) & (abs(stated - actual) > 0.05)).any()


def test_first_choice_is_parsed_independently_of_later_choices(spark):
    bodies = [
        '{"choices":[{"message":{"content":"x"}},{"a":1,"a":2}]}',
        '{"choices":[{"a":1,"a":2,"message":{"content":"y"},"finish_reason":"length"},7]}',
        json.dumps({"choices": [json.dumps({"message": {"content": "only text"}})]}),
        '{"choices":[{"message":{"content":5}},{"message":{"content":"second"}}]}',
    ]
    rows = [
        (reply_id, 1, MAR_01, "m", at("03-01"), 200, body)
        for reply_id, body in enumerate(bodies)
    ]
    answers_df = replies.extract_first_answers(
        create_df(spark, rows, INPUT_SCHEMAS["model_replies"])
    )
    assert_same_rows(
        answers_df.select("commentary", "cut_short"), [("x", False), ("y", True)]
    )


def test_offline_model_handles_long_coin_names():
    name = "Long " * 30 + "Coin"
    prompt = f"Write.\n\nname | symbol | change_24h_percent\n{name} | lng | 3"
    assert f"{name} rose 3.0%" in OfflineChatModel().complete("", prompt, 400).text
