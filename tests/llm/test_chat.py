"""All chat turns in this file are synthetic test data."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql.functions import col, floor, lit, when

from quotemill.llm.chat import (
    CONTROL_STRINGS,
    compute_conversation_digests,
    escape,
    build_prefix_examples,
    unescape,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_by_id,
    make_df,
)
from tests.measure import traffic

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [*CONTROL_STRINGS, *"<>|\\/s[]\n😀", "INST", "|>\n", "<|assistant|>\n"]
DIALOGUE = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hi 😀"),
    (1, 2, "assistant", "Hello"),
    (1, 3, "user", "Bye"),
    (1, 4, "assistant", "So long"),
    (1, 5, "user", "Wait"),
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_adversarial_text(rng: random.Random) -> str:
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(8)))


def test_each_reply_is_the_only_target_of_one_example(spark):
    first, second = (
        build_prefix_examples(make_df(spark, DIALOGUE, SCHEMA))
        .orderBy("n_turns")
        .collect()
    )
    assert (
        first.text
        == "<|system|>\nBe brief.</s><|user|>\nHi 😀</s><|assistant|>\nHello</s>"
    )
    assert second.text == first.text + "<|user|>\nBye</s><|assistant|>\nSo long</s>"
    targets = [
        (row.text[row.loss_start : row.loss_end], row.is_last)
        for row in (first, second)
    ]
    assert targets == [("Hello", False), ("So long", True)]


def test_options_include_end_of_turn_token_and_unanswered_turns(spark):
    turns_df = make_df(spark, DIALOGUE, SCHEMA)
    rows = build_prefix_examples(
        turns_df, keep_unanswered=True, train_turn_end=True
    ).collect()
    targets = {row.n_turns: row.text[row.loss_start : row.loss_end] for row in rows}
    assert targets == {3: "Hello</s>", 5: "So long</s>", 6: ""}


def test_escaping_removes_control_strings_and_round_trips(spark):
    rng = random.Random(3)
    texts = [
        "if a < b or c[0] | d: \\n",
        *(random_adversarial_text(rng) for _ in range(5000)),
    ]
    escaped = escape(col("text"))
    rows = (
        make_df(spark, enumerate(texts))
        .select("text", escaped, unescape(escaped))
        .collect()
    )
    for text, escaped_text, unescaped_text in rows:
        assert unescaped_text == text and not any(
            token in escaped_text for token in CONTROL_STRINGS
        )
        assert escaped_text == text or text != texts[0]


def test_conversations_round_trip(spark):
    rng = random.Random(4)
    roles = ["user", "assistant", "assistant", "system", None, "a|>\n<", ">|"]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            random_adversarial_text(rng),
        )
        for conv_id in [None, *range(60)]
        for _ in range(rng.randrange(1, 7))
    ]
    rows += rows[:10] + [
        (70, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(71, turn, roles[turn % 2], f"turn {turn}") for turn in range(401)]
    rows += [(72, 0, "assistant", "long </s>" * 50_000)]
    expected = defaultdict(list)
    for conv_id, turn, role, text in rows:
        expected[conv_id].append((turn is None, turn or 0, role or "", text or ""))

    turns_df = make_df(spark, rows, SCHEMA).withColumns(
        {"end": lit(0), "n_turns": lit("x")}
    )
    digests_df = compute_conversation_digests(
        build_prefix_examples(turns_df, keep_unanswered=True)
    )
    assert_no_python_udfs(digests_df)
    result = collect_by_id(digests_df, "conv_id")
    assert result.keys() == expected.keys()
    for conv_id, row in result.items():
        messages = [turn[2:] for turn in sorted(expected[conv_id])]
        replies = "".join(text for role, text in messages if role == "assistant")
        assert row.n_turns == len(messages)
        assert row.turns_sha256 == sha256(
            "".join(f"{role}\n{text}\n" for role, text in messages)
        )
        assert (row.loss_chars, row.loss_sha256) == (len(replies), sha256(replies))


def test_short_conversations_are_shuffled_once(spark):
    role = when(col("id") % 2 == 0, "user").otherwise("assistant")
    columns = {"conv_id": floor(col("id") / 4), "turn": col("id") % 4, "role": role}
    turns_df = spark.range(400).withColumns({**columns, "text": lit("Hello")})
    with traffic(spark) as metrics:
        assert (
            len(compute_conversation_digests(build_prefix_examples(turns_df)).collect())
            == 100
        )
    assert metrics.rows_shuffled == 400


def test_returns_no_examples_without_turns_or_replies(spark):
    assert (
        build_prefix_examples(
            make_df(spark, [], SCHEMA), keep_unanswered=True
        ).collect()
        == []
    )
    assert build_prefix_examples(make_df(spark, DIALOGUE[:2], SCHEMA)).collect() == []
