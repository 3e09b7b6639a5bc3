"""Tests for preference pair formatting. All conversations are synthetic."""

import random
from itertools import takewhile

from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_by_key
from twoarm.frames import create_local_df
from twoarm.llm.preferences import ChatTemplate, format_preferences

TEMPLATE = ChatTemplate("[", "]", ";", trained_role="bot")


def format_pairs(spark, chosen, rejected, **options):
    schema = "conv_id bigint, turn bigint, role string, text string"
    dfs = (
        with_conflicting_columns(create_local_df(spark, rows, schema))
        for rows in (chosen, rejected)
    )
    return format_preferences(*dfs, **options)


def get_trained_spans(row, side):
    return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]


def test_shared_turns_form_prompt_and_loss_mask_covers_only_responses(spark):
    prefix = [
        (1, 0, "user", "Hi 🍂"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    suffix = [(1, 4, "user", "Thanks 🍂"), (1, 5, "assistant", "Bye")]
    chosen = [*prefix, (1, 3, "assistant", "4"), *suffix]
    rejected = [*prefix, (1, 3, "assistant", "5")]
    pairs = format_pairs(spark, chosen[::-1], rejected)
    (pair,) = pairs.collect()

    assert pair.prompt == (
        "<|im_start|>user\nHi 🍂<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert pair.rejected == "<|im_start|>assistant\n5<|im_end|>\n"
    assert get_trained_spans(pair, "chosen") == ["4<|im_end|>\n", "Bye<|im_end|>\n"]
    assert (pair.prompt_turns, pair.is_usable) == (3, True)
    assert "Python" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_random_pairs_of_varying_length_yield_one_row_each_and_match_brute_force(
    strained_spark,
):
    rng = random.Random(0)

    def generate_turns(count):
        return [(rng.choice(["bot", "me"]), rng.choice("ab")) for _ in range(count)]

    def render(conversation):
        return "".join(f"[{role}]{text};" for role, text in conversation)

    pairs = []
    for length in [*range(1, 40), 511, 513, 2000]:
        prefix, suffix = generate_turns(length), generate_turns(rng.randrange(length))
        pairs.append(
            [prefix + generate_turns(rng.randrange(3)) + suffix for _ in range(2)]
        )
    rows_by_side = (
        [
            (id_, n, *turn)
            for id_, pair in enumerate(pairs)
            for n, turn in enumerate(pair[side])
        ]
        for side in range(2)
    )
    rows = sorted(
        format_pairs(strained_spark, *rows_by_side, template=TEMPLATE).collect()
    )

    for row, pair in zip(rows, pairs, strict=True):
        prefix_len = len(
            list(takewhile(lambda turns: turns[0] == turns[1], zip(*pair)))
        )
        assert (row.prompt, row.prompt_turns) == (
            render(pair[0][:prefix_len]),
            prefix_len,
        )
        for side, conversation in zip(("chosen", "rejected"), pair):
            assert row[side] == render(conversation[prefix_len:])
            responses = [
                f"{text};" for role, text in conversation[prefix_len:] if role == "bot"
            ]
            assert get_trained_spans(row, side) == responses


def test_handles_nulls_duplicates_ties_long_texts_and_missing_sides(spark):
    long_text = "x" * 10**6
    shared_rows = [
        (1, None, None, None),
        (1, 0, "me", "b"),
        (1, 0, "me", "a"),
        (None, 0, "me", "lost"),
    ]
    chosen = [*shared_rows, *shared_rows, (2, 0, "bot", long_text)]
    pairs = collect_by_key(
        format_pairs(spark, chosen, shared_rows, template=TEMPLATE), "conv_id"
    )

    assert pairs.keys() == {1, 2}
    assert pairs[1][1:] == (3, "[unknown];[me]a;[me]b;", "", "", [], [], False)
    assert pairs[2][1:] == (
        0,
        "",
        f"[bot]{long_text};",
        "",
        [(5, 10**6 + 6)],
        [],
        False,
    )
    assert format_pairs(spark, [], []).isEmpty()
