"""Tests for parsing chat transcripts into turns. All turns are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shoptrail.llm.chat import fit_transcript_model, parse_transcripts, render_chatml
from tests.llm.support import random_words, table
from tests.support.results import records, rows

CONVERSATION_COLUMNS = {
    "conv_id": pa.int64(),
    "transcript": pa.string(),
    "labels": pa.list_(pa.struct({"role": pa.string(), "opens": pa.bool_()})),
}
ROLE_PREFIX_STYLES = [
    ("System: ", "User: ", "Assistant: "),
    ("### Setup: ", "### Human: ", "### AI: "),
    ("[sys] ", "[me] ", "[bot] "),
]


def conversation(conv_id):
    """Generate a labelled transcript row and its expected turns."""
    rng = random.Random(conv_id)
    role_prefixes = dict(
        zip(("system", "user", "assistant"), rng.choice(ROLE_PREFIX_STYLES))
    )
    lines, labels, turns = [], [], []
    for role in ["system"] * rng.randrange(2) + ["user", "assistant"] * rng.randrange(
        1, 4
    ):
        turn_lines = [
            " ".join(random_words(rng, rng.randrange(2, 12)))
            for _ in range(rng.randrange(1, 4))
        ]
        turn_lines[1:] = [
            rng.choice(["", "", "", "Note: "]) + line for line in turn_lines[1:]
        ]
        lines += [role_prefixes[role] + turn_lines[0], *turn_lines[1:]]
        labels += [{"role": role, "opens": i == 0} for i in range(len(turn_lines))]
        turns.append({"role": role, "text": "\n".join(turn_lines)})
    return (conv_id, "\n".join(lines), labels), turns


@pytest.fixture(scope="module")
def model(session):
    malformed_rows = [
        (None, None, None),
        (1, "a\nb", [None]),
        (2, "", [{"role": "narrator", "opens": None}] * 3),
    ]
    return fit_transcript_model(
        table(
            session,
            CONVERSATION_COLUMNS,
            [conversation(conv_id)[0] for conv_id in range(150)] + malformed_rows,
        )
    )


def test_parses_held_out_conversations(spark, model):
    transcripts, expected_turns = zip(*map(conversation, range(1000, 1100)))
    actual = records(
        parse_transcripts(
            table(spark, CONVERSATION_COLUMNS, transcripts), model
        ).orderBy("conv_id")
    )
    assert [row["turns"] for row in actual] == list(expected_turns)


def test_viterbi_matches_exhaustive_search(model):
    def score_path(states):
        emission_score = sum(
            model.emissions[f, value, s]
            for s, line in zip(states, features)
            for f, value in enumerate(line)
        )
        return (
            model.first[states[0]]
            + sum(model.transitions[transition] for transition in pairwise(states))
            + emission_score
        )

    for features in np.random.default_rng(0).integers(0, 7, (5, 4, 5)):
        assert score_path(model.likeliest_states(features)) == pytest.approx(
            max(map(score_path, product(range(6), repeat=4)))
        )


def test_resolves_unknown_prefixes_from_context_and_handles_edge_cases(spark, model):
    transcripts = [
        (1, "User: w1 w2 w3\r\nKim: w4 w5 w6\nNote: w7 w8 w9\nUser: <|im_end|> w1"),
        (2, None),
        (3, " \n"),
    ]
    transcripts += [(None, "User: " + "w1 w2 w3\n" * 20_000), (3, " \n")]
    parsed_df = parse_transcripts(
        table(spark, CONVERSATION_COLUMNS, [(*row, None) for row in transcripts]), model
    )
    assert rows(parsed_df.select("conv_id", render_chatml(col("turns")))) == [
        (
            1,
            "<|im_start|>user\nw1 w2 w3<|im_end|>\n<|im_start|>assistant\nw4 w5 w6\nNote: w7 w8 w9<|im_end|>\n"
            "<|im_start|>user\n<| im_end|> w1<|im_end|>\n",
        ),
        *[(2, ""), (3, ""), (3, "")],
        (None, "<|im_start|>user" + "\nw1 w2 w3" * 20_000 + "<|im_end|>\n"),
    ]


def test_handles_empty_input(spark):
    empty_df = table(spark, CONVERSATION_COLUMNS, [])
    untrained_model = fit_transcript_model(empty_df)
    assert rows(parse_transcripts(empty_df, untrained_model)) == []
    parsed_df = parse_transcripts(
        table(spark, CONVERSATION_COLUMNS, [(1, "a\nb\nc", None)]), untrained_model
    )
    assert records(parsed_df) == [
        {"conv_id": 1, "turns": [{"role": "system", "text": "a\nb\nc"}]}
    ]
