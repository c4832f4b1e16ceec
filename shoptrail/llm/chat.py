"""Parse raw chat transcripts into canonical turns.

Speaker markers can be inconsistent, missing or part of quoted text, so lines are labelled with a hidden
Markov model. A line's hidden state is its role and whether it starts a turn; its observations are features
of its speaker marker and shape. Viterbi decoding finds the most likely state sequence.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    get,
    inline,
    length,
    lit,
    log2,
    lower,
    nullif,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    right,
    rtrim,
    shiftright,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from shoptrail.llm.ragged import Ragged

ROLES = ("system", "user", "assistant")

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Matches a leading speaker marker, such as "User: ", "### Human: ", "**Bot:** ", "[system] " or "<|assistant|>".
_ROLE_MARKER_PATTERN = (
    r"^(#{1,6} ?|\*\*|\[|<\|?)?(\p{L}[\p{L}\p{N}_-]{0,23})(:\*\*|\*\*:|\]:?|\|?>|:) ?"
)

# Number of possible values per line feature. Speaker names are hashed into this range; 0 means no marker.
_NUM_FEATURE_VALUES = 1024
_NUM_FEATURES = 5
_SMOOTHING = 0.1

# Weight of the pooled distribution in each state's emissions, so that no single feature can rule out a state.
_POOLED_SHARE = 0.02


@dataclass(frozen=True)
class TranscriptModel:
    """HMM parameters as log probabilities. State ``2 * r`` continues a turn of role ``r``; ``2 * r + 1`` starts one."""

    roles: Sequence[str]
    first: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def likeliest_states(self, features: np.ndarray) -> np.ndarray:
        """Return the Viterbi path for one transcript's line features. Ties resolve to the lower state index."""
        emission_scores = self.emissions[np.arange(_NUM_FEATURES), features].sum(axis=1)
        backpointers = np.zeros(emission_scores.shape, np.int32)
        scores = self.first + emission_scores[0]
        for i in range(1, len(emission_scores)):
            path_scores = scores[:, None] + self.transitions
            backpointers[i], scores = (
                path_scores.argmax(axis=0),
                path_scores.max(axis=0) + emission_scores[i],
            )
        states = np.full(len(emission_scores), scores.argmax(), np.int32)
        for i in range(len(emission_scores) - 1, 0, -1):
            states[i - 1] = backpointers[i, states[i]]
        return states


def fit_transcript_model(
    labelled_df: DataFrame, roles: Sequence[str] = ROLES
) -> TranscriptModel:
    """Fit the HMM from transition and emission counts over rows with ``transcript`` and ``labels`` columns.

    ``labels`` holds one struct of ``role`` and ``opens`` per line. Lines with a null label or a role outside
    ``roles`` are ignored. The count table has a fixed size. With no training data, the model parses each
    transcript as a single turn of the first role.
    """
    num_states = 2 * len(roles)

    def encode_state(label: Column) -> Column:
        role_index = nullif(array_position(lit(list(roles)), label["role"]), lit(0)) - 1
        return (2 * role_index + label["opens"].cast("int")).cast("int")

    lines_df = (
        labelled_df.select(
            _split_lines("transcript"),
            transform("labels", encode_state).alias("states"),
        )
        .select(
            _line_features().alias("features"),
            "states",
            array_prepend("states", num_states).alias("before"),
        )
        .select(inline(arrays_zip("features", "states", "before")))
        .where("states IS NOT NULL")
    )
    # Count transitions by treating the previous state (`num_states` for the first line) as an extra feature.
    observations_df = lines_df.select(
        "states", posexplode(array_append("features", col("before")))
    ).dropna()
    counts = np.zeros(
        (_NUM_FEATURES + 1, max(_NUM_FEATURE_VALUES, num_states + 1), num_states)
    )
    for state, feature, value, count in (
        observations_df.groupBy("states", "pos", "col").count().collect()
    ):
        counts[feature, value, state] = count

    transitions = _transition_log_probs(counts[_NUM_FEATURES, : num_states + 1])
    return TranscriptModel(
        tuple(roles),
        transitions[num_states],
        transitions[:num_states],
        _emission_log_probs(counts[:_NUM_FEATURES]),
    )


def _transition_log_probs(counts: np.ndarray) -> np.ndarray:
    """Estimate transitions. Roles share one continuation probability so turn length cannot outweigh the marker."""
    states = np.arange(counts.shape[1])
    continue_prob = (counts[:-1, ::2].sum() + 1) / (counts[:-1].sum() + 2)
    next_role_counts = (
        np.vstack([(counts[:-1:2] + counts[1::2]).repeat(2, axis=0), counts[-1]])[
            :, 1::2
        ]
        + _SMOOTHING
    )
    log_probs = np.full(counts.shape, -np.inf)
    log_probs[:, 1::2] = np.log(
        next_role_counts / next_role_counts.sum(axis=1, keepdims=True)
    )
    log_probs[:-1, 1::2] += np.log(1 - continue_prob)
    log_probs[states, states - states % 2] = np.log(continue_prob)
    return log_probs


def _emission_log_probs(counts: np.ndarray) -> np.ndarray:
    """Estimate emissions, tying continuation states across roles. Values unseen in training do not affect scores."""
    pooled_probs = counts.sum(axis=2, keepdims=True) / np.maximum(
        counts.sum(axis=(1, 2), keepdims=True), 1
    )
    tied_counts = counts.copy()
    tied_counts[:, :, ::2] = counts[:, :, ::2].sum(axis=2, keepdims=True)
    state_probs = (tied_counts + pooled_probs) / (
        tied_counts.sum(axis=1, keepdims=True) + 1
    )
    return np.log(
        np.where(
            pooled_probs > 0,
            state_probs + _POOLED_SHARE * (pooled_probs - state_probs),
            1,
        )
    )


def parse_transcripts(
    df: DataFrame, model: TranscriptModel, key_cols: Sequence[str] = ("conv_id",)
) -> DataFrame:
    """Parse each ``transcript``, returning ``key_cols`` and a ``turns`` array of ``role`` and ``text`` structs.

    Rows are parsed independently, with no shuffle. Speaker markers and surrounding whitespace are stripped from
    each turn. Empty turns are dropped, so a null or blank transcript yields an empty array.
    """

    @arrow_udf("array<int>")
    def viterbi(features: pa.Array) -> pa.Array:
        feature_matrix = (
            features.flatten().flatten().to_numpy().reshape(-1, _NUM_FEATURES)
        )
        sequences = Ragged.of_sizes(
            feature_matrix, pc.list_value_length(features).to_numpy()
        )
        paths = [model.likeliest_states(sequences[i]) for i in range(len(sequences))]
        return Ragged(
            np.concatenate([np.empty(0, np.int32), *paths]), sequences.offsets
        ).to_arrow()

    def build_turn(start: Column, index: Column) -> Column:
        end = coalesce(get("starts", index + 1), size("lines"))
        text = regexp_replace(
            array_join(F.slice("lines", start + 1, end - start), "\n"),
            _ROLE_MARKER_PATTERN,
            "",
        )
        role = get(lit(list(model.roles)), shiftright(get("states", start), 1))
        return struct(role.alias("role"), btrim(text, lit(" \t\r\n")).alias("text"))

    turn_starts = array_compact(
        transform("states", lambda state, index: when(state % 2 == 1, index))
    )
    turns = F.filter(transform("starts", build_turn), lambda turn: turn["text"] != "")
    return (
        df.select(struct(*key_cols).alias("keys"), _split_lines("transcript"))
        .withColumn("states", viterbi(_line_features()))
        .withColumn("starts", turn_starts)
        .select("keys.*", turns.alias("turns"))
    )


def render_chatml(turns: Column) -> Column:
    """Render turns as a ChatML string. Delimiters in the text are escaped with a space to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = regexp_replace(turn["text"], r"<\|(?=im_(start|end)\|>)", "<| ")
        return concat_ws(
            "", lit(TURN_START), turn["role"], lit("\n"), text, lit(f"{TURN_END}\n")
        )

    return concat_ws("", transform(turns, render_turn))


def _split_lines(col_name: str) -> Column:
    return split(coalesce(col_name, lit("")), "\r?\n").alias("lines")


def _line_features() -> Column:
    """Extract features from ``lines``: marker name and delimiters, preceding blank line, length, final punctuation."""

    def hash_to_bucket(text: Column) -> Column:
        return when(text == "", 0).otherwise(
            pmod(F.hash(text), lit(_NUM_FEATURE_VALUES - 1)) + 1
        )

    def extract_features(line: Column, index: Column) -> Column:
        prefix, speaker, suffix = (
            regexp_extract(line, _ROLE_MARKER_PATTERN, group) for group in (1, 2, 3)
        )
        return array(
            hash_to_bucket(lower(speaker)),
            hash_to_bucket(concat(prefix, suffix)),
            coalesce((trim(get("lines", index - 1)) == "").cast("int"), lit(2)),
            floor(log2(length(line) + 1)).cast("int"),
            array_position(lit(list(".?!:")), right(rtrim(line), lit(1))).cast("int"),
        )

    return transform("lines", extract_features)
