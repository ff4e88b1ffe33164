"""Token-level chat templating for fine-tuning.

Each role and text is tokenized separately, and the template's special tokens are inserted between them as reserved
ids that no text can produce. No token spans two segments, so the loss mask can be derived from segment lengths alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    isnull,
    left,
    length,
    lit,
    posexplode_outer,
    regexp_replace,
    struct,
    transform,
    when,
)

from playmart.llm.frames import settle, use_small_batches
from playmart.llm.tokens import CachingEncoder, BroadcastEncoder
from playmart.llm.words import to_list_array, lengths_to_offsets
from playmart.operators.sequence import with_exclusive_prefix_sum
from playmart.operators.skew import find_hot_keys, lookup_join

_TURNS_PER_BUCKET = 1024
_PREFIX_CHARS = 2
_BEGIN, _ROLE_START, _ROLE, _ROLE_END, _TEXT, _TURN_END = _SEGMENTS = range(6)
_SPECIAL_TOKENS = (_BEGIN, _ROLE_START, _ROLE_END, _TURN_END)


@dataclass(frozen=True)
class ChatTemplate:
    """Special tokens, assigned the four ids after the end of the vocabulary: `<s>[INST]user[/INST]Hello</s>`."""

    begin: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"


class ControlStringEscaper:
    r"""Escapes control strings in content with a backslash after their first character: `</s>` becomes `<\/s>`.

    Already escaped control strings get an extra backslash, so escaping is reversible. Other text is unchanged.
    """

    def __init__(self, control_strings: Sequence[str]):
        first_chars = {control[:1] for control in control_strings}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in control_strings
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and a first one that only opens"
            )
        self._halves = [
            (re.escape(control[0]), re.escape(control[1:]))
            for control in control_strings
        ]

    def apply(self, text: Column) -> Column:
        return regexp_replace(
            text,
            "|".join(rf"{first}(?=\\*{rest})" for first, rest in self._halves),
            r"$0\\",
        )

    def undo(self, text: Column) -> Column:
        return regexp_replace(
            text,
            "|".join(rf"\\(?<={first}\\)(?=\\*{rest})" for first, rest in self._halves),
            "",
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    learn_turn_end: bool = False,
    part_chars: int = 1 << 18,
    vocabulary: str | None = None,
) -> DataFrame:
    """Assemble rows of `conv_id`, `turn`, `role` and `text` into training examples.

    Returns `conv_id`, `divided`, `part`, the formatted `text`, its `input_ids` and `loss_mask`. The mask covers the
    text of `loss_roles`, plus the end-of-turn token if `learn_turn_end` is set. Each conversation is one row with
    part 0 unless it exceeds `part_chars` characters. In that case it is flagged as `divided` and may be split at turn
    boundaries into additional rows with higher part numbers.

    Turns are sorted by turn number (nulls last), then role, then text. Duplicate rows are kept. A null role or text
    is treated as an empty string, and all rows with a null `conv_id` form one conversation.
    """
    use_small_batches(turns.sparkSession)
    broadcast_encoder = BroadcastEncoder(turns.sparkSession, vocabulary)
    escaper = ControlStringEscaper(
        [*astuple(template), *broadcast_encoder.special_strings]
    )
    normalized_turns = turns.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    parts = _split_into_parts(
        normalized_turns,
        length("role") + length("text") + len("".join(astuple(template))),
        part_chars,
    )

    def prepare_turn(turn: Column, index: Column) -> Column:
        is_first_turn = (col("part") == 0) & (index == 0)
        escaped = [escaper.apply(turn[name]).alias(name) for name in ("role", "text")]
        return struct(
            is_first_turn.alias("opens"),
            *escaped,
            turn["role"].isin(*loss_roles).alias("learned"),
        )

    def render_turn(turn: Column) -> Column:
        bos = when(turn["opens"], template.begin).otherwise("")
        role_header = concat(
            lit(template.role_start), turn["role"], lit(template.role_end)
        )
        return concat(bos, role_header, turn["text"], lit(template.turn_end))

    @arrow_udf("input_ids array<int>, loss_mask array<boolean>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.StructArray.from_arrays(
                _encode_conversations(batch, broadcast_encoder.value, learn_turn_end),
                ["input_ids", "loss_mask"],
            )

    parts = parts.withColumn("turns", transform("turns", prepare_turn))
    parts = parts.withColumns(
        {
            "text": array_join(transform("turns", render_turn), ""),
            "tokens": encode_batches("turns"),
        }
    )
    return parts.select("conv_id", "divided", "part", "text", "tokens.*")


def decode_turns(
    examples: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    vocabulary: str | None = None,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Invert `format_conversations` using only the token ids and loss mask.

    Returns one row per turn with `conv_id`, `part`, the `passthrough_cols`, `place` (its index within the part),
    `role`, `text` and `learned` (the text covered by the loss mask).
    """
    broadcast_encoder = BroadcastEncoder(examples.sparkSession, vocabulary)
    escaper = ControlStringEscaper(
        [*astuple(template), *broadcast_encoder.special_strings]
    )
    field_names = ["role", "text", "learned"]

    @arrow_udf("array<struct<role: string, text: string, learned: string>>")
    def decode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for ids, mask in batches:
            yield _decode_examples(ids, mask, broadcast_encoder.value)

    exploded_turns = posexplode_outer(decode_batches("input_ids", "loss_mask")).alias(
        "place", "turn"
    )
    turns = examples.select("conv_id", "part", *passthrough_cols, exploded_turns)
    return turns.withColumns(
        {name: escaper.undo(col("turn")[name]) for name in field_names}
    ).drop("turn")


def _split_into_parts(
    turns: DataFrame, turn_chars: Column, part_chars: int
) -> DataFrame:
    """Collect the sorted `turns` of each `part`. Only oversized conversations need a distributed prefix sum."""
    # Wrap the id in a struct to make the join key null-safe.
    turns = turns.withColumn("key", struct("conv_id"))
    oversized_keys = settle(
        turns.groupBy("key")
        .agg(F.sum(turn_chars).alias("chars"))
        .filter(col("chars") > part_chars)
    )
    sort_keys = [isnull("turn"), "turn", "role", "text"]
    turns_with_offsets = turns.withColumns({"before": lit(0), "divided": lit(False)})
    if not oversized_keys.isEmpty():
        oversized_df = lookup_join(
            turns, oversized_keys, ["key"], "left_semi"
        ).withColumn("divided", lit(True))
        oversized_df = with_exclusive_prefix_sum(
            oversized_df,
            "before",
            turn_chars,
            "conv_id",
            sort_keys,
            _turn_bucket(turns),
        )
        turns_with_offsets = lookup_join(
            turns_with_offsets, oversized_keys, ["key"], "left_anti"
        ).unionByName(oversized_df)
    parts = turns_with_offsets.groupBy(
        "conv_id", "divided", floor(col("before") / part_chars).alias("part")
    )
    return parts.agg(array_sort(collect_list(struct(*sort_keys))).alias("turns"))


def _turn_bucket(turns: DataFrame) -> Column:
    """Range-bucket turns by turn number, splitting skewed buckets further by turn, role and text prefix."""
    bucket = coalesce(floor(col("turn") / _TURNS_PER_BUCKET), lit(2**63 - 1))
    (hot_keys,) = find_hot_keys(turns, ["conv_id", bucket])
    return struct(
        bucket,
        when(
            hot_keys.holds(), struct("turn", "role", left("text", lit(_PREFIX_CHARS)))
        ),
    )


def _encode_conversations(
    conversations: pa.ListArray, encoder: CachingEncoder, learn_turn_end: bool
) -> tuple[pa.ListArray, pa.ListArray]:
    """Encode each list of turns as token ids and a loss mask. Segment offsets are prefix sums of segment lengths."""
    is_first_turn, roles, texts, is_loss_role = conversations.flatten().flatten()
    encoded_segments = {_ROLE: encoder.encode(roles), _TEXT: encoder.encode(texts)}
    lengths = np.ones((len(texts), len(_SEGMENTS)), np.int64)
    lengths[:, _BEGIN] = is_first_turn.to_numpy(zero_copy_only=False)
    for segment, (_, offsets) in encoded_segments.items():
        lengths[:, segment] = np.diff(offsets)
    end_offsets = np.cumsum(lengths).reshape(lengths.shape)

    segment_types = np.repeat(
        np.tile(np.array(_SEGMENTS, np.int8), len(texts)), lengths.ravel()
    )
    ids = np.empty(len(segment_types), np.int32)
    for index, special_token in enumerate(_SPECIAL_TOKENS):
        ids[segment_types == special_token] = encoder.size + index
    for segment, (content_ids, _) in encoded_segments.items():
        ids[segment_types == segment] = content_ids

    loss_end_offsets = end_offsets[is_loss_role.to_numpy(zero_copy_only=False)]
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[loss_end_offsets[:, _ROLE_END]] += 1
    mask_deltas[loss_end_offsets[:, _TURN_END if learn_turn_end else _TEXT]] -= 1
    example_offsets = np.append(0, end_offsets[:, _TURN_END])[
        lengths_to_offsets(conversations.value_lengths().to_numpy())
    ]
    return to_list_array(example_offsets, ids), to_list_array(
        example_offsets, np.cumsum(mask_deltas[:-1]) > 0
    )


def _decode_examples(
    examples: pa.ListArray, masks: pa.ListArray, encoder: CachingEncoder
) -> pa.ListArray:
    """Decode each example into turns. The preceding special token determines whether an id is role or text."""
    ids = examples.flatten().to_numpy()
    is_content = ids < encoder.size
    special_positions = np.flatnonzero(~is_content)
    special_tokens = np.array(_SPECIAL_TOKENS, np.int8)[
        ids[special_positions] - encoder.size
    ]
    prev_special = np.repeat(
        special_tokens, np.diff(special_positions, append=len(ids))
    )
    turn_starts = special_positions[special_tokens == _ROLE_START]

    def decode_per_turn(token_mask: np.ndarray) -> pa.Array:
        positions = np.flatnonzero(token_mask & is_content)
        return encoder.decode(
            ids[positions],
            np.append(np.searchsorted(positions, turn_starts), len(positions)),
        )

    field_masks = (
        prev_special == _ROLE_START,
        prev_special == _ROLE_END,
        masks.flatten().to_numpy(zero_copy_only=False),
    )
    turns = pa.StructArray.from_arrays(
        [*map(decode_per_turn, field_masks)], ["role", "text", "learned"]
    )
    return to_list_array(
        np.searchsorted(
            turn_starts, lengths_to_offsets(examples.value_lengths().to_numpy())
        ),
        turns,
    )
