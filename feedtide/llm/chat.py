"""Chat formatting: a state machine validates role order, and a template renders each turn as segments.

The state is the role of the previous turn. It also advances on invalid turns, so validating a turn requires only
the preceding one. This allows a conversation of any length to be split into parts that are formatted in parallel.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    floor,
    lag,
    lit,
    regexp_replace,
    row_number,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from feedtide.llm.frames import or_empty

TURNS_PER_PART = 1024

_DIGESTS_PER_BATCH = 10_000
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "first_fault": pa.string(),
    }
)


@dataclass(frozen=True)
class Role:
    """A role's turn delimiters, loss mask settings and allowed state transitions."""

    opener: str
    closer: str
    followed_by: tuple[str, ...]
    may_start: bool = False
    may_end: bool = False
    loss: bool = False
    loss_on_closer: bool = False


@dataclass(frozen=True)
class Template:
    """A chat template's roles and reserved control strings. Every opener and closer starts with a control string.

    A turn with an unknown role is rendered as ``other[0]``, its role, ``other[1]``, its text and ``other[2]``.
    Text is escaped by doubling each backslash and inserting one after the first character of each control string.
    """

    roles: Mapping[str, Role]
    other: tuple[str, str, str]
    control_strings: tuple[str, ...]

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        markers = [
            *self.other,
            *(
                marker
                for role in self.roles.values()
                for marker in (role.opener, role.closer)
            ),
        ]
        if not all(marker.startswith(self.control_strings) for marker in markers):
            raise ValueError("every opener and closer must begin with a control string")

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(
            f"\\Q{control}\\E" for control in self.control_strings
        )
        return regexp_replace(text, rf"(?s)(?=\\|{control_pattern})(.)", r"$1\\")

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn, using only the delimiters."""
        pos = 0
        while pos < len(formatted):
            if not (opener := self._openers.match(formatted, pos)):
                raise ValueError(f"no turn starts at character {pos}")
            if opener[0] == self.other[0]:
                name, pos = _read_until(formatted, opener.end(), self.other[1])
                text, pos = _read_until(formatted, pos, self.other[2])
            else:
                name = next(
                    name
                    for name, role in self.roles.items()
                    if role.opener == opener[0]
                )
                text, pos = _read_until(
                    formatted, opener.end(), self.roles[name].closer
                )
            yield name, text

    @cached_property
    def _openers(self) -> re.Pattern:
        openers = [self.other[0], *(role.opener for role in self.roles.values())]
        return re.compile(
            "|".join(map(re.escape, sorted(openers, key=len, reverse=True)))
        )


INSTRUCTION_TEMPLATE = Template(
    roles={
        "system": Role("[SYS] ", "[/SYS]\n", followed_by=("user",), may_start=True),
        "user": Role(
            "[INST] ", "[/INST]\n", followed_by=("assistant",), may_start=True
        ),
        "assistant": Role(
            "<s>", "</s>\n", followed_by=("user", "tool"), may_end=True, loss=True
        ),
        "tool": Role("[TOOL] ", "[/TOOL]\n", followed_by=("assistant", "tool")),
    },
    other=("[ROLE]", "[SAYS] ", "[/ROLE]\n"),
    control_strings=tuple(
        "[SYS] [/SYS] [INST] [/INST] <s> </s> [TOOL] [/TOOL] [ROLE] [SAYS] [/ROLE]".split()
    ),
)


def format_turns(
    turns: DataFrame,
    template: Template = INSTRUCTION_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format (``conv_id``, ``turn``, ``role``, ``text``) rows as ``conv_id``, ``position``, ``segments``, ``fault``.

    Concatenating segment ``text`` by zero-based ``position`` gives the formatted conversation, and the ``loss`` flags
    form its loss mask. Invalid turns are still formatted. ``fault`` is null or the first that applies of
    ``unknown_role``, ``bad_number`` (null or duplicate turn number), ``out_of_order`` and ``unfinished`` (the last
    turn is not in an accepting state).

    Turns are ordered by number, nulls last, with ties broken by role and text; duplicate rows are separate turns.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns
    are ignored.

    The output also includes the ``part`` a turn was formatted in, and ``is_whole``, which is true if that part
    contains the entire conversation.
    """
    part_index = floor(col("turn") / turns_per_part)
    part_key = struct(
        "conv_id", part_index.isNull().alias("unnumbered"), part_index.alias("stretch")
    )
    keyed = turns.select(
        part_key.alias("part"),
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )

    conversation_window = Window.partitionBy("part.conv_id").orderBy("part")
    part_metadata = (
        keyed.groupBy("part")
        .agg(
            count("*").alias("size"),
            F.max(struct("turn", "role"))["role"].alias("exit_state"),
        )
        .select(
            "part",
            "size",
            lag("exit_state").over(conversation_window).alias("entry_state"),
            (F.sum("size").over(conversation_window) - col("size")).alias(
                "turns_before"
            ),
            F.sum("size").over(Window.partitionBy("part.conv_id")).alias("n_turns"),
        )
    )
    part_window = Window.partitionBy("part").orderBy("turn", "role", "text")
    # A sort-merge join leaves the rows partitioned by part, so the text is shuffled only once.
    with_state = keyed.join(part_metadata.hint("merge"), "part").withColumns(
        {
            "position": col("turns_before") + row_number().over(part_window) - 1,
            "state": coalesce(lag("role").over(part_window), "entry_state"),
            "turn_before": lag("turn").over(part_window),
        }
    )
    return with_state.select(
        "part.conv_id",
        "position",
        _segments(template).alias("segments"),
        _validation_error(template).alias("fault"),
        "part",
        (col("size") == col("n_turns")).alias("is_whole"),
    )


def digest_conversations(
    formatted: DataFrame, template: Template = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse the output of :func:`format_turns` and compute per-conversation digests to audit a training set.

    ``turns_sha256`` hashes the role and text of every parsed turn, each followed by a newline. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text included in the loss. Turns must be hashed in order, but they are
    streamed, so a full conversation never has to be held in memory.
    """

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (turn for batch in batches for turn in batch.to_pylist())
        digests = (
            _digest_conversation(key, group, template)
            for key, group in groupby(turns, itemgetter("conv_id"))
        )
        while batch := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(batch, pa.struct(_DIGEST_SCHEMA))
            )

    def digest_by(turns: DataFrame, partition_col: str) -> DataFrame:
        df = turns.repartition(partition_col).sortWithinPartitions(
            "conv_id", "position"
        )
        return df.select("conv_id", "segments", "fault").mapInArrow(
            digest_partition, from_arrow_schema(_DIGEST_SCHEMA)
        )

    # Turns are already partitioned by part, so Spark skips that exchange and shuffles only multi-part conversations.
    return digest_by(formatted.where("is_whole"), "part").union(
        digest_by(formatted.where("NOT is_whole"), "conv_id")
    )


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def _segments(template: Template) -> Column:
    def make_segment(text: Column, loss: bool) -> Column:
        return struct(text.alias("text"), lit(loss).alias("loss"))

    def render(
        opener: Column, closer: str, loss: bool = False, closer_loss: bool = False
    ) -> Column:
        text = template.escape(col("text"))
        return array(
            make_segment(opener, False),
            make_segment(text, loss),
            make_segment(lit(closer), closer_loss),
        )

    prefix, separator, suffix = template.other
    cases = (
        when(
            col("role") == name,
            render(lit(role.opener), role.closer, role.loss, role.loss_on_closer),
        )
        for name, role in template.roles.items()
    )
    return coalesce(
        *cases,
        render(
            concat(lit(prefix), template.escape(col("role")), lit(separator)), suffix
        ),
    )


def _validation_error(template: Template) -> Column:
    state = col("state")
    current_role = col("role")
    roles = template.roles.items()
    is_valid_transition = when(
        state.isNull(),
        current_role.isin([name for name, role in roles if role.may_start]),
    )
    for name, role in roles:
        is_valid_transition = is_valid_transition.when(
            state == name, current_role.isin(list(role.followed_by))
        )
    is_accepting_state = current_role.isin(
        [name for name, role in roles if role.may_end]
    )
    return (
        when(~current_role.isin(list(template.roles)), "unknown_role")
        .when(col("turn").isNull() | (col("turn") == col("turn_before")), "bad_number")
        .when(~is_valid_transition, "out_of_order")
        .when(
            (col("position") == col("n_turns") - 1) & ~is_accepting_state, "unfinished"
        )
    )


def _read_until(formatted: str, start: int, marker: str) -> tuple[str, int]:
    end = formatted.index(marker, start)
    return unescape(formatted[start:end]), end + len(marker)


def _digest_conversation(
    conv_id: int | None, turns: Iterable[dict], template: Template
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    first_fault = None
    for turn in turns:
        formatted = "".join(segment["text"] for segment in turn["segments"])
        loss_text = unescape(
            "".join(segment["text"] for segment in turn["segments"] if segment["loss"])
        )
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
        first_fault = first_fault or turn["fault"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        first_fault,
    )
