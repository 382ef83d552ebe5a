"""Format conversations as training text using a declarative chat template.

Role order is validated by a finite-state machine whose state is the previous role. Each turn
depends on only one earlier row, so a conversation of any length can be split across partitions.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    replace,
    struct,
    when,
)

from starloom.functions.columns import named
from starloom.llm.corpus import unique_column_name
from starloom.operators.ordering import with_previous_value

ESCAPE = "\\"


@dataclass(frozen=True)
class Role:
    """A role's turn markers, allowed next roles, and whether its text contributes to the loss."""

    opening: str
    closing: str
    followed_by: tuple[str, ...]
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template whose markers (control strings) are escaped in text to prevent injection.

    A turn with an unknown role is delimited by the three ``stranger`` markers, role name first.
    With ``loss_on_closing``, a turn that contributes to the loss also includes its closing marker.
    """

    roles: Mapping[str, Role]
    first_roles: tuple[str, ...]
    beginning: str = "<s>"
    stranger: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    loss_on_closing: bool = False

    def __post_init__(self):
        openings = [
            self.beginning,
            self.stranger[0],
            *(r.opening for r in self.roles.values()),
        ]
        if len(set(openings)) < len(openings):
            raise ValueError("every role needs an opening of its own")
        for marker, other in product(self.controls, repeat=2):
            overlaps = any(
                other.startswith(marker[offset:]) for offset in range(1, len(marker))
            )
            if (
                len(marker) < 2
                or ESCAPE in marker
                or overlaps
                or (marker != other and marker in other)
            ):
                raise ValueError(
                    f"the marker {marker!r} cannot be told apart from what surrounds it"
                )

    @property
    def controls(self) -> list[str]:
        markers = chain.from_iterable(
            (role.opening, role.closing) for role in self.roles.values()
        )
        return sorted({self.beginning, *self.stranger, *markers})

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert one after the first character of each control string."""
        for token in (ESCAPE, *self.controls):
            text = replace(text, lit(token), lit(token[0] + ESCAPE + token[1:]))
        return text

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text and yield the role and unescaped text of each turn."""
        role_by_marker = {role.opening: name for name, role in self.roles.items()}
        parts = re.split(f"({'|'.join(map(re.escape, self.controls))})", formatted)
        for marker, text in zip(parts[1::2], map(unescape, parts[2::2])):
            if marker == self.stranger[0]:
                role_by_marker[self.stranger[1]] = text
            elif marker in role_by_marker:
                yield role_by_marker[marker], text


INSTRUCT = ChatTemplate(
    roles={
        "system": Role("[SYSTEM]", "[/SYSTEM]", followed_by=("user",)),
        "user": Role("[INST]", "[/INST]", followed_by=("assistant",)),
        "assistant": Role("[REPLY]", "</s>", followed_by=("user", "tool"), loss=True),
        "tool": Role("[TOOL]", "[/TOOL]", followed_by=("assistant", "tool")),
    },
    first_roles=("system", "user"),
)


def unescape(text: str) -> str:
    return re.sub(f"{re.escape(ESCAPE)}(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns_df: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Add ``segments`` and ``in_order`` columns to each turn (conv_id, turn, role, text).

    Each segment has text and a loss flag. Concatenating segments in `turn_sort_key` order gives the
    formatted conversation. ``in_order`` is true if the template allows the transition from the
    previous role. An out-of-order turn is still formatted, and its role becomes the next state.

    A null role or text is treated as empty. Rows with a null conv_id form one conversation.
    Duplicate rows are separate turns, other columns are preserved, and empty input returns no rows.
    """
    row = struct(*named(turns_df.columns))
    keyed_df = turns_df.select(
        "conv_id", turn_sort_key().alias("order"), row.alias("row")
    )
    lagged_df = with_previous_value(
        keyed_df.withColumn("role", col("order.role")),
        ["conv_id"],
        ["order"],
        "role",
        "state",
    )
    state_col = unique_column_name(turns_df, "state")
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    result_cols = {
        "in_order": _is_valid_transition(template, col(state_col), role),
        "segments": _build_segments(template, isnull(state_col), role, text),
    }
    return (
        lagged_df.select("row.*", col("state").alias(state_col))
        .withColumns(result_cols)
        .drop(state_col)
    )


def turn_sort_key() -> Column:
    """Return the sort key within a conversation: turn number (nulls last), then role and text."""
    return expr(
        "struct(turn IS NULL AS unnumbered, turn, nvl(role, '') AS role, nvl(text, '') AS text)"
    )


def _is_valid_transition(
    template: ChatTemplate, previous_role: Column, role: Column
) -> Column:
    is_valid = when(previous_role.isNull(), role.isin(*template.first_roles))
    for name, role_spec in template.roles.items():
        is_valid = is_valid.when(
            previous_role == name, role.isin(*role_spec.followed_by)
        )
    return is_valid.otherwise(False)


def _build_segments(
    template: ChatTemplate, is_first: Column, role: Column, text: Column
) -> Column:
    role_prefix, role_suffix, fallback_closing = map(lit, template.stranger)
    opening = concat(role_prefix, template.escape(role), role_suffix)
    closing, loss = fallback_closing, lit(False)
    for name, role_spec in template.roles.items():
        opening = when(role == name, role_spec.opening).otherwise(opening)
        closing = when(role == name, role_spec.closing).otherwise(closing)
        loss = when(role == name, role_spec.loss).otherwise(loss)
    segments = [
        (concat(when(is_first, template.beginning).otherwise(""), opening), lit(False)),
        (template.escape(text), loss),
        (closing, loss & lit(template.loss_on_closing)),
    ]
    return array(
        *(struct(part.alias("text"), flag.alias("loss")) for part, flag in segments)
    )
