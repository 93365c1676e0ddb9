"""A declarative chat template defining turn delimiters, loss masking and valid turn order."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional system turn, followed by alternating user and assistant turns.
ALTERNATING_TURNS = {
    "start": {"system": "briefed", "user": "asked"},
    "briefed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `turn_start`, role, `role_end`, text, `turn_end` and `separator`.

    Text from `trained_roles` counts toward the loss, as does its end marker if `train_turn_end` is
    set. `transitions` maps each state to its allowed roles and their target states; the first entry
    is the initial state. A conversation must end in one of `final_states`.

    Within roles and texts, markers, other `reserved` strings and the `escape` character itself are
    replaced by the escape character and a digit. This prevents text from injecting a turn and keeps
    the formatting losslessly reversible.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_turn_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=ALTERNATING_TURNS.copy
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        controls = self._escaped_in(role=True)[1:]
        if len(self.escape) != 1 or self.escape.isdigit() or len(controls) > 9:
            raise ValueError(
                "one escape character, not a digit, serves up to 9 control strings"
            )
        if any(
            not text or text[0].isdigit() or self.escape in text for text in controls
        ):
            raise ValueError(
                "no control string may be empty, start with a digit or hold an escape"
            )
        for first, second in product(controls, repeat=2):
            if any(second.startswith(first[n:]) for n in range(1, len(first))):
                raise ValueError(
                    f"the end of {first!r} could be read as the start of {second!r}"
                )
        targets = {
            state
            for next_states in self.transitions.values()
            for state in next_states.values()
        }
        if not self.transitions or not targets.union(self.final_states) <= set(
            self.transitions
        ):
            raise ValueError("every state needs an entry in the transitions")

    def segments(self, role: Column, text: Column) -> Column:
        """Return the four segments of a turn as structs of `text` and a `loss` flag."""
        is_trained = role.isin(list(self.trained_roles))
        role = self._escape(role, role=True)
        parts = [
            (
                F.concat(F.lit(self.turn_start), role, F.lit(self.role_end)),
                F.lit(False),
            ),
            (self._escape(text, role=False), is_trained),
            (F.lit(self.turn_end), is_trained & F.lit(self.train_turn_end)),
            (F.lit(self.separator), F.lit(False)),
        ]
        return F.array(
            *(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into each turn's original `role` and `text`."""

        def split_turn(turn: Column) -> Column:
            body = F.substring_index(turn, self.turn_end, 1)
            return F.split(body, _literal_pattern(self.role_end), 2)

        def to_turn_struct(parts: Column) -> Column:
            role = self.unescape(parts[0])
            text = self.unescape(parts[1])
            return F.struct(role.alias("role"), text.alias("text"))

        turns = F.split(formatted, _literal_pattern(self.turn_start))
        return F.transform(
            F.transform(F.filter(turns, lambda _, index: index > 0), split_turn),
            to_turn_struct,
        )

    def unescape(self, text: Column) -> Column:
        """Undo the escaping of a role or text."""
        for code, control in reversed(list(enumerate(self._escaped_in(role=True)))):
            text = F.replace(text, F.lit(f"{self.escape}{code}"), F.lit(control))
        return text

    def _escape(self, text: Column, role: bool) -> Column:
        for code, control in enumerate(self._escaped_in(role)):
            text = F.replace(text, F.lit(control), F.lit(f"{self.escape}{code}"))
        return text

    def _escaped_in(self, role: bool) -> list[str]:
        text_controls = [self.escape, self.turn_start, self.turn_end, *self.reserved]
        return [*text_controls, self.role_end] if role else text_controls


def _literal_pattern(text: str) -> str:
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)
