"""Chat templates defined as an unambiguous grammar for rendering and parsing turns.

    conversation = turn*
    turn         = open(role) content close(role)             for roles defined by the template
                 | name_open content name_close content end   for other roles, named inline

Content is any text without a control string. Control strings are escaped with a backslash after
their first character. Text that already looks escaped gets another, so escaping is reversible.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class ParsedTurn(NamedTuple):
    """An unescaped turn and the code point offsets of its text in the rendered string."""

    turn: Turn
    start: int
    end: int


class GrammarError(ValueError):
    """Raised when text does not match the template's grammar."""


@dataclass(frozen=True)
class Template:
    """Opening and closing delimiters per role, plus three delimiters for roles named inline.

    Delimiters must have at least two characters and no backslash. Each role's opening delimiter
    must be unique.
    """

    marks: Mapping[str, tuple[str, str]]
    named_marks: tuple[str, str, str]

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[ParsedTurn]]:
        """Return text that parses back to exactly these turns, along with the parsed turns.

        Each turn is first rendered unescaped. If it fails to round-trip, it is retried with its
        text escaped, then with its role escaped too. The concatenated result is also validated.
        """
        turns = list(turns)
        text = "".join(map(self._render_faithfully, turns))
        parsed = list(self.parse(text))
        if [parsed_turn.turn for parsed_turn in parsed] != turns:
            raise GrammarError(
                "The template's marks are ambiguous where two turns meet"
            )
        return text, parsed

    def parse(self, text: str) -> Iterator[ParsedTurn]:
        """Parse rendered text into turns in a single left-to-right pass."""
        matches, position = self._controls.finditer(text), 0

        def consume_until(delimiter: str) -> tuple[int, int]:
            nonlocal position
            match = next(matches, None)
            if match is None or match[0] != delimiter:
                raise GrammarError(f"Expected {delimiter} after position {position}")
            start, position = position, match.end()
            return start, match.start()

        for opening in matches:
            if opening.start() != position or opening[0] not in self._openings:
                raise GrammarError(f"Expected a turn at position {position}")
            (role, closing), position = self._openings[opening[0]], opening.end()
            if role is None:
                role = self.unescape(text[slice(*consume_until(self.named_marks[1]))])
            start, end = consume_until(closing)
            yield ParsedTurn(Turn(role, self.unescape(text[start:end])), start, end)
        if position != len(text):
            raise GrammarError(f"Expected a turn at position {position}")

    def escape(self, content: str) -> str:
        """Escape all control strings in the content."""
        return self._conflicts.sub(r"\g<0>\\", content)

    def unescape(self, content: str) -> str:
        """Reverse `escape`."""
        return self._defused.sub(r"\1", content)

    def _render_faithfully(self, turn: Turn) -> str:
        for candidate in self._ever_more_escaped(turn):
            if turn.role in self.marks:
                opening, closing = self.marks[turn.role]
            else:
                name_open, name_close, closing = self.named_marks
                opening = name_open + candidate.role + name_close
            text = opening + candidate.text + closing
            if self._recovered(text) == [turn]:
                return text
        raise GrammarError(
            "The template's marks are ambiguous even with the content escaped"
        )

    def _ever_more_escaped(self, turn: Turn) -> Iterator[Turn]:
        yield turn
        yield Turn(turn.role, self.escape(turn.text))
        yield Turn(self.escape(turn.role), self.escape(turn.text))

    def _recovered(self, text: str) -> list[Turn] | None:
        try:
            return [parsed.turn for parsed in self.parse(text)]
        except GrammarError:
            return None

    @cached_property
    def control_strings(self) -> list[str]:
        """All delimiters, longest first."""
        delimiters = {
            *self.named_marks,
            *(delim for pair in self.marks.values() for delim in pair),
        }
        return sorted(delimiters, key=lambda delim: (-len(delim), delim))

    @cached_property
    def _openings(self) -> dict[str, tuple[str | None, str]]:
        role_openings = {
            opening: (role, closing) for role, (opening, closing) in self.marks.items()
        }
        return role_openings | {self.named_marks[0]: (None, self.named_marks[2])}

    @cached_property
    def _controls(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self.control_strings)))

    @cached_property
    def _conflicts(self) -> re.Pattern:
        """Pattern for a delimiter's first character, allowing backslashes before the remainder."""
        parts = (
            (re.escape(delim[0]), re.escape(delim[1:]))
            for delim in self.control_strings
        )
        return re.compile("|".join(rf"{first}(?=\\*{rest})" for first, rest in parts))

    @cached_property
    def _defused(self) -> re.Pattern:
        return re.compile(rf"({self._conflicts.pattern})\\")


INSTRUCT = Template(
    {
        "system": ("[SYSTEM]", "[/SYSTEM]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    named_marks=("[ROLE]", "[/ROLE]", "[/TURN]"),
)

CHAT_MARKUP = Template({}, named_marks=("<|im_start|>", "<|im_sep|>", "<|im_end|>"))
