"""A reversible chat template that round-trips any turn content."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

START_TOKEN = "<s>"
# Opening and closing markers for each role.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Any other role is rendered as [ROLE]role[TEXT]text[/TEXT].
FALLBACK_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")
CONTROL_STRINGS = (
    START_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *FALLBACK_ROLE_MARKERS,
)

_ROLE_BY_OPENING_MARKER = {
    open_marker: role for role, (open_marker, _) in ROLE_MARKERS.items()
}
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class TurnSpan(NamedTuple):
    """Byte offsets of a rendered turn: text start, text end and end of the closing marker."""

    role: str
    start: int
    end: int
    closed: int


class ChatTemplate:
    """Renders turns as text. ``reserved`` lists strings to escape besides the control strings."""

    def __init__(self, reserved: Iterable[str] = ()):
        reserved_pattern = "|".join(
            map(re.escape, sorted({*CONTROL_STRINGS, *reserved}))
        )
        self._needs_backslash = re.compile(rf"\\|(?={reserved_pattern}).", re.DOTALL)

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each control string."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    def render(
        self, turns: Iterable[Turn], add_start_token: bool = True
    ) -> tuple[str, list[TurnSpan]]:
        """Return the rendered conversation and the span of each turn, in order."""
        parts = [START_TOKEN if add_start_token else ""]
        spans, offset = [], len(parts[0])
        for role, text in turns:
            open_marker, close_marker = ROLE_MARKERS.get(role) or self._other_markers(
                role
            )
            body = self.escape(text)
            start = offset + len(open_marker.encode())
            end = start + len(body.encode())
            offset = end + len(close_marker)
            parts += [open_marker, body, close_marker]
            spans.append(TurnSpan(role, start, end, offset))
        return "".join(parts), spans

    def _other_markers(self, role: str) -> tuple[str, str]:
        role_marker, text_marker, close_marker = FALLBACK_ROLE_MARKERS
        return role_marker + self.escape(role) + text_marker, close_marker


def unescape(text: str) -> str:
    """Reverse the escaping applied by ``ChatTemplate.escape``."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(rendered: str) -> Iterator[Turn]:
    """Parse text produced by ``ChatTemplate.render`` back into turns."""
    parts = _CONTROL_PATTERN.split(rendered)
    for preceding_text, marker, body in zip(parts[::2], parts[1::2], parts[2::2]):
        if marker in _ROLE_BY_OPENING_MARKER:
            yield Turn(_ROLE_BY_OPENING_MARKER[marker], unescape(body))
        elif marker == FALLBACK_ROLE_MARKERS[1]:
            yield Turn(unescape(preceding_text), unescape(body))
