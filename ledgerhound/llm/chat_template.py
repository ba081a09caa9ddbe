"""A reversible chat template that escapes its content to prevent marker injection.

    <s>[SYS]Be brief.[/SYS][INST]Hello?[/INST][REPLY]Hello.</s>[ROLE]tool[SAYS]42[/ROLE]

In texts and roles, backslashes are doubled and a backslash is inserted after each marker's first character.
"""

import re
from collections.abc import Iterable
from typing import NamedTuple

BEGIN = "<s>"
ASSISTANT = "assistant"
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
OTHER_ROLE = "[ROLE]"
OTHER_TEXT = "[SAYS]"
OTHER_END = "[/ROLE]"
MARKERS = (
    BEGIN,
    *(marker for pair in TURN_MARKERS.values() for marker in pair),
    OTHER_ROLE,
    OTHER_TEXT,
    OTHER_END,
)
MARKER_PATTERN = re.compile(f"({'|'.join(map(re.escape, MARKERS))})")


class Turn(NamedTuple):
    role: str
    text: str


class TurnSpan(NamedTuple):
    """A turn's offsets in the rendered conversation: the start and end of its text, and the end of its closing marker."""

    role: str
    start: int
    end: int
    closed: int


def escape(text: str) -> str:
    return MARKER_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text)


def render(
    turns: Iterable[Turn], is_continuation: bool = False
) -> tuple[str, list[TurnSpan]]:
    """Return the rendered conversation and each turn's span in code points. Continuations omit `BEGIN`."""
    prefix = "" if is_continuation else BEGIN
    parts, spans, offset = [prefix], [], len(prefix)
    for role, text in turns:
        opening, closing = TURN_MARKERS.get(role) or (
            OTHER_ROLE + escape(role) + OTHER_TEXT,
            OTHER_END,
        )
        body = escape(text)
        start = offset + len(opening)
        offset = start + len(body) + len(closing)
        parts += [opening, body, closing]
        spans.append(TurnSpan(role, start, start + len(body), offset))
    return "".join(parts), spans


def parse(rendered: str) -> list[Turn]:
    """Parse a string produced by `render` back into its turns."""
    role_by_marker = {opening: role for role, (opening, _) in TURN_MARKERS.items()}
    _, *parts = MARKER_PATTERN.split(rendered)
    turns = []
    for marker, content in zip(parts[::2], map(unescape, parts[1::2])):
        if marker == OTHER_ROLE:
            role_by_marker[OTHER_TEXT] = content
        elif marker in role_by_marker:
            turns.append(Turn(role_by_marker[marker], content))
    return turns
