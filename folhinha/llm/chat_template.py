"""A reversible chat template that delimits turns with markers and escapes markers in their text."""

from __future__ import annotations

import re
from collections.abc import Iterator

# Start and end markers for each standard role. Custom role names are written after _ROLE.
_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_TEXT_END = "[/TEXT]"

_CONTROL_TOKENS = [
    *(marker for pair in _MARKERS.values() for marker in pair),
    _ROLE,
    _TEXT,
    _TEXT_END,
]
_CONTROL_TOKEN_PATTERN = re.compile(
    "(" + "|".join(map(re.escape, _CONTROL_TOKENS)) + ")"
)
_ROLE_BY_END_MARKER = {end_marker: role for role, (_, end_marker) in _MARKERS.items()}


def escape(text: str) -> str:
    """Double every backslash and insert a backslash after the first character of each marker."""
    return _CONTROL_TOKEN_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"\\(.)", r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Render a turn as a tuple of prefix, escaped text and suffix."""
    prefix, suffix = _MARKERS.get(role) or (f"{_ROLE}{escape(role)}{_TEXT}", _TEXT_END)
    return prefix, escape(text), suffix


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse a string of rendered turns and yield ``(role, text)`` for each."""
    parts = _CONTROL_TOKEN_PATTERN.split(formatted)
    custom_role = ""
    for content, marker in zip(parts[::2], parts[1::2]):
        if marker == _TEXT:
            custom_role = unescape(content)
        elif marker == _TEXT_END or marker in _ROLE_BY_END_MARKER:
            yield _ROLE_BY_END_MARKER.get(marker, custom_role), unescape(content)
