"""Render conversations as text that can be parsed back into turns losslessly."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``<turn>role<says>text</turn>`` followed by a newline.

    In roles and texts, backslashes are doubled, and a marker or ``reserved`` string is escaped by
    inserting a backslash after its first character.
    """

    open: str = "<turn>"
    says: str = "<says>"
    close: str = "</turn>"
    reserved: tuple[str, ...] = ()

    def __post_init__(self):
        if not all(re.fullmatch(r"<[^<>\\]+>", marker) for marker in self.markers):
            raise ValueError("a marker is a name in angle brackets")
        if any(len(text) < 2 or "\\" in text for text in self.reserved):
            raise ValueError(
                "a reserved string has two or more characters and no backslash"
            )

    @property
    def markers(self) -> list[str]:
        return [self.open, self.says, self.close]

    def escape(self, text: str) -> str:
        return self._to_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[str, int, int]]]:
        """Return the formatted text and a ``(role, start, end)`` span for each turn's content."""
        parts, spans, offset = [], [], 0
        for role, text in turns:
            header = f"{self.open}{self.escape(role)}{self.says}"
            content = self.escape(text)
            spans.append(
                (role, offset + len(header), offset + len(header) + len(content))
            )
            parts.append(f"{header}{content}{self.close}\n")
            offset += len(parts[-1])
        return "".join(parts), spans

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse text produced by ``render`` back into ``(role, text)`` turns."""
        for turn in formatted.split(f"{self.close}\n")[:-1]:
            role, text = turn.removeprefix(self.open).split(self.says)
            yield self.unescape(role), self.unescape(text)

    @cached_property
    def _to_escape(self) -> re.Pattern:
        special_tokens = (*self.markers, *self.reserved)
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in special_tokens
        )
        return re.compile("|".join((r"\\", *patterns)))
