"""Detection of direct personal identifiers (PII) using regex patterns and validation checks."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import regex

from earshot.llm.spans import find_matching_texts

# Backtracking control verb: if the rest of the pattern fails, resume after the text matched so far.
# After a leading run that the rest can't start with, it keeps the search linear without changing
# the results.
SKIP = "(*SKIP)"


class Identifier(NamedTuple):
    """A detected span. ``entity`` is its normalized value, the same for every formatting of it."""

    kind: str
    start: int
    end: int
    entity: str


@dataclass(frozen=True)
class Detector:
    """A regex whose leftmost, non-overlapping matches are normalized or rejected by ``read``."""

    kind: str
    pattern: str
    read: Callable[[str], str | None] = str.lower


def read_ip(found: str) -> str | None:
    """Return the IPv4 address without leading zeros, or None if an octet exceeds 255."""
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def read_card(found: str) -> str | None:
    """Return a card number's digits if there are 12 to 19 that pass the Luhn check, else None."""
    digits = re.sub("[^0-9]", "", found)
    if not 12 <= len(digits) <= 19:
        return None
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return digits if (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0 else None


def read_phone(found: str) -> str | None:
    """Return a phone number's digits if there are 9 to 15, else None."""
    digits = re.sub("[^0-9]", "", found)
    return digits if 9 <= len(digits) <= 15 else None


DEFAULT_DETECTORS = (
    Detector("email", rf"[A-Za-z0-9._%+-]+{SKIP}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    Detector("ip", rf"[0-9]+{SKIP}\.[0-9]+\.[0-9]+\.[0-9]+", read_ip),
    Detector("card", r"[0-9](?:[ -]?[0-9])+", read_card),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", read_phone),
)


def build_name_detector(names: Iterable[str], kind: str = "name") -> Detector:
    """Build a case-insensitive, whole-word detector for the given personal or other names."""
    longest_first = sorted(map(re.escape, names), key=len, reverse=True)
    return Detector(kind, rf"(?i)\b(?:{'|'.join(longest_first)})\b")


def find_identifiers(
    texts: pa.Array, detectors: Sequence[Detector]
) -> dict[int, list[Identifier]]:
    """Map each row with matches to its identifiers, sorted by start and then by detector order."""
    spans_by_row = defaultdict(list)
    for detector in detectors:
        find_matches = regex.compile(detector.pattern).finditer
        # The prefilter uses RE2, which lacks (*SKIP) and supports only ASCII word boundaries.
        prefilter = detector.pattern.replace(SKIP, "").replace(r"\b", "")
        for row, text in find_matching_texts(texts, prefilter):
            for match in find_matches(text):
                if entity := detector.read(match[0]):
                    spans_by_row[row].append(
                        Identifier(detector.kind, *match.span(), entity)
                    )
    return {
        row: sorted(spans, key=lambda span: span.start)
        for row, spans in spans_by_row.items()
    }
