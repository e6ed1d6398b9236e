"""Regex patterns, validators and alternative formats for each kind of PII."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class PiiKind(NamedTuple):
    cue: str  # prefilter character present in every match; empty if there is none
    shape: "regex.Pattern"
    is_valid: Callable[[str], bool]
    respellings: tuple[
        tuple[str, str], ...
    ]  # (pattern, replacement) pairs that obfuscate a match to evade the regex


def _extract_digits(found: str) -> list[int]:
    return [int(digit) for digit in regex.findall("[0-9]", found)]


def _is_email(found: str) -> bool:
    return bool(regex.search(r"\S ?(@|[\[(]at[\])]) ?[\w-]+(\.|\[dot\])[\w-]", found))


def _is_ip(found: str) -> bool:
    octets = [
        octet.lstrip("0") or octet[:1] for octet in regex.split(r"\.|\[\.\]", found)
    ]
    return len(octets) == 4 and all(
        regex.fullmatch("[0-9]{1,3}", octet) and int(octet) <= 255 for octet in octets
    )


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


# (*SKIP) does not affect the matches. It avoids retrying at every position of a long alphanumeric run.
KINDS = {
    "email": PiiKind(
        "@",
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        _is_email,
        (("@", "[at]"), ("@", "(at)"), ("@", " [at] "), (r"\.(?!.*@)", "[dot]")),
    ),
    "ip": PiiKind(
        ".",
        regex.compile(r"(?<![0-9])[0-9]+(\.[0-9]+){3}"),
        _is_ip,
        ((r"\.", "[.]"), (r"\.(?=\d+$)", "[.]")),
    ),
    "card": PiiKind(
        "",
        regex.compile(r"[0-9]([ -]?[0-9]){11,}"),
        _is_card,
        (
            (r"(\d{4})[ -]?(?=\d)", r"\1 "),
            (r"(\d{4})[ -]?(?=\d)", r"\1-"),
            (r"(\d{4})[ -]?(?=\d)", r"\1/"),
        ),
    ),
    "phone": PiiKind(
        "+",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        ((r"^\+\d+ ", ""), (r"^\+\d+ \((\d+)\) ", r"\1-"), (r"^\+", "00")),
    ),
}


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping pattern matches for each PII kind, without validating them."""
    for name, kind in KINDS.items():
        if kind.cue in text:
            yield from (
                Span(name, *match.span()) for match in kind.shape.finditer(text)
            )


def is_valid(text: str, span: Span) -> bool:
    return KINDS[span.kind].is_valid(text[span.start : span.end])
