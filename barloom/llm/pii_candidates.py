"""High-recall generation of candidate PII spans, and extraction of their format and context features."""

from collections.abc import Iterator
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone", "ssn", "iban")
# Patterns found in every email address (obfuscated or not) and in every IP address without digits, respectively.
_AT_MARK = r"@|(?i:[\[(]at[\])]| at )"
_COLON_MARK = r":[A-Fa-f]"
# Every candidate contains one of these patterns, so texts without a match can be skipped.
PREFILTER_PATTERN = rf"[0-9]|{_AT_MARK}|{_COLON_MARK}"

_CONTEXT_CHARS = 32


class Span(NamedTuple):
    """A half-open range of code points in a text. A ``strict`` span matches a validated standard format."""

    kind: str
    start: int
    end: int
    strict: bool = False


_DIGIT_GROUP = regex.compile("[0-9]+")


def _extract_digits(value: str) -> str:
    return "".join(_DIGIT_GROUP.findall(value))


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum for payment card numbers."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    chars = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in chars[4:] + chars[:4])) % 97


def _has_valid_octets(value: str) -> bool:
    return all(
        int(group.lstrip("0")[:4] or 0) <= 255 for group in _DIGIT_GROUP.findall(value)
    )


# (*SKIP) is only an optimization: it avoids retrying inside a run that just failed, which takes quadratic time.
_STRICT_RULES = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _has_valid_octets),
    "card": (
        regex.compile(r"[0-9](?:[ -]?[0-9])++"),
        lambda value: 16 <= len(digits := _extract_digits(value)) <= 19
        and passes_luhn(digits),
    ),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}
STRICT_KINDS = tuple(_STRICT_RULES)

_AT = r"(?: ?[\[(]at[\])] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_MASKED = regex.compile(_AT_MARK)
_COLON = regex.compile(_COLON_MARK)
_OBFUSCATED_EMAIL = regex.compile(
    rf"(?i)(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:(?:{_DOT}|\.)[\w-]{{1,63}}+){{1,4}}"
)
_IP_ADDRESS = regex.compile(
    r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}|(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){1,7}"
)
_IBAN = regex.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b")
_NUMBER_RUN = regex.compile(r"[0-9]++(?:[ ()./-]{1,2}[0-9]++)*+")
_DIGIT_COUNTS = {"card": range(13, 20), "phone": range(7, 16), "ssn": range(9, 10)}
_MAX_DIGITS = max(map(max, _DIGIT_COUNTS.values()))


def candidates(text: str) -> Iterator[Span]:
    """Yield strict spans, then loose ones, including any sequence of adjacent digit groups. Spans may overlap."""
    number_runs = list(_NUMBER_RUN.finditer(text))
    for kind, (pattern, is_valid) in _STRICT_RULES.items():
        if "@" in text if kind == "email" else number_runs:
            yield from (
                Span(kind, *match.span(), True)
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )
    loose_rules = [
        ("email", _OBFUSCATED_EMAIL, _MASKED.search(text)),
        ("ip", _IP_ADDRESS, number_runs or _COLON.search(text)),
        ("iban", _IBAN, number_runs),
    ]
    for kind, pattern, may_match in loose_rules:
        if may_match:
            yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
    for run in number_runs:
        yield from _find_number_spans(
            text, [group.span() for group in _DIGIT_GROUP.finditer(text, *run.span())]
        )


def _find_number_spans(text: str, groups: list[tuple[int, int]]) -> Iterator[Span]:
    for first, (start, _) in enumerate(groups):
        start -= text.endswith(("+", "("), 0, start)
        n_digits = 0
        for last in range(first, len(groups)):
            group_start, end = groups[last]
            if (n_digits := n_digits + end - group_start) > _MAX_DIGITS:
                break
            yield from (
                Span(kind, start, end)
                for kind, counts in _DIGIT_COUNTS.items()
                if n_digits in counts
            )


# Context keywords that indicate each kind of PII, followed by those that indicate a non-PII number.
CUES = {
    "email": ("email", "mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server", "client", "login"),
    "card": ("card", "visa", "amex", "mastercard", "credit", "payment"),
    "phone": (
        "phone",
        "tel",
        "telephone",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "teléfono",
        "téléphone",
    ),
    "ssn": ("ssn", "social", "security", "taxpayer"),
    "iban": ("iban", "account", "bank", "transfer"),
}
IMPERSONAL_CUES = (
    *("order", "invoice", "serial", "version", "build", "isbn", "doi", "tracking"),
    *("sku", "part", "total", "price", "pages", "date", "timestamp", "population"),
)
_BRACKETED_AT = regex.compile(r"(?i)[\[(]at[\])]")
_WORD = regex.compile(r"\p{L}+")
_DATE = regex.compile(
    r"(?:19|20)\d\d[ ./-](?:\d\d?[./-]\d\d?|(?:19|20)\d\d)\b|\d\d?[./-]\d\d?[./-](?:19|20)\d\d\b"
)
_PHONE_FORMAT = regex.compile(r"(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}")
_NUMBER_BEFORE = regex.compile(r"(?<=\d[ ().,/:-]{0,2})")
_NUMBER_AFTER = regex.compile(r"[ ().,/:-]{0,2}\d")


def features(text: str, span: Span) -> list[float]:
    """Extract the format and context features of a loose span for the classifier."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    sizes = [len(group) for group in _DIGIT_GROUP.findall(value)] or [0]
    digits = _extract_digits(value)
    words_before = _WORD.findall(before.lower())[-4:]
    words_after = _WORD.findall(after.lower())[:2]
    return [
        *(span.kind == kind for kind in KINDS),
        *(
            len(value),
            len(digits),
            len(sizes),
            sizes[0],
            sizes[-1],
            min(sizes),
            max(sizes),
            int(digits[:1] or -1),
        ),
        *(
            value.count(separator)
            for separator in (" ", "-", ".", "/", ":", "::", "+", "[", "@", "dot")
        ),
        len(set(filter(str.isalnum, value))),
        value.count("(") != value.count(")"),
        bool(_BRACKETED_AT.search(value)),
        span.kind == "card" and passes_luhn(digits),
        span.kind == "iban" and iban_remainder(value) == 1,
        _has_valid_octets(value),
        sizes == [3, 2, 4],
        bool(_PHONE_FORMAT.fullmatch(value)),
        bool(_DATE.match(value)),
        before[-1:].isalnum() or after[:1].isalnum(),
        before.rstrip().endswith(("$", "€", "£", "#")),
        bool(_NUMBER_BEFORE.match(text, span.start)),
        bool(_NUMBER_AFTER.match(after)),
        any(word in CUES[span.kind] for word in words_before),
        any(word in CUES[span.kind] for word in words_after),
        any(word in IMPERSONAL_CUES for word in words_before),
    ]
