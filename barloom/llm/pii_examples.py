"""Synthetic annotated sentences for training when no labeled corpus exists. All values are random, not real PII."""

import random
import string
from collections.abc import Iterator

from barloom.llm.pii_candidates import (
    CUES,
    IMPERSONAL_CUES,
    KINDS,
    iban_remainder,
    passes_luhn,
)

AnnotatedText = tuple[str, set[tuple[str, int, int]]]

# In a template, each of these placeholders is replaced with a random character, and ~ with a random name.
_PLACEHOLDER_CHARS = {
    "#": string.digits,
    "%": "23456789",
    "&": "0123456789abcdef",
    "^": string.ascii_uppercase,
}
_PII_TEMPLATES = {
    "email": (
        *(
            "~@~.example",
            "~ [at] ~ [dot] example",
            "~(at)~(dot)test",
            "~.~ at ~ dot example",
            "~## @ ~.example",
        ),
        *("~ [at] ~.example", "~(at)~.test", "~.~[at]~.example", "~ (at) ~.~.test"),
    ),
    "ip": (
        *("1##.%#.#.1##", "%#[.]1##[.]%#[.]#", "1##.#.%#[.]%#"),
        *("2001:db8:&&&&::&&&", "2001:db8:&&:&&&&:&:&&&&:&&&:&&&&"),
    ),
    "card": (
        "4###############",
        "5### #### #### ####",
        "4###.####.####.####",
        "37## ###### #####",
        "34#############",
    ),
    "phone": (
        *(
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "1-%##-%##-####",
            "+%# ### ### ####",
            "+1 (%##) %##-####",
        ),
        *(
            "0%# #### ####",
            "0% ## ## ## ##",
            "0%## #######",
            "0%#/#######",
            "00%# %# ### ####",
            "07### ######",
        ),
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB##^^^^##############",
        "NL## ^^^^ #### #### ##",
        "ES" + "#" * 22,
    ),
}
# These formats count as PII only when preceded by a context cue.
_AMBIGUOUS_TEMPLATES = {
    "phone": (
        "%#########",
        "%##-####",
        "%## ### ####",
        "%## ### ###",
        " ".join("%#########"),
    ),
    "ssn": ("#########", "### ## ####"),
    "card": (" ".join("4###############"), "5# ## ## ## ## ## ## ##"),
}
_NON_PII_TEMPLATES = (
    *(
        "20##-0%-1#",
        "1#.0%.19##",
        "0%/2#/20##",
        "20##-0%-2# 1#:3#:0#",
        "19##-20##",
        "1#:4#",
        "%#.######",
    ),
    *(
        "978-#-###-#####-#",
        "$%#######",
        "%,###,###",
        "% ### ###",
        "%#.###.###",
        "## ## ### # ## ###",
    ),
    *(
        "%### %### %### %###",
        "#.### #.### #.###",
        "1#########",
        "1############",
        "%###############",
        "%######",
    ),
    *(
        "^^#########",
        "^^##^^^^########",
        "%#.#.%###.%##",
        "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
        "a#########c&&&&",
    ),
    *("&&:&&:&&", "~ at ~.example dot", "%##.%##.9##.%##", "#####-####"),
    *(
        "&&:&&:&&:&&:&&:&&",
        "00:&&:&&:&&:&&:&&",
        "%##.%##-%###",
        "%#.%##-1#",
        "ffff:ffff::",
        ":".join(["ffff"] * 8),
    ),
    *(
        template
        for templates in _AMBIGUOUS_TEMPLATES.values()
        for template in templates
    ),
)
# Without adjacent PII values, the tree model would learn that a number next to another is never PII.
_SECOND_VALUE_RATE = 0.25
_FILLER_WORDS = "the a of and to in is was for with on by from we it this our my see or not new last".split()


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[AnnotatedText]:
    """Yield sentences and their PII spans. Each has a value that is PII half the time; some add a second PII value."""
    rng = random.Random(seed)
    for _ in range(count):
        kind = rng.choice(KINDS) if rng.random() < 0.5 else None
        has_cue = rng.random() < 0.5
        templates = (
            (*_PII_TEMPLATES[kind], *_AMBIGUOUS_TEMPLATES.get(kind, ()) * has_cue)
            if kind
            else _NON_PII_TEMPLATES
        )
        value = _fill_template(rng.choice(templates), kind, rng)
        cue = [
            rng.choice(CUES[kind] if kind else IMPERSONAL_CUES)
            + rng.choice(["", ":", " is", " no."])
        ]
        prefix = "".join(f"{word} " for word in _random_words(rng) + cue * has_cue)
        suffix = " ".join([rng.choice(["", "", ".", ","]), *_random_words(rng)])
        text = prefix + value
        spans = {(kind, len(prefix), len(text))} if kind else set()
        if kind and rng.random() < _SECOND_VALUE_RATE:
            kind = rng.choice(KINDS)
            value = _fill_template(rng.choice(_PII_TEMPLATES[kind]), kind, rng)
            text += f" {value}"
            spans.add((kind, len(text) - len(value), len(text)))
        yield text + suffix, spans


def _random_name(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _random_words(rng: random.Random) -> list[str]:
    return [
        rng.choice(_FILLER_WORDS) if rng.random() < 0.6 else _random_name(rng)
        for _ in range(rng.randrange(6))
    ]


def _fill_template(template: str, kind: str | None, rng: random.Random) -> str:
    value = "".join(
        (
            _random_name(rng)
            if char == "~"
            else rng.choice(_PLACEHOLDER_CHARS.get(char, char))
        )
        for char in template
    )
    if kind == "card":
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(
            candidate
            for candidate in candidates
            if passes_luhn("".join(filter(str.isdigit, candidate)))
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{value[4:]}'):02}{value[4:]}"
    return value
