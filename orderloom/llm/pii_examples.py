"""Synthetic labeled phrases for training the span model when no annotated data is available. All values are fake."""

from __future__ import annotations

import string
from collections.abc import Iterator
from random import Random

from orderloom.llm.pii_patterns import (
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

# Each template placeholder expands to a random character from its charset; "~" expands to a random word.
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "^": string.ascii_uppercase + "234567",
    "&": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
    "?": string.ascii_lowercase,
    "!": string.ascii_uppercase,
    ";": string.ascii_letters,
}
_CARD_LAYOUTS = [
    "4" + "#" * 15,
    "#" * 16,
    "5### #### #### ####",
    "####-####-####-####",
    "37## ###### #####",
]
TEMPLATES = {
    "email": [
        *[
            "~@~.com",
            "~.~@~.org",
            "~.##@~#.~.com",
            "~_~#@~-~.co.uk",
            "~+~@~.~.net",
            "~##@~.de",
        ],
        *["~ [at] ~ [dot] com", "~.~ (at) ~ (dot) org", "~# at ~ dot com"],
    ],
    "ip": [
        "1##.##.1##.#",
        "##.1##.24#.1##",
        "21#.#.##.##",
        "2001:db8::&&&&:&&#",
        "2001:&&&&:&&&&:&&:&:&&&&:&&&:&&&&",
    ],
    "card": _CARD_LAYOUTS,
    "phone": [
        *[
            "+1 (###) ###-####",
            "+1-###-###-####",
            "+## ## #### ####",
            "+## # ## ## ## ##",
            "+###########",
        ],
        *[
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "0## #### ####",
        ],
    ],
    "ssn": ["###-##-####"],
    "iban": [
        *[
            "DE00 #### #### #### #### ##",
            "DE00" + "#" * 18,
            "ES00 #### #### #### #### ####",
            "FR00" + "#" * 23,
        ],
        *[
            "GB00 !!!! #### #### #### ##",
            "NL00 !!!! #### #### ##",
            "MT00 !!!! #### #### #### !!!! !!!# ##!",
        ],
        "SC00 !!!! #### #### #### #### #### !!!",
    ],
    "secret": [
        "&" * 18,
        "&" * 32,
        "&" * 40,
        "#" + "*" * 13,
        "*" * 23 + "#",
        "~####",
        ";" * 20,
        ";" * 32,
    ],
}
PREFIXED_SECRET_TEMPLATES = [
    "AKIA" + "^" * 16,
    "AKIA" + "!" * 16,
    "ghp_" + "*" * 36,
    "ghp_" + ";" * 36,
]
# These resemble ordinary words, so they only count as secrets in an assignment such as "password=".
WORD_SECRET_TEMPLATES = ["????~", "!???~", "???~~~", "~-~-~", "$???~"]
_ASSIGNMENTS = [
    *['token = "', "token: ", "password=", "password: ", 'api_key="', "secret = '"],
    *['"password": "', "passwd: ", "passphrase: ", "pwd=", "apikey: "],
]
CUES = {
    "email": ["email: ", "mail ", "<"],
    "ip": ["host ", "ip="],
    "card": ["card ", "visa: "],
    "phone": ["tel. ", "phone: ", "call "],
    "ssn": ["ssn ", "SSN: "],
    "iban": ["IBAN ", "account: "],
    "secret": [*_ASSIGNMENTS, "Bearer ", "bearer "],
}
# Templates for non-PII values that could be mistaken for PII.
HARD_NEGATIVES = [
    *[
        "#",
        "##",
        "19##",
        "20##-0#-1#",
        "1#/0#/20##",
        "1#.0#.20##",
        "1#:3#:0#",
        "19##-20##",
        "(19##)",
        "##%",
        "+##.#",
    ],
    *[
        "version #.#",
        "#.##.#",
        "v#.#.##",
        "$#,###.##",
        "#,###,###",
        "### ###",
        "##.######",
        "###-###",
        "## ## ###",
    ],
    *[
        "#" * 6,
        "#" * 8,
        "#" * 10,
        "#" * 13,
        "#" * 20,
        "978-#-###-#####-#",
        "3##.##.9##.#",
        "##.4##.#.##",
        "#.#.#.#.#",
    ],
    *["~#", "~##~", "~####", "~-####", "@~", "~@~"],
    *["commit " + "&" * 40, "&" * 32, "id=" + "&" * 18, '~ = "' + "&" * 40],
    *[
        "https://~.com/~/#####",
        "~_#.~",
        "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
        "*" * 12,
        "^" * 20,
        "~ at ~ dot ~",
    ],
    *["#### !!!", "## !!!! ####", "!!## !!!! ####", "bearer ????~", "Bearer ????~"],
    *_CARD_LAYOUTS,
]


def _word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase * 4 + "éñü", k=rng.randint(2, 9)))


def _fill_template(template: str, rng: Random) -> str:
    return "".join(
        (
            _word(rng)
            if symbol == "~"
            else rng.choice(_PLACEHOLDER_CHARSETS.get(symbol, symbol))
        )
        for symbol in template
    )


def _with_checksum(kind: str, value: str) -> str:
    if kind == "card":
        return next(
            number
            for check_digit in string.digits
            if passes_luhn(extract_digits(number := value[:-1] + check_digit))
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return value


def _generate_item(rng: Random) -> tuple[str | None, str, str]:
    """Generate a random ``(kind, cue, value)``. The cue precedes the value; ``kind`` is None for a hard negative."""
    kind = rng.choice([*KINDS, "email", "phone", "secret", "secret", *[None] * 9])
    if kind is None:
        template = rng.choice(HARD_NEGATIVES)
        value = _fill_template(template, rng)
        return (
            (
                "card"
                if template in _CARD_LAYOUTS and passes_luhn(extract_digits(value))
                else None
            ),
            "",
            value,
        )
    if kind == "secret" and rng.random() < 0.3:
        return kind, "", _fill_template(rng.choice(PREFIXED_SECRET_TEMPLATES), rng)
    if kind == "secret" and rng.random() < 0.3:
        return (
            kind,
            rng.choice(_ASSIGNMENTS),
            _fill_template(rng.choice(WORD_SECRET_TEMPLATES), rng),
        )
    cue = rng.choice(CUES[kind]) if kind == "secret" or rng.random() < 0.2 else ""
    return (
        kind,
        cue,
        _with_checksum(kind, _fill_template(rng.choice(TEMPLATES[kind]), rng)),
    )


def generate_synthetic_phrases(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield phrases with one or two PII values or hard negatives among random words, and their ground-truth spans."""
    rng = Random(seed)
    for _ in range(count):
        text = rng.choice(["", _word(rng) + " ", _word(rng) + ". "])
        spans = []
        for _ in range(rng.choice([1, 1, 2])):
            kind, cue, value = _generate_item(rng)
            text += cue
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            closing_quote = cue[-1:] if cue.endswith(("'", '"')) else ""
            punctuation = rng.choice(
                ["", "", "", ".", ",", rng.choice("!#$%&*);") * rng.randint(1, 3)]
            )
            text += f"{value}{closing_quote}{punctuation} "
        text = (text + rng.choice(["", _word(rng)])).rstrip()
        yield text.upper() if rng.random() < 0.08 else text, spans
