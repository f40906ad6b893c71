"""Labelled examples for the secret detector: credentials of common formats, and what is easily taken for one.

All values are drawn at random when the detector is trained; none is real.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable

LOWER, UPPER, DIGITS = string.ascii_lowercase, string.ascii_uppercase, string.digits
ALNUM, HEX, BASE64, URL64 = LOWER + UPPER + DIGITS, DIGITS + "abcdef", LOWER + UPPER + DIGITS + "+/", LOWER + UPPER + DIGITS + "-_"
ONSETS = "b c ch d f g gr h j k l m n p pr qu r s sch sp st t th tr v w z".split() + [""] * 6
VOWELS = "a e e e i i o u ai au ea ei eu ie io ou".split()
CODAS = "ch ht l lle m n n nd ng nt r r rs s st t tz x".split() + [""] * 12


def _draw(rng: random.Random, letters: str, least: int, most: int | None = None) -> str:
    return "".join(rng.choices(letters, k=rng.randint(least, most or least)))


def _word(rng: random.Random) -> str:
    return "".join(rng.choice(part) for _ in range(rng.randint(1, 4)) for part in (ONSETS, VOWELS, CODAS))


def _words(rng: random.Random, joint: str, least: int = 4, most: int = 8) -> str:
    return joint.join(_word(rng) for _ in range(rng.randint(least, most)))


#: Formats of credentials, by what begins or makes them.
SECRETS: dict[str, Callable[[random.Random], str]] = {
    "ghp_": lambda r: "ghp_" + _draw(r, ALNUM, 36),
    "glpat-": lambda r: "glpat-" + _draw(r, URL64, 20),
    "xoxb-": lambda r: f"xoxb-{_draw(r, DIGITS, 11, 12)}-{_draw(r, DIGITS, 12)}-{_draw(r, ALNUM, 24)}",
    "sk_live_": lambda r: "sk_live_" + _draw(r, ALNUM, 24, 40),
    "AIza": lambda r: "AIza" + _draw(r, URL64, 35),
    "npm_": lambda r: "npm_" + _draw(r, ALNUM, 36),
    "SG.": lambda r: f"SG.{_draw(r, URL64, 22)}.{_draw(r, URL64, 43)}",
    "web token": lambda r: f"eyJ{_draw(r, URL64, 17, 33)}.eyJ{_draw(r, URL64, 40, 120)}.{_draw(r, URL64, 43)}",
    "base64": lambda r: _draw(r, BASE64, 24, 64) + r.choice(["", "=", "=="]),
    "letters and digits": lambda r: _draw(r, ALNUM, 20, 48),
    "small letters and digits": lambda r: _draw(r, LOWER + DIGITS, 20, 40),
    "hex": lambda r: _draw(r, HEX, 20, 64),
}

#: Long runs of the same characters that are no credentials.
ORDINARY: dict[str, Callable[[random.Random], str]] = {
    "long word": lambda r: _words(r, "", 9, 9)[: r.randint(16, 30)] + r.choice(["", "", "."]),
    "capitalised word": lambda r: _words(r, "", 9, 9)[: r.randint(16, 30)].capitalize() + r.choice(["", "", "."]),
    "word in capitals": lambda r: _words(r, "", 9, 9)[: r.randint(16, 30)].upper() + r.choice(["", "", "."]),
    "number": lambda r: _draw(r, DIGITS, 16, 24),
    "address": lambda r: f"//www.{_word(r)}{_word(r)}.{r.choice(['com', 'org', 'de'])}/{_words(r, '/', 1, 3)}/{_words(r, '-')}",
    "file": lambda r: f"/{_words(r, '/', 3, 6)}/{_words(r, '_', 1, 3)}.{r.choice(['txt', 'py', 'html', 'jpg'])}",
    "identifier": lambda r: _words(r, "_") + r.choice(["", str(r.randint(0, 99))]),
    "camel case": lambda r: "".join(_word(r).capitalize() for _ in range(r.randint(5, 8))),
    "constant": lambda r: _words(r, "_").upper(),
    "hyphens": lambda r: _words(r, "-"),
    "dotted name": lambda r: _words(r, "."),
    "uuid": lambda r: "-".join(_draw(r, HEX, n) for n in (8, 4, 4, 4, 12)),
    "date": lambda r: f"20{r.randint(10, 30)}-{r.randint(10, 12)}-{r.randint(10, 28)}T{r.randint(10, 23)}.{_draw(r, DIGITS, 6)}",
    "rule": lambda r: r.choice("-=_.") * r.randint(16, 60),
    "sum": lambda r: "+".join(_word(r) + "=" + _draw(r, DIGITS, 1, 3) for _ in range(r.randint(3, 5))),
}

LEADS = ["key: ", "Bearer ", "use ", "id ", "(", '"', "https:", "see ", "value: '", "\n"]


def made_up_examples(each: int, seed: int = 0, leave_out: tuple[str, ...] = ()) -> list[tuple[str, bool]]:
    """`each` texts of every format but those left out, and whether the long run in them is a secret."""
    rng = random.Random(seed)
    found = []
    for formats, secret in ((SECRETS, True), (ORDINARY, False)):
        for name, draw in formats.items():
            if name in leave_out:
                continue
            for _ in range(each):
                value = draw(rng)
                while len(value) < 16:
                    value = draw(rng)
                lead = rng.choice(LEADS) if rng.random() < 0.5 else ""
                found.append((f"{_words(rng, ' ', 1, 3)[:15]} {lead}{value} {_word(rng)}", secret))
    return found
