"""A small labelled table for the personal-data model. All people, numbers and addresses
in it are made up: digits and words are drawn anew for every row."""

from __future__ import annotations

import re

import numpy as np

#: {kind value}: personal data in the forms that fixed patterns miss, beside plain ones.
#: 0 stands for any digit, w for a made-up word.
PERSONAL = [
    "{email w@w.com}",
    "{email w.w00@w.example.org}",
    "{email w [at] w [dot] com}",
    "{email w (at) w.org}",
    "{email w@w (dot) net}",
    "{email w.w [at] w.example.com}",
    "{ip 00.000.00.000}",
    "{ip 000.00.0.00}",
    "{ip 2001:0db8:00a0::0a00:0000}",
    "{ip fe80::0b00:00ff:fe00:0000}",
    "{card 0000000000000000}",
    "{card 0000 0000 0000 0000}",
    "{card 0000.0000.0000.0000}",
    "{card 0000/0000/0000/0000}",
    "{phone +0 (000) 000-0000}",
    "{phone +00 00 0000000}",
    "{phone (000) 000-0000}",
    "{phone 000-000-0000}",
    "{phone 000.000.0000}",
    "{phone 000 000 0000}",
]
#: Numbers and signs that are nobody's data.
HARMLESS = [
    "0", "00", "000", "0000", "00000", "0000000", "00000000", "0.00", "0.0.0", "00.00.0000", "0000-00-00", "00:00", "00:00:00",
    "00-00", "000-000", "0,000,000", "0,000.00", "$00", "00%", "#0000", "0/0", "0000/00", "000-0-00-000000-0", "0w0", "w0", "w00w",
    "@", "@w", "a0b0c0d00e0f0000a0b0c0d0", "0 000 000", "000 000", "0000 - 0000", "00 000 w", "(00)", "[0]", "[00]", "v0.0.00", "at", "dot",
]


def labelled_examples(rows: int = 1500, seed: int = 0) -> list[tuple[str, str]]:
    """Rows of (text, spans as kind:start:end, comma-joined)."""
    r = np.random.default_rng(seed)
    letters = list("abcdefghijklmnoprstuvwyzäéèñöüçí")

    def word() -> str:
        return "".join(r.choice(letters, r.integers(2, 11)))

    def filled(form: str) -> str:
        text = re.sub(r"\bw\b|(?<=\d)w|w(?=\d)", lambda _: re.sub("[^a-z]", "", word()) or "x", form)
        return re.sub("0", lambda _: str(r.integers(10)), text)

    out = []
    for _ in range(rows):
        text, spans = "", []
        for k in range(r.integers(1, 4)):
            text += "".join(w + r.choice([" ", " ", " ", ", ", ". "]) for w in (word() for _ in range(r.integers(0, 7))))
            if r.random() < 0.5:
                kind, _, form = r.choice(PERSONAL).strip("{}").partition(" ")
                value = filled(form)
                spans.append(f"{kind}:{len(text)}:{len(text) + len(value)}")
            else:
                value = filled(r.choice(HARMLESS))
            text += value + r.choice([" ", " ", ", ", ". "])
        out.append((text + " ".join(word() for _ in range(r.integers(0, 5))), ",".join(spans)))
    return out
