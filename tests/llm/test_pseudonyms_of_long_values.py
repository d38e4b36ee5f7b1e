"""Personal data of any length gets a pseudonym in linear time. All values are made up."""

from __future__ import annotations

import random
import re
import time

from ridelake.llm import pseudonyms

KEY = b"made-up key"


def changed(text):
    started = time.monotonic()
    found, kinds = pseudonyms.replacer(KEY)(text)
    assert time.monotonic() - started < 60
    assert len(found) == len(text) and pseudonyms.replacer(KEY, back=True)(found)[0] == text
    return found, kinds


def test_a_megabyte_of_hexadecimal_digits():
    digits = "".join(random.Random(1).choices("0123456789abcdef", k=1_000_000))
    found, kinds = changed(f"token {digits}.")
    assert kinds == ["secret"] and re.fullmatch(r"token [0-9a-f]+\.", found)
    # No part stays clear: about a sixteenth of random digits agree by chance, and never many in a row.
    same = "".join("x" if a == b else " " for a, b in zip(found[6:-1], digits))
    assert 0.05 < same.count("x") / len(same) < 0.08 and max(map(len, same.split())) < 12


def test_each_character_hangs_on_the_whole_value():
    digits = "0123456789abcdef" * 40
    one, two = (changed(x)[0] for x in (digits, digits[:-1] + "0"))
    assert sum(a == b for a, b in zip(one, two)) < 90


def test_a_megabyte_of_letters_beside_an_at():
    letters = "Ab3" * 333_333
    found, kinds = changed(f"{letters}@example.org")
    assert kinds == ["mail"] and found.endswith("@example.org") and found[:50] != letters[:50]
    assert changed(f"{letters} a@b {letters}") == (f"{letters} a@b {letters}", [])


def test_mail_names_begin_with_a_letter_or_digit():
    spans = lambda text: [text[a:b] for a, b in pseudonyms.mail_names(text)]
    assert spans("write to ..jo.do+x@mail.example.org, @x.org, a@b or x@y.org@z.org") == ["jo.do+x", "x", "y.org"]
