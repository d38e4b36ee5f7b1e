"""Account and social security numbers, and values that look like two kinds at once. All values are made up."""

from __future__ import annotations

import random
import re

import pytest

from ridelake.llm import pseudonyms

REPLACE, UNDO = pseudonyms.replacer(b"made-up key"), pseudonyms.replacer(b"made-up key", back=True)


def shape(text):
    return re.sub("[A-Z]", "A", re.sub(r"\d", "0", text))


@pytest.mark.parametrize("account", ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "BE68 5390 0754 7034", "FR14 2004 1010 0505 0001 3M02 606"])
def test_account_numbers_stay_valid_and_can_be_undone(account):
    alone = REPLACE(account)[0]
    assert alone != account and alone[:2] == account[:2] and shape(alone) == shape(account)
    assert pseudonyms.iban_span(alone) == (0, len(account))
    for form in ("{}", "to {}, please", "{} PAID", "{} 555-123-4567", "AB12 3456 7890 {}"):
        text, kinds = REPLACE(form.format(account))
        assert alone in text and "iban" in kinds and UNDO(text)[0] == form.format(account)
    wrong = account[:2] + f"{(int(account[2:4]) + 1) % 100:02}" + account[4:]
    assert "iban" not in REPLACE(wrong)[1]


def test_random_accounts_are_permuted():
    draw = random.Random(4)
    accounts = set()
    for _ in range(500):
        body = "".join(draw.choices("0123456789", k=18))
        accounts.add("DE" + pseudonyms.bank_check("DE", body) + body)
    spaced = {re.sub("(.{4})", r"\1 ", a).strip() for a in accounts}
    for values in (accounts, spaced):
        moved = {REPLACE(a)[0] for a in values}
        assert len(moved) == len(values) and {UNDO(m)[0] for m in moved} == values


def test_social_security_numbers():
    draw = random.Random(4)
    numbers = {f"{a:03}-{draw.randint(1, 99):02}-{draw.randint(1, 9999):04}" for a in range(1, 900) if a != 666}
    for number in numbers | {"001-01-0001", "899-99-9999", "665-01-0001", "667-01-0001"}:
        text, kinds = REPLACE(f"SSN {number}.")
        area, group, serial = map(int, text[4:-1].split("-"))
        assert kinds == ["ssn"] and 0 < area < 900 and area != 666 and group and serial
        assert UNDO(text)[0] == f"SSN {number}."
    for number in ("000-12-3456", "666-12-3456", "900-12-3456", "123-00-4567", "123-45-0000", "123-45-67890"):
        assert REPLACE(number) == (number, [])


def test_dotted_dates():
    text, kinds = REPLACE("born 31.12.1999, version 10.20.2003")
    assert kinds == ["date"] and "31.12.1999" not in text and text.endswith("version 10.20.2003")
    assert UNDO(text)[0] == "born 31.12.1999, version 10.20.2003"


def test_a_value_is_changed_once():
    # The name of this address alone would be a secret.
    for text in ("0123456789abcdef0123456789abcdef@mail.example.org", "4111 1111 1111 1111@mail.example.org 4111 1111 1111 1111"):
        assert UNDO(REPLACE(text)[0])[0] == text
