import re

import pytest

from crashlens.llm.pseudonyms import check_digit, permute, pseudonymise, replace_values

KEY = b"key of this test"


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_permutation(size):
    moved = [permute(i, size, KEY, "x") for i in range(size)]
    assert sorted(moved) == list(range(size))
    assert [permute(i, size, KEY, "x", back=True) for i in moved] == list(range(size))


# Made-up personal values.
@pytest.mark.parametrize("value", [
    "+1 (743) 555-3824", "+44 20 7946 0958", "(555) 234-5678", "078-05-1120", "4111 1111 1111 1111", "192.0.2.17",
    "2024-02-29", "31.12.1999", "jane.doe42@mail.example.com"])
def test_format_stays_and_the_key_reverses(value):
    new, n = replace_values(f"Say {value}, please.", KEY)
    assert n == 1 and value not in new
    assert replace_values(new, KEY, back=True) == (f"Say {value}, please.", 1)
    shape = lambda t: re.sub(r"\d+" if "192" in value else r"\d", "9", re.sub("[a-z]", "a", t))
    assert shape(new) == shape(f"Say {value}, please.")
    assert replace_values(value, b"another key")[0] not in new


# Made-up card numbers and dates.
@pytest.mark.parametrize("text, values", [
    ("4111 1111 1111 1111 12/27", ["4111 1111 1111 1111"]), ("4111111111111111 123", ["4111111111111111"]),
    ("3782 822463 10005 1234", ["3782 822463 10005"]), ("3056 930902 5904 123", ["3056 930902 5904"]),
    ("4111-1111-1111-1111 12/25/2023", ["4111-1111-1111-1111", "12/25/2023"]), ("12/25/2023", ["12/25/2023"])])
def test_cards_with_digits_after_them_and_month_first_dates(text, values):
    for key in (bytes([i]) for i in range(60)):
        new, n = replace_values(text, key)
        assert n == len(values) and not any(v in new for v in values)
        assert replace_values(new, key, back=True) == (text, n)
    day = replace_values("2023-12-25", KEY)[0]
    assert replace_values("12/25/2023", KEY)[0] == f"{day[5:7]}/{day[8:]}/{day[:4]}"


def test_only_valid_values_change():
    text = "4111111111111112 2023-02-30 300.1.2.3 000-12-3456 version 4.0 year 2024 id12345678901234 AB-2024-01-01"
    assert replace_values(text, KEY) == (text, 0)
    card = replace_values("4111111111111111", KEY)[0]
    assert check_digit(card[:-1]) == card[-1]


def test_equal_values_stay_linked(documents, crowded):
    rows = pseudonymise(documents(["4111 1111 1111 1111", "x 4111-1111-1111-1111", None, "", "a " * 200_000]), KEY).collect()
    digits = [re.sub(r"\D", "", r.text or "") for r in rows]
    assert digits[0] == digits[1] != "4111111111111111"
    assert [r.n_values for r in rows] == [1, 1, 0, 0, 0] and rows[2].text is None
    assert pseudonymise(documents([]), KEY).count() == 0
    assert pseudonymise(crowded(["192.0.2.17"]), KEY).first().n_values == 1
