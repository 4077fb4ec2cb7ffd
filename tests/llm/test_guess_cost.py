"""Tests for password guess cost estimation. All passwords in this file are fake."""

import math
import random
import string
from functools import cache
from itertools import groupby, pairwise, product

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from wardline.llm.guess_cost import (
    COMMON_WORDS,
    KEYBOARD_ROWS,
    LEET_SUBSTITUTIONS,
    RankedDictionary,
    min_cost_segmentation,
    guess_bits,
)
from wardline.llm.repetitions import find_maximal_repetitions

EXTRA_WORDS = ["été", "as", "key", "sass", "aa"]
KEY_POSITIONS = {
    key: (y, x, shifted)
    for y, row in enumerate(KEYBOARD_ROWS)
    for shifted in (0, 1)
    for x, key in enumerate(row[shifted])
}


def word_guesses(segment):
    normalized = "".join(
        LEET_SUBSTITUTIONS.get(char, char.lower()[0]) for char in segment
    )
    for words in (COMMON_WORDS, EXTRA_WORDS):
        if normalized in words:
            yield (words.index(normalized) + 1) * 2 ** sum(
                a != b for a, b in zip(segment, normalized)
            )


def date_guesses(segment):
    if not (len(segment) <= 10 and segment[0].isdigit()):
        return
    limits = {"YYYY": (1900, 2039), "YY": (0, 99), "MM": (1, 12), "DD": (1, 31)}
    guesses_by_format = {"YYYY": 140}
    for separator, (year, guesses) in product(
        ["", *"-/._"], {"YYYY": 366 * 140 * 15, "YY": 366 * 100}.items()
    ):
        field_orders = (year, "MM", "DD"), ("DD", "MM", year), ("MM", "DD", year)
        guesses_by_format |= dict.fromkeys(map(separator.join, field_orders), guesses)
    for date_format, guesses in guesses_by_format.items():
        fields = [
            list(map("".join, zip(*pairs)))
            for _, pairs in groupby(zip(date_format, segment), key=lambda pair: pair[0])
        ]
        if len(date_format) == len(segment) and all(
            (
                text.isdigit() and limits[spec][0] <= int(text) <= limits[spec][1]
                if spec in limits
                else spec == text
            )
            for spec, text in fields
        ):
            yield guesses


def keyboard_walk_guesses(segment):
    if len(segment) >= 3 and set(segment) <= set(KEY_POSITIONS):
        moves = [
            (b[0] - a[0], b[1] - a[1])
            for a, b in pairwise(map(KEY_POSITIONS.get, segment))
        ]
        if all(max(abs(dy), abs(dx)) == 1 and dy != dx for dy, dx in moves):
            shift_changes = sum(
                KEY_POSITIONS[a][2] != KEY_POSITIONS[b][2] for a, b in pairwise(segment)
            )
            yield len(KEY_POSITIONS) * len(segment) * 6 ** len(
                list(groupby(moves))
            ) * 2**shift_changes


def brute_force_guess_bits(value):
    """Return the minimum cost in bits over all segmentations and pattern types, using integer guess counts."""
    charsets = (
        string.digits,
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.punctuation + " ",
    )

    def min_segment_guesses(start, end):
        segment = value[start:end]
        brute_force_guesses = math.prod(
            next((len(charset) for charset in charsets if char in charset), 128)
            for char in segment
        )
        periods = range(1, min(start, len(segment)) + 1)
        repeat_guesses = [
            len(segment)
            for period in periods
            if value[start - period : end - period] == segment
        ]
        return min(
            [
                brute_force_guesses,
                *repeat_guesses,
                *word_guesses(segment),
                *date_guesses(segment),
                *keyboard_walk_guesses(segment),
            ]
        )

    @cache
    def min_suffix_guesses(start):
        return min(
            (
                5 * min_segment_guesses(start, end) * min_suffix_guesses(end)
                for end in range(start + 1, len(value) + 1)
            ),
            default=1,
        )

    return math.log2(min_suffix_guesses(0))


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd", ["word"]),
        ("dragon1987-06-21", ["word", "date"]),
        ("Summer2024", ["word", "date"]),
        ("xk7xk7xk7xk7", ["brute", "repeat"]),
        ("qwertyuiop", ["walk"]),
        ("zxcvbnmJ9#qmonkey", ["walk", "brute", "word"]),
        ("qwertyuiopassword", ["walk", "word"]),
        ("aaaaaaaadmin", ["brute", "repeat", "word"]),
        ("", []),
    ],
)
def test_segments_values_into_expected_patterns(value, kinds):
    assert [segment.kind for segment in min_cost_segmentation(value)] == kinds


FRAGMENTS = st.sampled_from(
    [
        *"aas1!İ",
        "key",
        "T3st",
        "Été",
        "asDF",
        "ghju7",
        "ewq",
        "1999",
        "010203",
        "-12-31",
        "ab",
    ]
)


@settings(deadline=None, database=None, max_examples=250)
@given(
    st.lists(
        st.builds(
            str.__mul__, st.lists(FRAGMENTS, max_size=2).map("".join), st.integers(1, 3)
        ),
        max_size=4,
    )
)
@example(["qwertyuiopassword"])
@example(["000000000001" * 3, "0001" * 4, "abaababaabaababaababa"])
@example(["a" * 30, "dmin", "qwqwqwqwerty"])
def test_cost_matches_brute_force(parts):
    value = "".join(parts)
    dictionary = RankedDictionary(COMMON_WORDS, EXTRA_WORDS)
    assert guess_bits(value, dictionary) == pytest.approx(brute_force_guess_bits(value))
    assert (
        "".join(
            value[segment.start : segment.end]
            for segment in min_cost_segmentation(value, dictionary)
        )
        == value
    )


def test_finds_all_maximal_repetitions():
    rng = random.Random(0)
    texts = [
        "".join(letters) for size in range(12) for letters in product("ab", repeat=size)
    ]
    for text in texts + [
        "".join(rng.choices(["a", "ab", "abc", "aab" * 5], k=30)) for _ in range(100)
    ]:
        min_periods = {}
        for period in range(1, len(text)):
            for is_equal, run in groupby(
                range(len(text) - period), key=lambda i: text[i] == text[i + period]
            ):
                if is_equal and len(positions := list(run)) >= period:
                    min_periods.setdefault(
                        (positions[0], positions[-1] + period + 1), period
                    )
        assert find_maximal_repetitions(text) == {
            (*span, period) for span, period in min_periods.items()
        }


@pytest.mark.parametrize("length", [16, 17, 5_000])
def test_detects_repeats_of_any_period(length):
    pattern = "".join(random.Random(length).choices(string.ascii_letters, k=length))
    assert (
        guess_bits(pattern * 4)
        <= guess_bits(pattern) + math.log2(5 * 3 * length) + 1e-9
    )


@pytest.mark.parametrize("length", [65_537, 200_000])
def test_long_values_are_not_truncated(length):
    assert guess_bits("0" * length) == pytest.approx(
        math.log2(5 * 10 * 5 * (length - 1))
    )


def test_nested_repeats_do_not_slow_down_search():
    pattern = "ab" * 20_000 + "a"
    assert guess_bits(pattern * 3) == pytest.approx(
        math.log2(5 * 26**2 * 5 * (len(pattern) - 2) * 5 * 2 * len(pattern))
    )
