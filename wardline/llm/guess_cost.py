"""Estimate how many guesses an attacker who knows common patterns needs for a password (based on Wheeler, 2016).

A value is segmented into words, dates, repeats, keyboard walks and brute-force spans. Costs are in bits (log2 of
the number of guesses), so they are additive and the minimum-cost segmentation is a shortest path through all
candidate segments. Each segment costs `SEGMENT_BITS` plus an amount based on:

- word: its dictionary rank, plus one bit per uppercase letter or leet substitution;
- date: the number of possible dates in its format;
- repeat (one or more full periods copied from the preceding characters): its length, which is the period times
  the number of copies;
- keyboard walk (three or more adjacent keys): its first key, its length, and each change of direction or shift state;
- brute-force span: the character class of each character.
"""

from __future__ import annotations

import heapq
import math
import re
import string
from array import array
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

from wardline.llm.repetitions import find_maximal_repetitions

# Common passwords, placeholders and words that follow "password:" in prose, most likely first.
COMMON_WORDS = """
password secret token key api_key your_ _here my_
admin test example changeme your my the api pass passwd root user default none null
true false required optional empty hidden redacted placeholder here value string sample dummy fake demo guest
login letmein welcome master hello love iloveyou dragon monkey football baseball sunshine princess shadow
superman trustno summer winter spring autumn access private public new old change me insert enter replace todo
unknown undefined invalid incorrect wrong correct expired reset forgot missing protected encrypted changed
stored needed valid strong weak secure not set same short long env config server database local temp foo bar
""".split()
# The rows of a US keyboard, unshifted and shifted. Each row is offset half a key to the right of the one above.
KEYBOARD_ROWS = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
# Digits and symbols commonly substituted for letters.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

SEGMENT_KINDS = ("word", "date", "repeat", "walk", "brute")
# Per-segment penalty, because the attacker also has to guess each segment's kind.
SEGMENT_BITS = math.log2(len(SEGMENT_KINDS))
NUM_YEARS = 140

# Map the dotted capital I explicitly: it is the only letter that lowercases to two characters.
_LEET_TRANSLATION = str.maketrans(LEET_SUBSTITUTIONS | {"İ": "i"})
_KEY_POSITIONS = {
    key: (row, column, shifted)
    for row, layers in enumerate(KEYBOARD_ROWS)
    for shifted, keys in enumerate(layers)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.punctuation + " ",
)
_CHARACTER_BITS = {
    character: math.log2(len(alphabet))
    for alphabet in _ALPHABETS
    for character in alphabet
}
_OTHER_CHARACTER_BITS = 7.0

_YEAR = r"(?:19[0-9]{2}|20[0-3][0-9])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12][0-9]|3[01])"
# Match a standalone year, or a date in one of three field orders with one of five separators.
_DATE_PATTERNS = [(re.compile(_YEAR), math.log2(NUM_YEARS))] + [
    (
        re.compile(rf"{first}([-/._]?){second}\1{third}"),
        math.log2(366 * NUM_YEARS * 3 * 5 if year == _YEAR else 366 * 100),
    )
    for year in (_YEAR, "[0-9]{2}")
    for first, second, third in (
        (year, _MONTH, _DAY),
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
    )
]


class Segment(NamedTuple):
    """A pattern match over the character range [`start`, `end`), with its cost in `bits`."""

    kind: str
    start: int
    end: int
    bits: float


class RankedDictionary:
    """Lowercase words merged from lists ordered most likely first. Each word keeps its best rank across the lists."""

    def __init__(self, *word_lists: Sequence[str]):
        ranks = {}
        for words in word_lists:
            for rank, word in enumerate(words, 1):
                ranks[word] = min(rank, ranks.get(word, rank))
        self._words = sorted(ranks)
        self._ranks = array("i", map(ranks.get, self._words))

    def segments(self, value: str) -> Iterator[Segment]:
        """Yield every dictionary match in `value`, ordered by start offset."""
        words = self._words
        normalized = value.translate(_LEET_TRANSLATION).lower()
        for start in range(len(value)):
            for end in range(start + 1, len(value) + 1):
                index = bisect_left(words, substring := normalized[start:end])
                if index == len(words) or not words[index].startswith(substring):
                    break
                if words[index] == substring:
                    n_substitutions = sum(map(str.__ne__, value[start:end], substring))
                    yield Segment(
                        "word",
                        start,
                        end,
                        math.log2(self._ranks[index]) + n_substitutions,
                    )


COMMON_DICTIONARY = RankedDictionary(COMMON_WORDS)


def _find_dates(value: str, pattern: re.Pattern, bits: float) -> Iterator[Segment]:
    start = 0
    while match := pattern.search(value, start):
        yield Segment("date", *match.span(), bits)
        start = match.start() + 1


class _PatternSpan:
    """A span that implicitly represents each of its substrings of at least `min_length` characters as a segment.

    A segment costs log2 of its length, plus the optional `start_costs` and `end_costs` entries for its endpoints.
    """

    def __init__(
        self,
        kind: str,
        start: int,
        end: int,
        min_length: int,
        start_costs: Sequence = (),
        end_costs: Sequence = (),
    ):
        self.kind = kind
        self.first_end = start + min_length
        self.end = end
        self._start = start
        self._opening = start_costs
        self._closing = end_costs
        self._contenders: list[tuple[int, float, float]] = []

    def cheapest_way(self, end: int, costs: Sequence[float]) -> tuple[int, float]:
        """Return the start and total path cost of the best segment ending at `end`. Call for each end in order.

        The log-length cost is concave, so a later start with a higher prefix cost is optimal only until an earlier
        one becomes cheaper. The candidate starts can therefore be kept on a stack (Galil and Giancarlo, 1989).
        """
        offset = end - self.first_end
        candidates = self._contenders
        start = self._start + offset
        base_cost = costs[start] + (self._opening[offset] if self._opening else 0)

        def find_crossover() -> float:
            prev_start, bits, _ = candidates[-1] if candidates else (0, math.inf, 0)
            ratio = 2 ** min(bits - base_cost, 0)
            return (
                start + (start - prev_start) * ratio / (1 - ratio)
                if ratio < 1
                else math.inf
            )

        while candidates and candidates[-1][2] <= max(end, find_crossover()):
            candidates.pop()
        if (crossover := find_crossover()) > end:
            candidates.append((start, base_cost, crossover))
        best_start, bits, _ = candidates[-1]
        return best_start, bits + math.log2(end - best_start) + (
            self._closing[offset] if self._closing else 0
        )


def _find_repeats(value: str) -> Iterator[_PatternSpan]:
    for start, end, period in sorted(
        find_maximal_repetitions(value),
        key=lambda run: (run.start + 2 * run.period, run.period),
    ):
        yield _PatternSpan("repeat", start + period, end, period)


def _key_step(pair: tuple[str, str]) -> tuple[tuple[int, int], bool] | None:
    """Return the direction between two keys and whether the shift state changes, or None if they are not adjacent."""
    source, target = map(_KEY_POSITIONS.get, pair)
    offset = source and target and (target[0] - source[0], target[1] - source[1])
    return (offset, source[2] != target[2]) if offset in _ADJACENT_KEY_OFFSETS else None


def _find_keyboard_walks(value: str) -> Iterator[_PatternSpan]:
    turn_bits = math.log2(len(_ADJACENT_KEY_OFFSETS))
    for is_walk, steps in groupby(
        enumerate(map(_key_step, pairwise(value))), key=lambda step: bool(step[1])
    ):
        start_costs = array("d")
        end_costs = array("d")
        prev_direction = None
        cost = 0.0
        for index, (direction, shift_changed) in steps if is_walk else ():
            cost = cost + (direction != prev_direction) * turn_bits + shift_changed
            prev_direction = direction
            start_costs.append(
                math.log2(len(_KEY_POSITIONS)) + turn_bits + shift_changed - cost
            )
            end_costs.append(cost)
        if len(start_costs) > 1:
            yield _PatternSpan(
                "walk",
                index + 1 - len(start_costs),
                index + 2,
                3,
                start_costs,
                end_costs[1:],
            )


def _compute_prefix_costs(
    value: str, dictionary: RankedDictionary
) -> tuple[array, array, list[str]]:
    """Return the minimum cost of each prefix of `value`, with the start and kind of its last segment."""
    costs, starts, kinds = array("d", [math.inf]), array("q", [0]), [""]
    costs, starts, kinds = (
        column * (len(value) + 1) for column in (costs, starts, kinds)
    )
    costs[0] = 0

    def relax_edge(kind: str, end: int, start: int, path_cost: float) -> None:
        if path_cost + SEGMENT_BITS < costs[end]:
            costs[end], starts[end], kinds[end] = path_cost + SEGMENT_BITS, start, kind

    dates = (_find_dates(value, *date_pattern) for date_pattern in _DATE_PATTERNS)
    matches = heapq.merge(dictionary.segments(value), *dates, key=attrgetter("start"))
    spans = heapq.merge(
        _find_repeats(value), _find_keyboard_walks(value), key=attrgetter("first_end")
    )
    next_match, next_span, active_spans = next(matches, None), next(spans, None), []
    brute_start, brute_cost = 0, 0.0
    for end, character in enumerate(value, 1):
        while next_match and next_match.start < end:
            relax_edge(
                next_match.kind,
                next_match.end,
                next_match.start,
                costs[next_match.start] + next_match.bits,
            )
            next_match = next(matches, None)
        while next_span and next_span.first_end == end:
            active_spans.append(next_span)
            next_span = next(spans, None)
        for span in active_spans:
            relax_edge(span.kind, end, *span.cheapest_way(end, costs))
        active_spans = [span for span in active_spans if span.end > end]
        if costs[end - 1] < brute_cost:
            brute_start, brute_cost = end - 1, costs[end - 1]
        brute_cost += _CHARACTER_BITS.get(character, _OTHER_CHARACTER_BITS)
        relax_edge("brute", end, brute_start, brute_cost)
    return costs, starts, kinds


def min_cost_segmentation(
    value: str, dictionary: RankedDictionary = COMMON_DICTIONARY
) -> list[Segment]:
    """Return the minimum-cost segmentation of `value`, in time roughly linear in its length."""
    (costs, starts, kinds), segments, end = (
        _compute_prefix_costs(value, dictionary),
        [],
        len(value),
    )
    while end:
        segments.append(
            Segment(
                kinds[end],
                starts[end],
                end,
                costs[end] - costs[starts[end]] - SEGMENT_BITS,
            )
        )
        end = starts[end]
    return segments[::-1]


def guess_bits(value: str, dictionary: RankedDictionary = COMMON_DICTIONARY) -> float:
    """Return log2 of the estimated number of guesses for a value of any length, or 0 if it is empty."""
    costs, _, _ = _compute_prefix_costs(value, dictionary)
    return costs[-1]
