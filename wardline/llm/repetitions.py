"""Find all maximal repetitions of any period in a text (Bannai et al., "The 'Runs' Theorem", 2017).

Under one of two opposite lexicographic orders, every repetition has a suffix whose next smaller suffix begins
exactly one period later, so it is enough to check one candidate period per position and order.
"""

from __future__ import annotations

import operator
from array import array
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Repetition(NamedTuple):
    """A span from `start` to `end` (exclusive) that contains at least two copies of a unit of `period` characters."""

    start: int
    end: int
    period: int


def _next_smaller_suffixes(
    text: str, precedes: Callable[[str, str], bool]
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, next smaller suffix start, common prefix length) for each suffix with a smaller one after it."""
    size, last_mismatches = len(text), {}

    def compute_lcp(left: int, right: int, known_length: int) -> int:
        """Return the length of the longest common prefix (LCP) of two suffixes.

        Comparisons at a given distance only move right, so each resumes at the last mismatch.
        """
        distance = right - left
        pos = max(left + known_length, last_mismatches.get(distance, 0))
        while pos + distance < size and text[pos] == text[pos + distance]:
            pos += 1
        last_mismatches[distance] = pos
        return pos - left

    # Ascending monotonic stack of suffixes with no next smaller suffix yet, and each entry's LCP with the previous one.
    stack = array("q", [0])
    lcp_stack = array("q", [0])
    for right in range(1, size):
        lcp = compute_lcp(right - 1, right, 0)
        while stack and (
            right + lcp == size or precedes(text[right + lcp], text[stack[-1] + lcp])
        ):
            yield stack.pop(), right, lcp
            prev_lcp = lcp_stack.pop()
            lcp = (
                compute_lcp(stack[-1], right, lcp)
                if stack and lcp == prev_lcp
                else min(lcp, prev_lcp)
            )
        stack.append(right)
        lcp_stack.append(lcp)


def find_maximal_repetitions(text: str) -> set[Repetition]:
    """Return the repetitions that cannot be extended in either direction, each with its smallest period."""
    repetitions = set()
    for precedes in (operator.lt, operator.gt):
        last_end_by_period = {}
        for start, right, lcp in _next_smaller_suffixes(text, precedes):
            period, end = right - start, right + lcp
            if last_end_by_period.get(period) != end:
                last_end_by_period[period] = end
                while start and text[start - 1] == text[start - 1 + period]:
                    start -= 1
                if end - start >= 2 * period:
                    repetitions.add(Repetition(start, end, period))
    return repetitions
