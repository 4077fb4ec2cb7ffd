"""K-way merge of sorted string runs using a loser tree that tracks longest common prefix (LCP) lengths.

Based on Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017). Each node stores the loser of
its comparison and the loser's LCP with the winner. Along the path of the last emitted string, all LCPs are relative
to that string, so the string with the longer LCP sorts first. Bytes are compared only when the LCPs are equal,
starting after the common prefix.
"""

from __future__ import annotations

from collections.abc import Sequence

_EXHAUSTED = -1


def merge_runs(
    strings: Sequence[bytes], lcps: Sequence[int], bounds: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Return the indices of equal-length `strings` in sorted order, and each string's LCP with its predecessor.

    Consecutive `bounds` delimit the sorted runs. `lcps` holds the LCP lengths within each run, with 0 for the
    run's first string.
    """
    if not strings:
        return [], []
    n_runs, width = len(bounds) - 1, len(strings[0])
    cursors, ends = list(bounds[:-1]), bounds[1:]
    run_ids = [run for run in range(n_runs) for _ in range(cursors[run], ends[run])]
    # Initialize the tree with sentinels that win every comparison. Inserting the runs evicts them through the root.
    losers = [None] * n_runs
    loser_lcps = [width + 1] * n_runs
    pending_runs = list(range(n_runs))
    order = []
    merged_lcps = []
    while True:
        run = pending_runs.pop() if pending_runs else run_ids[order[-1]]
        winner = cursors[run]
        lcp = lcps[winner] if winner < ends[run] else _EXHAUSTED
        cursors[run] += 1
        node = run + n_runs
        while node := node >> 1:
            stored_lcp = loser_lcps[node]
            if stored_lcp > lcp:
                loser_lcps[node], lcp = lcp, stored_lcp
                losers[node], winner = winner, losers[node]
            elif stored_lcp == lcp and _EXHAUSTED < lcp < width:
                current = strings[winner]
                stored = strings[losers[node]]
                mismatch = lcp
                if current[lcp] == stored[lcp]:
                    diff_bits = int.from_bytes(current[lcp:], "big") ^ int.from_bytes(
                        stored[lcp:], "big"
                    )
                    loser_lcps[node] = mismatch = (
                        width - (diff_bits.bit_length() + 7) // 8
                    )
                if mismatch < width and stored[mismatch] < current[mismatch]:
                    losers[node], winner = winner, losers[node]
        if lcp == _EXHAUSTED:
            return order, merged_lcps
        if winner is not None:
            order.append(winner)
            merged_lcps.append(lcp)
