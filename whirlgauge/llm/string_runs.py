"""Front coding of sorted byte strings, and k-way merging with a longest common prefix (LCP) aware loser tree.

See Bingmann, Eberle and Sanders, "Engineering parallel string sorting" (2017).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple


class FrontCodedRun(NamedTuple):
    """A sorted run in which string i is the first `shared[i]` bytes of the previous string followed by `tails[i]`."""

    shared: Sequence[int]
    tails: Sequence[bytes]


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, skipping the first `known` bytes, which are assumed to match."""
    end = min(len(one), len(other))
    while known < end and one[known] == other[known]:
        known += 16 if one[known : known + 16] == other[known : known + 16] else 1
    return known if known < end else end


def compute_lcp_array(strings: Sequence[bytes]) -> list[int]:
    """Return the LCP length of each string with its predecessor."""
    return list(map(common_prefix, [b"", *strings], strings))


def front_code(sorted_strings: Sequence[bytes]) -> FrontCodedRun:
    lcps = compute_lcp_array(sorted_strings)
    return FrontCodedRun(
        lcps, [string[lcp:] for string, lcp in zip(sorted_strings, lcps)]
    )


def merge_runs(runs: Sequence[FrontCodedRun]) -> Iterator[tuple[int, int, bytes]]:
    """Merge the runs, yielding (run index, LCP length with the previous string, string) in sorted order.

    Each node stores the loser of its comparison and that loser's LCP with the winner. Along the previous winner's
    path, these LCPs are all relative to the same string, as is the front coding of the next string in its run. The
    longer LCP therefore wins without a byte comparison, and ties are compared only from that offset onwards.
    """
    n_runs = len(runs)
    readers = [zip(*run) for run in runs]
    heads = [next(reader, (0, None))[1] for reader in readers]
    losers = [0] * n_runs
    lcps = [-1] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        pair = sorted(
            winners[2 * node : 2 * node + 2],
            key=lambda run: (heads[run] is None, heads[run]),
        )
        winners[node], losers[node] = pair
        if heads[pair[1]] is not None:
            lcps[node] = common_prefix(heads[pair[0]], heads[pair[1]])

    # An exhausted run has the sentinel LCP -1, so it loses every comparison.
    winner = winners[1] if n_runs else 0
    lcp = 0 if n_runs and heads[winner] is not None else -1
    while lcp >= 0:
        yield winner, lcp, heads[winner]
        lcp, tail = next(readers[winner], (-1, b""))
        heads[winner] = heads[winner][:lcp] + tail
        node = (n_runs + winner) >> 1
        while node:
            if lcps[node] > lcp:
                winner, lcp, losers[node], lcps[node] = (
                    losers[node],
                    lcps[node],
                    winner,
                    lcp,
                )
            elif lcps[node] == lcp >= 0:
                winner_head = heads[winner]
                loser_head = heads[losers[node]]
                lcps[node] = offset = common_prefix(winner_head, loser_head, lcp)
                if loser_head[offset : offset + 1] < winner_head[offset : offset + 1]:
                    winner, losers[node] = losers[node], winner
            node >>= 1
