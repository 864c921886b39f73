"""Collinear chaining of matches between two word sequences, and alignment of the chains."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Penalty per word between two chained matches, in either text. A matched word scores 1.
GAP_COST = 0.1

# After a mismatch, an alignment resyncs using the fewest edits that reach this many consecutive matching words.
RESUME_WORDS = 4

# Prevents rounding errors from rejecting a segment at exactly the minimum identity.
ROUNDING_TOLERANCE = 1e-7

_AHEAD, _BACK = 1, -1


class Match(NamedTuple):
    """A match of `length` words, starting at `x` in the target and `y` in the source."""

    x: int
    y: int
    length: int


class Alignment(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    n_edits: int


class PrefixMaxTree:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int, lowest):
        self.lowest = lowest
        self.nodes = [lowest] * (size + 1)

    def put(self, index: int, value) -> None:
        nodes, index = self.nodes, index + 1
        # Stopping early is safe: each node on the update path covers the previous one, so its value is no smaller.
        while index < len(nodes) and value > nodes[index]:
            nodes[index] = value
            index += index & -index

    def among_first(self, count: int):
        nodes, best = self.nodes, self.lowest
        while count:
            if nodes[count] > best:
                best = nodes[count]
            count -= count & -count
        return best


def chain_matches(
    matches: Sequence[Match], overlap: int, max_gap: int
) -> Iterator[list[Match]]:
    """Partition the matches into collinear chains in O(n log n), yielding the highest-scoring chain first.

    Consecutive matches may overlap by `overlap` words. The gap cost is linear, so the score of a link separates into a
    predecessor term and a successor term. A sweep along the target stores the former in a Fenwick tree indexed by
    source position (Abouelhoda and Ohlebusch, 2005). Chains are split at gaps of more than `max_gap` words.
    """
    if len(matches) == 1:
        yield list(matches)
        return
    source_ends = sorted(y + length - overlap for _, y, length in matches)
    tree = PrefixMaxTree(len(matches), (-np.inf, -1))
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)
    end_events = [
        (match.x + match.length - overlap, False, idx)
        for idx, match in enumerate(matches)
    ]
    for _, is_start, idx in sorted(
        end_events + [(match.x, True, idx) for idx, match in enumerate(matches)]
    ):
        x, y, length = matches[idx]
        if is_start:
            priority, best_idx = tree.among_first(bisect_left(source_ends, y + 1))
            gain = priority - GAP_COST * (x + y)
            scores[idx], predecessors[idx] = length + max(gain, 0), (
                best_idx if gain > 0 else -1
            )
        else:
            priority = scores[idx] + GAP_COST * (x + y + 2 * length)
            tree.put(bisect_left(source_ends, y + length - overlap), (priority, idx))

    visited = {-1}
    for idx in sorted(range(len(matches)), key=lambda idx: -scores[idx]):
        chain = []
        while idx not in visited and not (
            chain and _gap_edits(matches[idx], chain[-1]) > max_gap
        ):
            visited.add(idx)
            chain.append(matches[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def align(
    target: list[int] | np.ndarray,
    source: list[int] | np.ndarray,
    chain: Sequence[Match],
    min_identity: float,
    max_edit_run: int,
    min_words: int = RESUME_WORDS,
) -> Iterator[Alignment]:
    """Align two word sequences by extending a chain of seed matches, and yield the sufficiently similar segments.

    Each segment spans at least `min_words` target words and starts and ends with matching words. It has an identity of
    at least `min_identity` and at most `max_edit_run` consecutive edits. Segments may overlap.
    """
    target, source = (
        words if isinstance(words, list) else words.tolist()
        for words in (target, source)
    )
    by_diagonal, covered = {}, bytearray(len(target))
    for x, y, length in (
        run for match in chain for run in _split_into_exact_runs(target, source, match)
    ):
        if y - x in by_diagonal and any(
            run.x <= x < run.x + run.length for run in reversed(by_diagonal[y - x])
        ):
            continue
        n_left = _count_matching_words(target, source, x, y, _BACK)
        x, y, length = (
            x - n_left,
            y - n_left,
            n_left
            + length
            + _count_matching_words(target, source, x + length, y + length),
        )
        if covered.find(0, x, x + length) < 0:
            continue
        left_runs = _extend_alignment(
            target, source, x, y, _BACK, min_identity, max_edit_run
        )
        right_runs = _extend_alignment(
            target, source, x + length, y + length, _AHEAD, min_identity, max_edit_run
        )
        runs = [*reversed(left_runs), Match(x, y, length), *right_runs]
        for run in runs:
            by_diagonal.setdefault(run.y - run.x, []).append(run)
        for segment in _find_best_segments(runs, min_identity, min_words):
            covered[segment.start : segment.end] = b"\1" * (segment.end - segment.start)
            yield segment


def select_minimal_cover(alignments: Iterable[Alignment]) -> list[Alignment]:
    """Return a smallest subset of the alignments that covers the same target words, sorted by start."""
    cover = []
    for alignment in sorted(alignments, key=lambda a: (a.start, -a.end, a.n_edits)):
        if not cover or alignment.end > cover[-1].end:
            if len(cover) > 1 and alignment.start <= cover[-2].end:
                cover.pop()
            cover.append(alignment)
    return cover


def _find_best_segments(
    runs: list[Match], min_identity: float, min_words: int
) -> Iterator[Alignment]:
    """Yield the best-scoring segment of at least `min_words` words around each run too long to be a chance match.

    Matches and edits are weighted so that the score is 0 at `min_identity`. Segments with negative scores are dropped.
    """
    if runs[-1].x + runs[-1].length - runs[0].x < min_words:
        return
    if (
        sum(run.length for run in runs) * (1 + 2 * ROUNDING_TOLERANCE)
        < min_identity * min_words
    ):
        return
    if len(runs) == 1:
        x, y, length = runs[0]
        yield Alignment(x, x + length, y, y + length, 0)
        return
    x, y, length = np.array(runs).T
    edits = np.cumsum([0, *map(_gap_edits, runs, runs[1:])])
    end_scores = (
        np.cumsum(length) * (1 - min_identity + ROUNDING_TOLERANCE)
        - edits * min_identity
    )
    start_scores = end_scores - length * (1 - min_identity + ROUNDING_TOLERANCE)
    prefix_min = np.minimum.accumulate(start_scores)
    max_starts = np.searchsorted(x, x + length - min_words, "right") - 1
    last = -1
    for anchor in np.flatnonzero(length >= min(RESUME_WORDS, length.max())).tolist():
        if anchor > last:
            start_limits = max_starts[anchor:].clip(max=anchor)
            scores = np.where(
                start_limits >= 0, end_scores[anchor:] - prefix_min[start_limits], -1
            )
            if scores[best := int(scores.argmax())] >= 0:
                first = start_scores[: start_limits[best] + 1].argmin()
                last = anchor + best
                bounds = (
                    x[first],
                    x[last] + length[last],
                    y[first],
                    y[last] + length[last],
                )
                yield Alignment(*map(int, bounds), int(edits[last] - edits[first]))


def _gap_edits(earlier: Match, later: Match) -> int:
    """Return the number of edits needed to bridge the gap between two matches."""
    return max(
        abs(later.x - earlier.x - earlier.length),
        abs(later.y - earlier.y - earlier.length),
    )


def _extend_alignment(
    target: list[int],
    source: list[int],
    x: int,
    y: int,
    direction: int,
    min_identity: float,
    max_edit_run: int,
) -> list[Match]:
    """Return the matching runs past a mismatch at `x` and `y`, extending until `_find_resync_path` cannot resync."""
    runs = []
    lookahead = 2 * RESUME_WORDS * (max_edit_run + 1)
    while True:
        if direction == _AHEAD:
            target_window = target[x : x + lookahead]
            source_window = source[y : y + lookahead]
        else:
            target_window = target[max(x - lookahead, 0) : x][::-1]
            source_window = source[max(y - lookahead, 0) : y][::-1]
        length = 0
        for i, j, length in _find_resync_path(
            target_window, source_window, min_identity, max_edit_run
        ):
            if length == RESUME_WORDS:
                length = _count_matching_words(
                    target, source, x + direction * i, y + direction * j, direction
                )
            offset = 0 if direction == _AHEAD else length
            runs.append(
                Match(x + direction * i - offset, y + direction * j - offset, length)
            )
        if length < RESUME_WORDS:
            return runs
        x = x + direction * (i + length)
        y = y + direction * (j + length)


def _find_resync_path(
    target: list[int], source: list[int], min_identity: float, max_edit_run: int
) -> tuple[tuple, ...]:
    """Return the runs on the minimum-edit path to `RESUME_WORDS` matching words, or else on the best path explored.

    Paths go from run to run and are explored in order of edit count. A path is pruned when it has more than
    `max_edit_run` consecutive edits, or exceeds the edit budget earned by its matching words by more than that.
    """
    edits_per_match = (1 - min_identity + ROUNDING_TOLERANCE) / min_identity
    heap = [(0, 0, 0, 0, 0, ())]
    visited = set()
    best_path = ()
    best_score = -np.inf
    while heap:
        n_edits, neg_matches, _, x, y, runs = heappop(heap)
        if runs and runs[-1][2] == RESUME_WORDS:
            return runs
        if (x, y) in visited:
            continue
        visited.add((x, y))
        if runs and (score := -neg_matches - n_edits / 2) > best_score:
            best_path, best_score = runs, score
        window_size = (
            min(
                max_edit_run,
                int(max_edit_run - n_edits - edits_per_match * neg_matches),
            )
            + 1
        )
        target_window = target[x : x + window_size]
        source_window = source[y : y + window_size]
        common_words = set(target_window).intersection(source_window)
        for i, target_word in enumerate(target_window if common_words else (), x):
            if target_word not in common_words:
                continue
            for j, source_word in enumerate(source_window, y):
                if target_word == source_word and (
                    i == x or j == y or target[i - 1] != source[j - 1]
                ):
                    length = 1
                    max_length = min(RESUME_WORDS, len(target) - i, len(source) - j)
                    while (
                        length < max_length and target[i + length] == source[j + length]
                    ):
                        length += 1
                    cost = n_edits + max(i - x, j - y), neg_matches - length, abs(i - j)
                    heappush(
                        heap, (*cost, i + length, j + length, (*runs, (i, j, length)))
                    )
    return best_path


def _split_into_exact_runs(
    target: list[int], source: list[int], match: Match
) -> list[Match]:
    """Return the match itself if it is exact, otherwise its exact runs of at least `RESUME_WORDS` words."""
    x, y, length = match
    low = max(0, -y)
    high = min(length, len(source) - y)
    if low >= high:
        return []
    tgt = target[x + low : x + high]
    src = source[y + low : y + high]
    mismatches = (
        []
        if tgt == src
        else [
            i
            for i, (tgt_word, src_word) in enumerate(zip(tgt, src), low)
            if tgt_word != src_word
        ]
    )
    splits = [low - 1, *mismatches, high]
    return [
        Match(x + a + 1, y + a + 1, b - a - 1)
        for a, b in pairwise(splits)
        if b - a > min(RESUME_WORDS, length)
    ]


def _count_matching_words(
    target: list[int], source: list[int], x: int, y: int, direction: int = _AHEAD
) -> int:
    """Count the consecutive matching words starting at `x` and `y`, or ending just before them if going backward."""
    if direction == _AHEAD:
        max_count = min(len(target) - x, len(source) - y)
    else:
        max_count, x, y = min(x, y), x - 1, y - 1
    count = 0
    while count < max_count and target[x] == source[y]:
        count = count + 1
        x = x + direction
        y = y + direction
    return count
