"""The parts that run inside one task, against their plain definitions."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from whirlgauge.llm.batches import (
    merge_spans,
    sort_hashes,
    stable_argsort,
    rebatch_by_group,
)
from whirlgauge.llm.chaining import (
    GAP_COST,
    Alignment,
    Match,
    align,
    chain_matches,
    select_minimal_cover,
)
from whirlgauge.llm.crf import LinearChainCRF, fit_crf, compute_marginals
from whirlgauge.llm.feistel import permute
from whirlgauge.llm.string_runs import front_code, merge_runs, compute_lcp_array
from whirlgauge.llm.words import find_words, hash_words, sliding_argmin

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(
    st.lists(
        st.text(alphabet="ab \né\x00", max_size=12)
        | st.text(alphabet="ab", min_size=60, max_size=70)
    )
)
def test_words_have_equal_hashes_exactly_if_they_are_equal(texts):
    found = find_words(pa.array(["skipped", *texts], pa.string())[1:])
    plain = [word for text in texts for word in text.encode().split()]
    assert np.diff(found.bounds).tolist() == [
        len(text.encode().split()) for text in texts
    ]
    hashes = hash_words(found).tolist()
    assert len(set(zip(plain, hashes))) == len(set(plain)) == len(set(hashes))


@no_deadline
@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 13))
def test_each_window_chooses_its_first_least_hash(values, width):
    expected = [
        min(range(at, at + width), key=values.__getitem__)
        for at in range(len(values) - width + 1)
    ]
    assert sliding_argmin(np.array(values, np.uint64) << 40, width).tolist() == expected


@no_deadline
@given(st.lists(st.integers(0, 6), min_size=1).map(sorted), st.integers(1, 5))
def test_groups_are_never_split_between_batches(keys, size):
    batches = pa.table({"key": keys}).to_batches(size)
    groups = [
        batch["key"][start:stop].to_pylist()
        for batch, bounds in rebatch_by_group(batches, ["key"])
        for start, stop in zip(bounds, bounds[1:])
    ]
    assert groups == [list(group) for _, group in itertools.groupby(keys)]


@no_deadline
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 6)), min_size=1
    )
)
def test_merged_spans_cover_the_same_places_and_do_not_touch(spans):
    keys, starts, sizes = np.array(spans).T
    merged = list(zip(*merge_spans(keys, starts, starts + sizes)))
    covered = {
        (key, at) for key, start, size in spans for at in range(start, start + size)
    }
    assert [
        (key, at) for key, start, end in merged for at in range(start, end)
    ] == sorted(covered)
    assert not any((key, end) in covered for key, _, end in merged)


@no_deadline
@given(
    st.lists(
        st.lists(
            st.lists(st.sampled_from([b"a", b"b", b"\x00", b"a" * 17]), max_size=5).map(
                b"".join
            )
        )
    )
)
def test_the_loser_tree_merges_in_order_and_knows_the_common_prefixes(lists):
    merged = list(merge_runs([front_code(sorted(strings)) for strings in lists]))
    ordered = sorted(itertools.chain(*lists))
    assert [string for _, _, string in merged] == ordered
    assert [known for _, known, _ in merged] == compute_lcp_array(ordered)
    assert [
        [string for run, _, string in merged if run == n] for n in range(len(lists))
    ] == list(map(sorted, lists))


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_the_permutation_is_one(size):
    slots = permute(np.arange(size), size, "key")
    assert sorted(slots) == list(range(size))
    assert permute(np.arange(size)[::-3], size, "key").tolist() == slots[::-3].tolist()


def test_the_permutation_mixes_and_depends_on_its_key():
    one, other = (permute(np.arange(5000), 5000, key) for key in ("a", "b"))
    assert (
        max(
            abs(np.corrcoef(one, against)[0, 1])
            for against in (other, np.arange(5000), np.roll(one, 1))
        )
        < 0.05
    )
    with pytest.raises(ValueError):
        permute(np.array([5]), 5, "a")


def chain_score(chain) -> float:
    gaps = sum(b.x - a.x + b.y - a.y - 2 * a.length for a, b in zip(chain, chain[1:]))
    return sum(match.length for match in chain) - GAP_COST * gaps


@no_deadline
@given(
    st.sets(
        st.builds(Match, st.integers(0, 60), st.integers(0, 60), st.integers(1, 9)),
        min_size=1,
        max_size=7,
    )
)
def test_the_first_chain_is_the_best_of_all_collinear_subsets(matches):
    def collinear(chain) -> bool:
        return all(
            a.x + a.length <= b.x and a.y + a.length <= b.y
            for a, b in zip(chain, chain[1:])
        )

    matches = sorted(matches)
    found = list(chain_matches(matches, overlap=0, max_gap=1000))
    subsets = (
        subset for n in range(1, 8) for subset in itertools.combinations(matches, n)
    )
    assert chain_score(found[0]) == pytest.approx(
        max(map(chain_score, filter(collinear, subsets)))
    )
    assert all(map(collinear, found)) and sorted(itertools.chain(*found)) == matches


def test_alignment_crosses_edits_and_stops_at_unrelated_words():
    source = np.arange(100)
    target = np.r_[900:905, 10:30, 777, 31:50, 52:70, 778, 779, 70:90, 950:990]
    assert list(align(target, source, [Match(30, 35, 8)], 0.8, 10)) == [
        (5, 85, 10, 90, 5)
    ]


def test_alignments_that_add_no_word_are_left_out():
    sliding = [Alignment(start, start + 50, 0, 50, 0) for start in range(71)]
    assert [
        one.start
        for one in select_minimal_cover([*sliding, Alignment(3, 20, 0, 17, 0)])
    ] == [0, 50, 70]


def test_viterbi_and_marginals_agree_with_enumeration():
    draw = np.random.default_rng(0)
    scores = draw.normal(size=7)
    transitions = draw.normal(size=(2, 2))
    chances, expected = compute_marginals(scores, np.array([0, 1, 7]), transitions)
    paths = np.array(list(itertools.product([0, 1], repeat=6)))
    odds = np.exp(
        paths @ scores[1:] + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )
    assert chances[1:] == pytest.approx(odds @ paths / odds.sum())
    assert expected[0, 1] == pytest.approx(
        odds @ (np.diff(paths) == 1).sum(axis=1) / odds.sum()
    )
    field = LinearChainCRF(
        dict(zip("abcdef", scores[1:].tolist())), transitions.tolist()
    )
    assert field.decode(list("abcdef")) == paths[odds.argmax()].tolist()


def test_the_field_learns_from_neighbours_what_features_do_not_tell():
    examples = [
        ([["on"], ["?"], ["?"]], [1, 1, 1]),
        ([["off"], ["?"], ["?"]], [0, 0, 0]),
    ]
    field = fit_crf(examples, LinearChainCRF({}, [[0, 0], [0, 0]]))
    assert [field.decode(features) for features, _ in examples] == [
        labels for _, labels in examples
    ]


@no_deadline
@given(
    st.lists(st.tuples(*[st.integers(-2, 2) | st.integers(-(2**63), 2**63 - 1)] * 3))
)
def test_sort_order_is_the_stable_order_by_keys_of_any_range(rows):
    keys = np.array(rows, np.int64).reshape(-1, 3).T
    assert stable_argsort(*keys).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


@no_deadline
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1)))
def test_hashes_are_sorted_stably_even_if_only_their_low_bits_differ(hashes):
    order, in_order = sort_hashes(np.array(hashes, np.uint64))
    assert order.tolist() == sorted(range(len(hashes)), key=hashes.__getitem__)
    assert in_order.tolist() == sorted(hashes)
