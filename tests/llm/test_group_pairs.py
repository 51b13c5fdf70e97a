"""Pairs of groups under a shared shingle, against plain loops over made-up runs of rows."""

from __future__ import annotations

import numpy as np

from tabfeed.llm.jaccard_join import (close_pairs, different_pairs, first_of_each, least_apart, packed, unconnected,
                                      unpacked, wide_bitmap)


def made_up_runs(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Run numbers, and for every row the end of the later rows it may meet."""
    rng = np.random.default_rng(seed)
    run = np.repeat(np.arange(30), rng.integers(1, 12, 30))
    ends = np.searchsorted(run, run, "right")
    return run, np.array([rng.integers(i + 1, end + 1) for i, end in enumerate(ends)])


def test_rows_with_different_labels_meet_once():
    for seed, most in ((1, 5), (2, 17), (3, 10_000)):
        rng = np.random.default_rng(seed)
        run = np.repeat(np.arange(30), rng.integers(1, 12, 30))
        label = np.where(rng.random(len(run)) < 0.6, 7, rng.integers(0, 3, len(run)))
        n = np.concatenate([np.sort(rng.integers(50, 150, c)) for c in np.bincount(run)])
        place = run * 1000
        start, stop = (np.searchsorted(place + n, place - -n * 8 // 10, "left"),
                       np.searchsorted(place + n, place + n * 10 // 8, "right"))
        found = [tuple(sorted(pair)) for i, j in different_pairs(run, label, start, stop, most)
                 for pair in zip(i.tolist(), j.tolist())]
        assert sorted(found) == [(i, j) for i in range(len(n)) for j in range(i + 1, len(n))
                                 if run[i] == run[j] and label[i] != label[j] and n[i] * 10 >= n[j] * 8]
    none = np.zeros(0, np.int64)
    assert not list(different_pairs(none, none, none, none))


def test_each_row_follows_the_first_it_fits():
    for seed in range(5):
        run, stop = made_up_runs(seed)
        found = {pair for i, j in first_of_each(run, stop, lambda i, j: (i * j + i) % 3 != 1)
                 for pair in zip(i.tolist(), j.tolist())}
        taken, expected = set(), set()
        for i in range(len(run)):
            if i not in taken:
                own = [j for j in range(i + 1, stop[i]) if j not in taken and (i * j + i) % 3 != 1]
                taken.update(own)
                expected.update((i, j) for j in own)
        assert found == expected


def test_sets_travel_in_fewer_bytes_and_keep_what_they_share():
    rng = np.random.default_rng(4)
    x, other = (np.unique(rng.integers(0, (1 << 64) - 1, 1500, np.uint64)) for _ in range(2))
    y = np.unique(np.concatenate([x[:1000], other[:400], np.array([0, (1 << 64) - 1], np.uint64)]))
    moved = [packed(s) for s in (x, y)]
    assert all(len(m) == 6 * len(s) for m, s in zip(moved, (x, y)))
    a, b = map(unpacked, moved)
    assert (a == x >> np.uint64(16)).all() and (b == y >> np.uint64(16)).all()
    assert len(np.intersect1d(a, b)) == 1000
    assert len(unpacked(packed(x[:0]))) == 0


def test_wide_bitmaps_never_claim_more_differences_than_there_are():
    rng = np.random.default_rng(5)
    for n, more in ((0, 3), (40, 0), (500, 30), (1020, 9), (5000, 900)):
        x = np.unique(rng.integers(0, (1 << 64) - 1, n, np.uint64))
        y = np.unique(np.concatenate([x[n // 20:], rng.integers(0, (1 << 64) - 1, more, np.uint64)]))
        apart = len(np.setxor1d(x, y))
        for a, b in ((x, y), (y, x)):
            assert apart // 2 <= least_apart(wide_bitmap(a), wide_bitmap(b)) <= apart


def test_long_sets_that_met_by_chance_are_not_compared(spark):
    rng = np.random.default_rng(6)
    long = [np.unique(rng.integers(0, (1 << 64) - 1, 5000, np.uint64)) for _ in range(3)]
    # Row 3 nearly equals row 1; id 4 comes twice, once like row 2; ids 5 and 6 have no shingles.
    own = [(1, long[0]), (2, long[1]), (3, long[0][50:]), (4, long[2]), (4, long[1][50:]),
           (5, long[0][:0]), (6, long[0][:0])]
    sets = spark.createDataFrame([(i, len(s), bytearray(wide_bitmap(s))) for i, s in own],
                                 "doc_id long, n long, wide binary")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (2, 4), (3, 4), (5, 6)], "a long, b long")
    assert sorted(map(tuple, close_pairs(pairs, sets, 80).collect())) == [(1, 3), (2, 4), (5, 6)]


def test_pairs_within_a_component_are_left_out(spark):
    found = spark.createDataFrame([(1, 1), (2, 1), (4, 4), (5, 4)], "id long, component long")
    pairs = spark.createDataFrame([(1, 2), (2, 4), (2, 3), (3, 6), (4, 5)], "a long, b long")
    assert sorted(map(tuple, unconnected(pairs, found).collect())) == [(2, 3), (2, 4), (3, 6)]
