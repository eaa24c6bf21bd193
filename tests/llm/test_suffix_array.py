import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sentrylake.llm.suffix_array import suffix_arrays


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(st.integers(1, 3), max_size=40), max_size=6))
def test_order_matches_sorted_suffixes(strings):
    strings = [s + [0] for s in strings]
    starts = np.cumsum([0] + [len(s) for s in strings])[:-1]
    got = suffix_arrays(np.array(sum(strings, []), np.int64), starts)
    want = [start + i for start, s in zip(starts, strings) for i in sorted(range(len(s)), key=lambda i: s[i:])]
    assert got.tolist() == want


def test_periodic_and_long_strings():
    for s in ([1] * 500, [1, 2] * 300, [2, 1, 2] * 200 + [1], list(np.random.default_rng(3).integers(1, 250, 3000))):
        s = [int(x) for x in s] + [0]
        got = suffix_arrays(np.array(s), np.array([0]))
        assert got.tolist() == sorted(range(len(s)), key=lambda i: s[i:])
