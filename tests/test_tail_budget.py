"""A byte budget spreads a backlog over several batches and loses nothing across restarts."""

import json

from ebbflow.sources.tail import within_budget


def test_budget_is_shared_and_never_exceeded():
    read, sizes = {"a": 10}, {"a": 10, "b": 5, "c": 1000, "d": 400}
    batches = 0
    while read != sizes:
        ends = within_budget(read, sizes, 100)
        assert 0 < sum(ends[n] - read.get(n, 0) for n in sizes) <= 100
        assert all(read.get(n, 0) <= ends[n] <= sizes[n] for n in sizes)
        read, batches = ends, batches + 1
    assert batches == 15
    assert within_budget(sizes, sizes, 100) == sizes
