import pandas as pd

from edgestream.streaming import flush
from edgestream.streaming.flush import flush_groups, reduce_rows


class FakeState:
    """Stand-in for Spark's GroupState holding a tuple between calls."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, v):
        self.value = v


def brute_force(arrivals, slide):
    flushes, last, buffered = [], None, 0
    for t in arrivals:
        last = t if last is None else last
        buffered += 1
        if t - last >= slide:
            flushes.append((buffered, t))
            buffered, last = 0, t
    return flushes


def arriving(arrivals, slide, tick=1):
    rows = pd.DataFrame({"version": "v", "slide_us": slide, "n_edges": 1, "first_us": arrivals, "last_us": arrivals})
    return rows.assign(tick=rows["first_us"] // tick)


def flushed(chunks, slide, tick=1):
    """Edges and time of each flush; every chunk is a micro-batch that two tasks reduce."""
    state, got = FakeState(), []
    for chunk in chunks:
        parts = [p for i in range(2) for p in reduce_rows(iter([arriving(chunk[i::2], slide, tick)]))]
        for out in flush_groups(("v",), iter(parts), state):
            got += [(int(n), int(t.value // 1000)) for n, t in zip(out["n_edges"], out["flushed_at"])]
    return got, state


def test_flush_state_carries_across_micro_batches():
    chunks = [0, 3, 9], [10, 11, 25], [26, 40], [41, 42, 60]
    assert flushed(chunks, 10)[0] == brute_force([t for c in chunks for t in c], 10)


def test_coarse_ticks_keep_all_rows_and_flush_within_a_tick(monkeypatch):
    monkeypatch.setattr(flush, "MERGE_ROWS", 50)
    arrivals = [t for t in range(0, 3000, 3) for _ in range(4)]
    got, state = flushed([arrivals[i:i + 900] for i in range(0, len(arrivals), 900)], 200, tick=20)
    assert sum(n for n, _ in got) + state.get[1] == len(arrivals)
    times = [0, *[t for _, t in got]]
    assert len(got) > 10 and all(200 <= b - a < 220 for a, b in zip(times, times[1:]))


def test_group_gets_one_row_per_tick():
    frames = iter([arriving([5, 1, 9, 12], 10, tick=10), arriving([3, 19], 10, tick=10)])
    (ticks,) = reduce_rows(frames)
    assert ticks[["tick", "n_edges", "first_us", "last_us"]].values.tolist() == [[0, 4, 1, 9], [1, 2, 12, 19]]
    assert list(reduce_rows(iter([]))) == []
