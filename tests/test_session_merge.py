"""Incremental session merging equals sessionizing all views at once."""

from __future__ import annotations

import random

import pandas as pd

from tidewater.streaming.jobs import _session_updater, merge_sessions

GAP = 1800
SECOND = 1_000_000


def _brute(times):
    sessions = []
    for t in sorted(times):
        if sessions and t // SECOND - sessions[-1][1] // SECOND <= GAP:
            sessions[-1][1] = t
            sessions[-1][2] += 1
        else:
            sessions.append([t, t, 1])
    return [tuple(s) for s in sessions]


def test_any_arrival_order_gives_the_same_sessions():
    rng = random.Random(3)
    for _ in range(200):
        base = rng.randint(0, 10**6) * SECOND
        times = [base + rng.randint(0, 4 * 3600) * SECOND + rng.randint(0, SECOND - 1) for _ in range(rng.randint(1, 30))]
        # Exactly-30:00 and 30:01 gaps, in whole seconds.
        times += [base, base + GAP * SECOND + 999_999, base + (2 * GAP + 1) * SECOND + 5]
        want = _brute(times)
        order = times[:]
        rng.shuffle(order)
        state = []
        while order:
            cut = rng.randint(1, len(order))
            chunk, order = order[:cut], order[cut:]
            state = merge_sessions(state + [(t, t, 1) for t in chunk], GAP)
        assert state == want


def test_gap_boundary():
    t0 = 1_700_000_000 * SECOND
    assert len(merge_sessions([(t0, t0, 1), (t0 + GAP * SECOND, t0 + GAP * SECOND, 1)], GAP)) == 1
    assert len(merge_sessions([(t0, t0, 1), (t0 + (GAP + 1) * SECOND, t0 + (GAP + 1) * SECOND, 1)], GAP)) == 2


class _State:
    """Stands for the state that Spark hands to the function."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value

    def remove(self):
        self.exists, self.get = False, None

    def getCurrentWatermarkMs(self):
        return self.watermark

    def setTimeoutTimestamp(self, at):
        self.timeout = at


def test_one_call_keeps_the_users_of_a_group_apart():
    state, update = _State(), _session_updater(GAP)

    def call(watermark, *views):
        state.watermark = watermark * 1000
        (rows,) = update((7,), [pd.DataFrame(views, columns=["user_id", "ts_us"])], state)
        return [tuple(r) for r in rows[rows["kind"] != "mark"].itertuples(index=False)]

    assert call(0, (1, 0), (2, 60 * SECOND), (1, 30 * SECOND)) == [(1, "open", 0, 30 * SECOND, 2), (2, "open", 60 * SECOND, 60 * SECOND, 1)]
    assert state.timeout == (30 + GAP + 1) * 1000
    assert call(GAP + 31) == [(1, "closed", 0, 30 * SECOND, 2)]
    assert call(GAP + 31, (2, 61 * SECOND)) == [(2, "open", 60 * SECOND, 61 * SECOND, 2)]
    assert call(3 * GAP) == [(2, "closed", 60 * SECOND, 61 * SECOND, 2)] and not state.exists
