"""Sessions that a stream emits once, compared with sessions built from all events at once."""

import datetime as dt
import random

import pandas as pd
import pytest

from tests.helpers import bag
from tests.test_streaming import EVENT_SCHEMA, T0, land
from tiered.streaming.sessions import closed_sessions, join_by_viewer, join_sessions, read_closed_sessions

MINUTE, DAY = dt.timedelta(minutes=1), dt.timedelta(days=1)


def made_up_events(n=400):
    """Plays of five viewers over forty days, some late, some repeated, in order of arrival."""
    pick = random.Random(4)
    rows = []
    for i in range(n):
        start = T0 + MINUTE * pick.randrange(40 * 24 * 60 // 20) * pick.choice([1, 20])
        arrival = start + pick.choice([MINUTE, MINUTE, 3 * DAY, 11 * DAY, 13 * DAY])
        row = (i, pick.choice([1, 2, 3, 4, None]), 9, start, pick.choice([5.0, None, -1.0, 2.5]), 1.0, True, "tv", arrival)
        rows += [row] * pick.choice([1, 1, 2])
    return sorted(rows, key=lambda r: r[8])


def expected(rows):
    watermark = max(r[8] for r in rows) - 12 * DAY
    found = []
    for user in {r[1] for r in rows} - {None}:
        own = {r[0]: r for r in rows if r[1] == user and r[3] >= r[8] - 12 * DAY}.values()
        plays = sorted((r[3], max(r[4] or 0.0, 0.0)) for r in own)
        groups = []
        for at, minutes in plays:
            if groups and at - groups[-1][1] <= 30 * MINUTE:
                groups[-1] = (groups[-1][0], at, groups[-1][2] + 1, groups[-1][3] + minutes)
            else:
                groups.append((at, at, 1, minutes))
        found += [(user, *g) for g in groups if g[1] + 30 * MINUTE < watermark]
    return found


@pytest.mark.parametrize("files, at_once", [(3, None), (12, 2)])
def test_each_session_comes_once_whatever_the_batches(spark, tmp_folder, files, at_once):
    rows, schema = made_up_events(), spark.createDataFrame([], EVENT_SCHEMA).schema
    size = -(-len(rows) // files)

    def run():
        closed_sessions(
            spark, f"{tmp_folder}/landing", schema, f"{tmp_folder}/closed", f"{tmp_folder}/checkpoint", max_files_per_trigger=at_once
        )
        return read_closed_sessions(spark, f"{tmp_folder}/closed").collect()

    for i in range(files):
        land(spark, tmp_folder, f"part-{i:02d}", rows[i * size : (i + 1) * size], EVENT_SCHEMA, i)
        if i in (files // 2, files - 1):
            so_far = expected(rows[: (i + 1) * size])
            assert so_far and bag(run()) == bag(so_far)
    assert bag(run()) == bag(so_far)  # nothing new lands


def test_sessions_join_in_any_order():
    assert join_sessions([(0, 10, 2, 1.0), (50, 60, 1, 0.5), (35, 35, 1, 2.0)], 20) == [(0, 10, 2, 1.0), (35, 60, 2, 2.5)]
    assert join_sessions([(0, 10, 1, 1.0), (30, 30, 1, 0.0)], 20) == [(0, 30, 2, 1.0)]


def test_viewers_that_share_a_state_keep_their_own_sessions():
    rnd = random.Random(5)
    rows = [(rnd.randint(1, 40), start, start + rnd.choice([0, 0, 30]), 1, 0.5) for start in rnd.choices(range(4000), k=900)]
    rows.append((41, 2**62, 2**62, 1, 0.5))
    found = join_by_viewer(pd.DataFrame(rows, columns=["viewers", "starts", "ends", "plays", "minutes"]), 20)
    want = []
    for viewer, start, end, _, _ in sorted(rows):
        if want and want[-1][0] == viewer and start - want[-1][2] <= 20:
            want[-1] = (viewer, want[-1][1], max(want[-1][2], end), want[-1][3] + 1, want[-1][4] + 0.5)
        else:
            want.append((viewer, start, end, 1, 0.5))
    assert list(found.itertuples(index=False, name=None)) == want
