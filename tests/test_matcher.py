"""The matcher's sorted open journeys against a plain scan of all of them."""

import random

import pyarrow as pa
import pytest

from footfall.operators.matcher import ENTRY, EXIT, match_batches, match_windows


def scanned(rows, linger, exit_window):
    """(journey_key, gap in microseconds, candidates) of every row, looking at each open journey of its segment."""
    opened, segment, out = [], None, []
    for row_segment, t, kind, event_id in rows:
        if row_segment != segment:
            opened, segment = [], row_segment
        if kind == ENTRY:
            opened.append([event_id, t])
            out.append((event_id, 0, 0))
            continue
        in_range = [j for j in opened if t - j[1] <= (exit_window if kind == EXIT else linger)]
        if not in_range:
            out.append((None, None, 0))
            continue
        joined = max(in_range, key=lambda j: j[1])  # the first of equals, so the earliest opened
        out.append((joined[0], t - joined[1], len(in_range)))
        joined[1] = t
        if kind == EXIT:
            opened.remove(joined)
    return out


@pytest.mark.parametrize("span", [40, 1000, 30_000])  # from many ties to mostly orphans
@pytest.mark.parametrize("exit_window", [100, 600, 1200])
def test_sorted_journeys_choose_as_a_scan_does(span, exit_window):
    for seed in range(30):
        rng = random.Random(seed)
        times = sorted((rng.randrange(3), rng.randrange(span) - 20) for _ in range(300))
        rows = [(segment, t, rng.choice([0, 0, 1, 2, 2]), str(i)) for i, (segment, t) in enumerate(times)]
        columns = dict(zip(("segment", "ts_us", "kind", "event_id"), map(list, zip(*rows))))
        batch = pa.record_batch(columns | {"run_linger_us": [600] * len(rows), "zone_id": ["Z"] * len(rows)})
        found = pa.Table.from_batches(match_batches(iter([batch[:120], batch[120:120], batch[120:]]), exit_window)).to_pylist()
        gaps = [None if r["gap_s"] is None else round(r["gap_s"] * 1e6) for r in found]
        assert [(r["journey_key"], g, r["candidates"]) for r, g in zip(found, gaps)] == scanned(rows, 600, exit_window)


def test_windows_are_matched_side_by_side():
    rng = random.Random(5)
    times = sorted((rng.randrange(3), rng.randrange(3_000_000_000)) for _ in range(300))
    rows = [(segment, t, rng.choice([0, 0, 1, 2, 2]), str(i)) for i, (segment, t) in enumerate(times)]
    columns = dict(zip(("segment", "ts_us", "kind", "event_id"), map(list, zip(*rows))))
    batch = pa.record_batch(columns | {"zone_id": ["Z"] * len(rows)})
    found = pa.Table.from_batches(match_windows(iter([batch[:120], batch[120:120], batch[120:]]), 90_000_000, [5.0, 60.0])).to_pylist()
    assert len(found) == 2 * len(rows)
    for linger in (5, 60):
        run = [r for r in found if r["linger_window"] == linger]
        assert [(r["journey_key"], r["candidates"]) for r in run] == [(k, n) for k, _, n in scanned(rows, linger * 1_000_000, 90_000_000)]
