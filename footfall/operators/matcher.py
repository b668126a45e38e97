"""Greedy journey matching inside one segment, as an Arrow batch function.

Spark hash-partitions events by segment and sorts each partition by
(segment, time, seq); this function then walks the rows once, carrying only
the segment's open journeys, so memory stays bounded by how many people are in a
bucket at once, not by partition size. Batches may split a segment anywhere.

Rules, per segment in (time, seq) order:
- an ``entry`` opens a journey and owns itself (gap 0, 0 candidates);
- any other event may join an open journey whose last accepted time t has
  ts - t <= window, the window being the exit window for type ``exit`` and the
  linger window otherwise; with no such journey it is an orphan;
- the candidate with the greatest t wins, ties to the earliest opened; it takes
  the event's time as its new t, and an exit closes it.

Open journeys are kept in the order in which they would be chosen, so the next one is
always at the end and those in range are a stretch before it. An event takes at most a
binary search, however many people are in the bucket.

Each accepted event also gets its zone visit: a journey's visit number grows by one
whenever an accepted event's zone differs from the journey's previous one.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

ENTRY = 0
EXIT = 1
OTHER = 2

MATCH_COLUMNS = [
    pa.field("journey_key", pa.string()),
    pa.field("gap_s", pa.float64()),
    pa.field("candidates", pa.int64()),
    pa.field("visit_no", pa.int64()),
    pa.field("new_visit", pa.bool_()),
]


def values(column: pa.Array) -> list:
    """A column as a Python list; whole numbers and texts go through numpy, several times faster than one by one."""
    if (pa.types.is_integer(column.type) and not column.null_count) or pa.types.is_string(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def put_back(open_journeys: list[list], journey: list) -> None:
    """Add a journey with a new last time: events come in time order, so its place is nearly always the end."""
    if not open_journeys or open_journeys[-1] < journey:
        open_journeys.append(journey)
    else:
        insort(open_journeys, journey)


def take_latest(open_journeys: list[list], low: int) -> tuple[list | None, int]:
    """Take out the journey that an event joins, if any was active at ``low`` or later; also how many were.

    Each journey is a list that starts with its last time and then ranks earlier opened
    ones higher; ``open_journeys`` is sorted.
    """
    in_range = len(open_journeys) - bisect_left(open_journeys, [low])
    return (open_journeys.pop() if in_range else None), in_range


def match_batches(batches: Iterator[pa.RecordBatch], exit_us: int) -> Iterator[pa.RecordBatch]:
    """Append journey_key, gap_s, candidates, visit_no and new_visit to sorted event batches.

    Input columns used: run_linger_us, segment, ts_us, kind, event_id, zone_id; all
    input columns are passed through unchanged.
    """
    current = None
    open_journeys: list[list] = []  # [last_us, -number, key, last zone, visits], sorted
    opened = 0
    for batch in batches:
        n = batch.num_rows
        lingers = values(batch.column("run_linger_us"))
        segments = values(batch.column("segment"))
        times = values(batch.column("ts_us"))
        kinds = values(batch.column("kind"))
        ids = values(batch.column("event_id"))
        zones = values(batch.column("zone_id"))
        keys: list[str | None] = [None] * n
        gaps: list[float | None] = [None] * n
        cands = [0] * n
        visit_nos: list[int | None] = [None] * n
        new_visits: list[bool | None] = [None] * n
        for i in range(n):
            run = (lingers[i], segments[i])
            if run != current:
                current = run
                open_journeys = []
            t = times[i]
            if kinds[i] == ENTRY:
                opened += 1
                put_back(open_journeys, [t, -opened, ids[i], zones[i], 1])
                keys[i] = ids[i]
                gaps[i] = 0.0
                visit_nos[i] = 1
                new_visits[i] = True
                continue
            window = exit_us if kinds[i] == EXIT else lingers[i]
            journey, in_range = take_latest(open_journeys, t - window)
            if journey is None:
                continue
            keys[i] = journey[2]
            gaps[i] = (t - journey[0]) / 1_000_000.0
            cands[i] = in_range
            moved = zones[i] != journey[3]
            if moved:
                journey[3] = zones[i]
                journey[4] += 1
            visit_nos[i] = journey[4]
            new_visits[i] = moved
            if kinds[i] != EXIT:
                journey[0] = t
                put_back(open_journeys, journey)
        if n and open_journeys:  # forget journeys that no later event can join
            del open_journeys[: bisect_left(open_journeys, [times[-1] - max(exit_us, lingers[-1])])]
        yield pa.RecordBatch.from_arrays(
            list(batch.columns)
            + [
                pa.array(keys, pa.string()),
                pa.array(gaps, pa.float64()),
                pa.array(cands, pa.int64()),
                pa.array(visit_nos, pa.int64()),
                pa.array(new_visits, pa.bool_()),
            ],
            names=list(batch.schema.names) + [f.name for f in MATCH_COLUMNS],
        )


def match_windows(batches: Iterator[pa.RecordBatch], exit_us: int, lingers: list[float]) -> Iterator[pa.RecordBatch]:
    """Match the same sorted events once for each linger window (in seconds), so they are shuffled and sorted only once.

    Each batch comes back once per window, with ``linger_window`` and ``run_linger_us`` before the columns of :func:`match_batches`.
    """
    now: list[pa.RecordBatch] = []

    def tagged(linger: float) -> Iterator[pa.RecordBatch]:
        while True:
            batch = now[0]
            tags = [pa.repeat(linger, batch.num_rows), pa.repeat(round(linger * 1_000_000), batch.num_rows)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *tags], names=[*batch.schema.names, "linger_window", "run_linger_us"])

    runs = [match_batches(tagged(linger), exit_us) for linger in lingers]
    for batch in batches:
        now[:] = [batch]
        for run in runs:  # each takes the current batch and stops at its result
            yield next(run)


JOURNEY_FIELDS = [
    pa.field("linger_window", pa.float64()),
    pa.field("journey_key", pa.string()),
    pa.field("entry_us", pa.int64()),
    pa.field("last_us", pa.int64()),
    pa.field("num_events", pa.int64()),
    pa.field("num_zone_visits", pa.int64()),
    pa.field("max_gap_s", pa.float64()),
    pa.field("congested", pa.bool_()),
    pa.field("has_exit", pa.bool_()),
    pa.field("zone_sequence", pa.string()),
]


class JourneyRun:
    """Journeys of sorted events for one linger window, added up while they are matched.

    An open journey is a list: last time, -number, key, scope, entry time, events, widest gap,
    whether any match was ambiguous, zones.
    """

    def __init__(self, linger: float, exit_us: int) -> None:
        self.linger, self.linger_us, self.exit_us = linger, round(linger * 1_000_000), exit_us
        self.segment, self.opened = None, 0
        self.open_journeys: list[list] = []

    def match(self, columns: list[list], scopes: list[tuple]) -> list[tuple[list, bool]]:
        """Journeys that end with these events, and whether by an exit. ``scopes`` has an item for each entry."""
        ended: list[tuple[list, bool]] = []
        open_journeys, scope = self.open_journeys, iter(scopes)
        t = None
        for segment, t, kind, event_id, zone in zip(*columns):
            if segment != self.segment:
                self.segment = segment
                ended.extend((j, False) for j in open_journeys)
                open_journeys.clear()
            if kind == ENTRY:
                self.opened += 1
                put_back(open_journeys, [t, -self.opened, event_id, next(scope), t, 1, 0, False, [zone]])
                continue
            low = t - (self.exit_us if kind == EXIT else self.linger_us)
            if not open_journeys or open_journeys[-1][0] < low:
                continue
            journey = open_journeys.pop()
            journey[5] += 1
            if t - journey[0] > journey[6]:
                journey[6] = t - journey[0]
            if open_journeys and open_journeys[-1][0] >= low:
                journey[7] = True
            if zone != journey[8][-1]:
                journey[8].append(zone)
            journey[0] = t
            if kind == EXIT:
                ended.append((journey, True))
            else:
                put_back(open_journeys, journey)
        if t is not None:  # journeys that no later event can join
            n = bisect_left(open_journeys, [t - max(self.exit_us, self.linger_us)])
            ended.extend((j, False) for j in open_journeys[:n])
            del open_journeys[:n]
        return ended

    def batch(self, ended: list[tuple[list, bool]], scope: list[pa.Field]) -> pa.RecordBatch:
        rows = [
            (*j[3], self.linger, j[2], j[4], j[0], j[5], len(j[8]), j[6] / 1_000_000.0, j[7], exited, ">".join(z for z in j[8] if z is not None))
            for j, exited in ended
        ]
        fields = [*scope, *JOURNEY_FIELDS]
        columns = zip(*rows) if rows else [()] * len(fields)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=pa.schema(fields))


def match_journeys(batches: Iterator[pa.RecordBatch], exit_us: int, lingers: list[float], by: list[str]) -> Iterator[pa.RecordBatch]:
    """One row per journey and linger window (in seconds) from sorted event batches, matched as in :func:`match_batches`.

    Only an entry's event_id is read. The columns ``by`` of its entry come first in a journey's row.
    """
    runs = [JourneyRun(linger, exit_us) for linger in lingers]
    scope: list[pa.Field] = []
    for batch in batches:
        scope = [pa.field(c, batch.schema.field(c).type) for c in by]
        columns = [values(batch.column(c)) for c in ("segment", "ts_us", "kind", "event_id", "zone_id")]
        entries = batch.filter(pc.equal(batch.column("kind"), ENTRY))
        scopes = list(zip(*(values(entries.column(c)) for c in by)))
        for run in runs:
            yield run.batch(run.match(columns, scopes), scope)
    for run in runs if scope else []:
        yield run.batch([(j, False) for j in run.open_journeys], scope)
