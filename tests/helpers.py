"""Small builders for hand-made test inputs."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from footfall.schemas import RAW_DETECTIONS

T0 = datetime(2026, 2, 9, 10, 0, 0, tzinfo=timezone.utc)


def iso(seconds: float) -> str:
    """ISO text of T0 + seconds, in UTC with a trailing Z."""
    return (T0 + timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


KINDS = {"E": "entry", "L": "linger", "X": "exit", "?": "heartbeat"}


def raw_rows(spec, store="S1", gender="F", age="adult", id_prefix="e", seq_start=0):
    """Raw detection rows from a compact spec: [('E', 'A', 0), ('L', 'A', 30), ...].

    Each row is (kind, zone, seconds after T0[, duration_s]).
    """
    rows = []
    for i, item in enumerate(spec):
        kind, zone, sec = item[:3]
        dur = item[3] if len(item) > 3 else None
        seq = seq_start + i
        rows.append(
            (f"{id_prefix}{seq}", store, iso(sec), zone, KINDS.get(kind, kind), dur, gender, age, T0 + timedelta(seconds=sec), seq)
        )
    return rows


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_DETECTIONS)
