"""A plain, sequential model of cleaning and journey stitching, for checking the Spark jobs.

It walks each bucket's whole history in (timestamp, seq) order with the matching
rules written out directly: no islands, no pruning, no Spark. Small inputs only.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone
from collections import defaultdict

import pandas as pd

US = 1_000_000


def _parse(text):
    """ISO-8601 text to an aware datetime; naive text is UTC, bad text is None."""
    if text is None or (isinstance(text, float) and math.isnan(text)):
        return None
    try:
        d = datetime.fromisoformat(text)
    except ValueError:
        return None
    return d if d.tzinfo is not None else d.replace(tzinfo=timezone.utc)


def clean(raw: pd.DataFrame) -> pd.DataFrame:
    """Clean raw detections (timestamp text parsed with pandas)."""
    df = raw.copy()
    df["ts"] = pd.to_datetime([_parse(t) for t in df["timestamp"]], utc=True)
    complete = df["event_id"].notna() & df["ts"].notna() & df["zone_id"].notna() & df["event_type"].notna()
    df = df[complete].sort_values("seq")
    df = df.drop_duplicates("event_id", keep="first")
    df["ts_us"] = (df["ts"] - pd.Timestamp("1970-01-01", tz="UTC")) // pd.Timedelta(microseconds=1)
    return df.reset_index(drop=True)


def _key(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def assign(clean_df: pd.DataFrame, linger_s=600.0, exit_s=1200.0, by=("store_id",)) -> pd.DataFrame:
    """journey_key, gap_s and candidates for every clean event, by the matching rules."""
    lin, ext = int(linger_s * US), int(exit_s * US)
    rows = clean_df.sort_values(["ts_us", "seq"])
    open_by_bucket: dict = defaultdict(list)
    out = []
    for r in rows.itertuples(index=False):
        b = tuple(_key(getattr(r, c)) for c in (*by, "gender", "age_range"))
        opened = open_by_bucket[b]
        t = r.ts_us
        if r.event_type == "entry":
            opened.append({"last": t, "key": r.event_id})
            out.append((r.event_id, r.event_id, 0.0, 0))
            continue
        window = ext if r.event_type == "exit" else lin
        cands = [j for j in opened if 0 <= t - j["last"] <= window]
        if not cands:
            out.append((r.event_id, None, None, 0))
            continue
        best = cands[0]
        for j in cands[1:]:
            if j["last"] > best["last"]:
                best = j
        out.append((r.event_id, best["key"], (t - best["last"]) / US, len(cands)))
        best["last"] = t
        if r.event_type == "exit":
            opened.remove(best)
    return pd.DataFrame(out, columns=["event_id", "journey_key", "gap_s", "candidates"])


def journeys(clean_df, assigned, linger_s=600.0, stale_s=1800.0, sweep_every=500, by=("store_id",)) -> pd.DataFrame:
    """One row per journey with the journeys table fields (journey_key instead of journey_id)."""
    ev = clean_df.merge(assigned, on="event_id")
    ev = ev[ev["journey_key"].notna()].sort_values(["ts_us", "seq"])
    # last sweep time per scope
    sweep = {}
    for scope, g in clean_df.sort_values(["ts_us", "seq"]).groupby(list(by), dropna=False):
        n = len(g)
        idx = ((n - 1) // sweep_every) * sweep_every
        sweep[scope if isinstance(scope, tuple) else (scope,)] = g["ts_us"].iloc[idx]
    out = []
    for key, g in ev.groupby("journey_key", sort=False):
        zones = list(g["zone_id"])
        path = [zones[0]]
        for z in zones[1:]:
            if z != path[-1]:
                path.append(z)
        first = g.iloc[0]
        entry_us, last_us = int(g["ts_us"].iloc[0]), int(g["ts_us"].iloc[-1])
        max_gap = float(g["gap_s"].max())
        congested = bool(((g["event_type"] != "entry") & (g["candidates"] >= 2)).any())
        if max_gap > 0.8 * linger_s:
            conf = "low"
        elif congested or max_gap >= 300:
            conf = "medium"
        else:
            conf = "high"
        scope = tuple(first[c] for c in by)
        if (g["event_type"] == "exit").any():
            reason = "exit"
        elif sweep[scope] - last_us > stale_s * US:
            reason = "stale"
        else:
            reason = "end_of_data"
        out.append(
            {
                **{c: first[c] for c in by},
                "journey_key": key,
                "gender": _key(first["gender"]),
                "age_range": _key(first["age_range"]),
                "entry_us": entry_us,
                "last_us": last_us,
                "duration_s_total": (last_us - entry_us) / US,
                "zone_sequence": ">".join(path),
                "num_events": len(g),
                "num_zone_visits": len(path),
                "completed": reason == "exit",
                "close_reason": reason,
                "stitch_confidence": conf,
                "max_gap_s": max_gap,
                "congested": congested,
            }
        )
    return pd.DataFrame(out)


def journey_ids(clean_df: pd.DataFrame) -> pd.DataFrame:
    e = clean_df[clean_df["event_type"] == "entry"].sort_values(["ts_us", "seq"]).reset_index(drop=True)
    e["rank"] = range(1, len(e) + 1)
    e["journey_id"] = ["J%06d" % r for r in e["rank"]]
    return e[["event_id", "rank", "journey_id"]]
