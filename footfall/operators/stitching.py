"""Journey reconstruction from clean detections.

Events carry no person id. Within a demographic bucket (``gender``, ``age_range``;
null is a value of its own) of a scope (by default a store), an entry opens a
journey and every other event greedily joins the most recently active open journey
within its window (see :mod:`footfall.operators.matcher`).

Physical plan:

1. **Segments.** No match can cross a silence longer than max(linger, exit) in a
   bucket, so each bucket splits into independent segments at such silences.
   They are found from a small per-(bucket, time slot) aggregate of first and last
   times; no window ever runs over the events of a whole bucket.
2. **Matching.** Events are hash-partitioned by segment, sorted within partitions,
   and matched by one streaming pass in ``mapInArrow``.
3. **Journeys.** The same pass adds up each journey's times, path and gaps. From stored
   assignments, they are aggregates over ``journey_key``, as zone visits always are. Close
   reasons use each scope's last sweep time.

Several linger windows can be stitched in one job (``lingers``): segments are cut
once with the widest window, and each task matches its events once per window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from string import Template

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.functions import join_null_safe, week_start
from footfall.operators import matcher
from footfall.operators.matcher import ENTRY, EXIT, OTHER, match_windows
from footfall.params import StitchParams

# The matcher runs in Python workers, which need not have this package installed:
# ship its code with the task instead of a reference to an importable module.
cloudpickle.register_pickle_by_value(matcher)

US = 1_000_000
BUCKET = ("gender", "age_range")


def event_kind(event_type: F.Column) -> F.Column:
    """0 for exactly 'entry', 1 for exactly 'exit', 2 for anything else (lingers, unknown types)."""
    return (
        F.when(event_type == "entry", F.lit(ENTRY))
        .when(event_type == "exit", F.lit(EXIT))
        .otherwise(F.lit(OTHER))
        .cast("int")
    )


def with_segments(
    clean: DataFrame,
    params: StitchParams,
    by: Sequence[str] = ("store_id",),
    widest_s: float | None = None,
    having: Column | None = None,
) -> DataFrame:
    """Clean detections with ``ts_us`` and ``segment``, a unit of independent matching.

    Time is cut into slots of ``params.segment_slot_s`` (at least the widest window).
    Per bucket, a segment is a maximal run of consecutive non-empty slots in which
    each slot's first event is at most ``widest_s`` after the previous slot's last
    event. At a segment's first event every journey of the bucket has been idle
    longer than any window, so segments can be matched independently and exactly.

    Only a per-slot aggregate (one row per bucket and slot) is windowed; events are
    joined back to their slot's segment. ``segment`` is the largest seq of the
    segment's first slot, unique across all buckets.

    With ``having``, a condition on detections, only segments are returned in which one fulfils it.
    """
    bucket = [*by, *BUCKET]
    widest_us = int(round((widest_s if widest_s is not None else params.widest_s) * US))
    slot_us = int(round(max(params.segment_slot_s, widest_us / US) * US))
    ev = clean.withColumn("ts_us", F.unix_micros("timestamp")).withColumn(
        "slot", F.floor(F.col("ts_us") / F.lit(slot_us)).cast("long")
    )
    found = [] if having is None else [F.bool_or(F.coalesce(having, F.lit(False))).alias("found")]
    slots = ev.groupBy(*bucket, "slot").agg(
        F.min("ts_us").alias("first_us"), F.max("ts_us").alias("last_us"), F.max("seq").alias("slot_id"), *found
    )
    in_bucket = Window.partitionBy(*bucket).orderBy("slot")
    starts = (
        F.lag("slot").over(in_bucket).isNull()
        | (F.lag("slot").over(in_bucket) != F.col("slot") - 1)
        | (F.col("first_us") - F.lag("last_us").over(in_bucket) > F.lit(widest_us))
    )
    slots = slots.withColumn("starts", starts)
    segment = F.last(F.when(F.col("starts"), F.col("slot_id")), ignorenulls=True).over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    how = "left"
    if having is None:
        segments = slots.select(*bucket, "slot", segment.alias("segment"))
    else:
        segments = slots.select(*bucket, "slot", segment.alias("segment"), "found")
        segments = segments.withColumn("found", F.bool_or("found").over(Window.partitionBy(*bucket, "segment"))).filter("found").drop("found")
        # events before or after all of these segments needn't be shuffled to find out that they are in none
        span = segments.agg(F.struct(F.min("slot").alias("first"), F.max("slot").alias("last"))).scalar()
        ev, how = ev.filter(F.col("slot").between(span["first"], span["last"])), "inner"
    # slots are at most as many as events, and far fewer in a busy store: hashed, they spare a sort of all events
    return join_null_safe(ev, segments.hint("shuffle_hash"), [*bucket, "slot"], how).drop("slot")


def assign_events(
    clean: DataFrame,
    params: StitchParams = StitchParams(),
    by: Sequence[str] = ("store_id",),
    lingers: Sequence[float] | None = None,
) -> DataFrame:
    """Every clean detection with its journey: ``journey_key`` (the owning entry's
    event_id, null for orphans), ``gap_s`` (ts minus the journey's previous time; 0 on
    entries, null on orphans), ``candidates`` (open journeys in range), and the zone
    visit of accepted events: ``visit_no`` (from 1) and ``new_visit`` (the zone differs
    from the journey's previous event's).

    With ``lingers``, every event appears once per linger window, tagged by
    ``linger_window``; otherwise ``linger_window`` is ``params.linger_s``.
    """
    windows = [float(x) for x in (lingers if lingers is not None else [params.linger_s])]
    widest_s = max([params.exit_s, *windows])
    ev = with_segments(clean, params, by, widest_s).withColumn("kind", event_kind(F.col("event_type")))
    # the timestamp is left out of the shuffle and made again from ts_us
    passthrough = list(dict.fromkeys([*by, "event_id", "zone_id", "event_type", "duration_s", *BUCKET, "seq", "ts_us", "segment", "kind"]))
    ev = ev.select(*passthrough)
    out_schema = T.StructType(
        [ev.schema[c] for c in passthrough]
        + [
            T.StructField("linger_window", T.DoubleType()),
            T.StructField("run_linger_us", T.LongType()),
            T.StructField("journey_key", T.StringType()),
            T.StructField("gap_s", T.DoubleType()),
            T.StructField("candidates", T.LongType()),
            T.StructField("visit_no", T.LongType()),
            T.StructField("new_visit", T.BooleanType()),
        ]
    )
    ordered = ev.repartition("segment").sortWithinPartitions("segment", "ts_us", "seq")
    exit_us = int(round(params.exit_s * US))
    matched = ordered.mapInArrow(partial(match_windows, exit_us=exit_us, lingers=windows), out_schema)
    return matched.withColumn("timestamp", F.timestamp_micros("ts_us"))


def matched_journeys(
    clean: DataFrame, params: StitchParams = StitchParams(), by: Sequence[str] = ("store_id",), lingers: Sequence[float] | None = None
) -> DataFrame:
    """:func:`journey_summaries` of :func:`assign_events`, added up while events are matched.

    A segment is matched in one task and no journey leaves it, so events needn't be
    shuffled again by journey. Entries' event ids must be unique in their scope, as cleaning leaves them.
    """
    windows = [float(x) for x in (lingers if lingers is not None else [params.linger_s])]
    key_columns = list(dict.fromkeys([*by, *BUCKET]))
    # ids of other events than entries, most of the feed's bytes, are left behind
    entry_id = F.when(F.col("event_type") == "entry", F.col("event_id")).alias("event_id")
    ev = clean.select(*key_columns, entry_id, "timestamp", "zone_id", event_kind(F.col("event_type")).alias("kind"), "seq")
    ev = with_segments(ev, params, by, max([params.exit_s, *windows])).drop("timestamp")
    out_schema = T.StructType(
        [ev.schema[c] for c in key_columns]
        + [
            T.StructField("linger_window", T.DoubleType()),
            T.StructField("journey_key", T.StringType()),
            T.StructField("entry_us", T.LongType()),
            T.StructField("last_us", T.LongType()),
            T.StructField("num_events", T.LongType()),
            T.StructField("num_zone_visits", T.LongType()),
            T.StructField("max_gap_s", T.DoubleType()),
            T.StructField("congested", T.BooleanType()),
            T.StructField("has_exit", T.BooleanType()),
            T.StructField("zone_sequence", T.StringType()),
        ]
    )
    ordered = ev.repartition("segment").sortWithinPartitions("segment", "ts_us", "seq")
    match = partial(matcher.match_journeys, exit_us=int(round(params.exit_s * US)), lingers=windows, by=key_columns)
    return _with_confidence(ordered.mapInArrow(match, out_schema).filter("journey_key is not null"), params)


def orphan_events(assignments: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Clean detections no journey accepted (lingers or exits with no open journey in range)."""
    return assignments.filter(F.col("journey_key").isNull()).select(
        "event_id", *by, "timestamp", "zone_id", "event_type", "gender", "age_range", "seq"
    )


def _journey_keys(by: Sequence[str]) -> list[str]:
    return ["linger_window", *by, "journey_key"]


def accepted_with_visits(assignments: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Accepted events, with the ``new_visit`` and ``visit_no`` the matcher gave them."""
    return assignments.filter(F.col("journey_key").isNotNull())


def zone_visits(assignments: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """One row per zone visit: a maximal run of a journey's events in one zone.

    A visit ends when the next one starts; the last ends at the journey's last
    accepted time, so a journey's dwells sum to its duration. ``linger_events``
    counts lingers in the run other than its first event.
    """
    keys = _journey_keys(by)
    acc = accepted_with_visits(assignments, by)
    visits = acc.groupBy(*keys, "visit_no").agg(
        F.any_value("zone_id").alias("zone_id"),
        F.min("ts_us").alias("enter_us"),
        F.max("ts_us").alias("last_us"),
        F.count_if((F.col("event_type") == "linger") & ~F.col("new_visit")).alias("linger_events"),
    )
    by_visit = Window.partitionBy(*keys).orderBy("visit_no")
    whole = Window.partitionBy(*keys)
    exit_us = F.coalesce(F.lead("enter_us").over(by_visit), F.max("last_us").over(whole))
    visits = visits.withColumn("exit_us", exit_us)
    return visits.select(
        *keys,
        "visit_no",
        "zone_id",
        F.timestamp_micros("enter_us").alias("enter_ts"),
        F.timestamp_micros("exit_us").alias("exit_ts"),
        ((F.col("exit_us") - F.col("enter_us")) / F.lit(float(US))).alias("dwell_s"),
        "linger_events",
    )


def zone_sequences(visits: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Each journey's ordered zone path (``Z_E1>Z_N2>...``, revisits kept) and its number of visits.

    Built from :func:`zone_visits`: one shuffle on the journey key, and each group
    holds only that journey's visits.
    """
    keys = _journey_keys(by)
    ordered = F.array_sort(F.collect_list(F.struct("visit_no", "zone_id")))
    return visits.groupBy(*keys).agg(
        F.array_join(F.transform(ordered, lambda v: v["zone_id"]), ">").alias("zone_sequence"),
        F.count(F.lit(1)).alias("num_zone_visits"),
    )


def journey_summaries(assignments: DataFrame, params: StitchParams, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """One row per journey with times, path, counts, worst gap, congestion and confidence.

    Close reasons need the scope's sweep time and are added by :func:`with_close_reasons`.
    """
    keys = _journey_keys(by)
    # zones are gathered in lists, for which Spark sorts whole rows, so these are kept short
    acc = accepted_with_visits(assignments, by).select(
        *keys,
        *BUCKET,
        "ts_us",
        "gap_s",
        ((F.col("kind") != ENTRY) & (F.col("candidates") >= 2)).alias("ambiguous"),
        (F.col("kind") == EXIT).alias("is_exit"),
        F.when(F.col("new_visit"), F.struct("visit_no", "zone_id")).alias("visit"),
    )
    path = F.array_join(F.transform(F.array_sort(F.collect_list("visit")), lambda v: v["zone_id"]), ">")
    j = acc.groupBy(*keys).agg(
        F.any_value("gender").alias("gender"),
        F.any_value("age_range").alias("age_range"),
        F.min("ts_us").alias("entry_us"),
        F.max("ts_us").alias("last_us"),
        F.count(F.lit(1)).alias("num_events"),
        F.count("visit").alias("num_zone_visits"),
        F.max("gap_s").alias("max_gap_s"),
        F.bool_or("ambiguous").alias("congested"),
        F.bool_or("is_exit").alias("has_exit"),
        path.alias("zone_sequence"),
    )
    return _with_confidence(j, params)


def _with_confidence(journeys: DataFrame, params: StitchParams) -> DataFrame:
    low = F.col("max_gap_s") > F.col("linger_window") * F.lit(params.low_ratio)
    medium = F.col("congested") | (F.col("max_gap_s") >= F.lit(params.medium_gap_s))
    confidence = F.when(low, F.lit("low")).when(medium, F.lit("medium")).otherwise(F.lit("high"))
    return journeys.withColumn("stitch_confidence", confidence)


def _join_scopes(left: DataFrame, right: DataFrame, by: Sequence[str], how: str) -> DataFrame:
    """Join on the scope's columns; a feed without any is a single scope."""
    if by:
        return left.join(right, list(by), how)
    return left.withColumn("scope", F.lit(0)).join(right.withColumn("scope", F.lit(0)), "scope", how).drop("scope")


def sweep_times(clean: DataFrame, params: StitchParams, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Each scope's last sweep time ``sweep_us``.

    A scope sweeps after each event whose 0-based index in (timestamp, seq) order is
    a multiple of K; with N events the last sweep follows index floor((N-1)/K)*K,
    which is the ((N-1) mod K + 1)-th latest event. Only the K latest events per
    scope are ranked, and Spark keeps a per-partition top-K before the shuffle.
    """
    k = int(params.sweep_every)
    ev = clean.select(*by, F.unix_micros("timestamp").alias("ts_us"), "seq")
    counts = ev.groupBy(*by).agg(F.count(F.lit(1)).alias("n_events"))
    latest = Window.partitionBy(*by).orderBy(F.col("ts_us").desc(), F.col("seq").desc())
    top = ev.withColumn("rn", F.row_number().over(latest)).filter(F.col("rn") <= k)
    return (
        _join_scopes(top, counts, by, "inner")
        .filter(F.col("rn") == ((F.col("n_events") - 1) % k) + 1)
        .select(*by, F.col("ts_us").alias("sweep_us"))
    )


def with_close_reasons(journeys: DataFrame, sweeps: DataFrame, params: StitchParams, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Add ``close_reason``: 'exit' if an exit was accepted, else 'stale' when idle more than
    S at the last sweep, else 'end_of_data' however old."""
    stale_us = int(round(params.stale_s * US))
    j = _join_scopes(journeys, sweeps, by, "left")
    reason = (
        F.when(F.col("has_exit"), F.lit("exit"))
        .when(F.col("sweep_us") - F.col("last_us") > F.lit(stale_us), F.lit("stale"))
        .otherwise(F.lit("end_of_data"))
    )
    return j.withColumn("close_reason", reason).drop("sweep_us")


def journey_ranks(
    clean: DataFrame, params: StitchParams, by: Sequence[str] = ("store_id",), number_within: Sequence[str] = ()
) -> DataFrame:
    """Rank every clean entry by (timestamp, seq), among all entries or among those equal in ``number_within``.

    Entries are counted per small time slot; a running sum over the slot counts
    (one row per slot) gives each slot's offset, and a row_number within the slot
    finishes the rank. No step sorts all entries in one task.
    """
    slot_us = int(round(params.id_slot_s * US))
    e = clean.filter(F.col("event_type") == "entry").select(
        "event_id", *by, F.unix_micros("timestamp").alias("ts_us"), "seq"
    )
    e = e.withColumn("id_slot", F.floor(F.col("ts_us") / F.lit(slot_us)).cast("long"))
    counts = e.groupBy(*number_within, "id_slot").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select(
        *number_within,
        "id_slot",
        F.coalesce(
            F.sum("n").over(Window.partitionBy(*number_within).orderBy("id_slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("offset"),
    )
    in_slot = Window.partitionBy(*number_within, "id_slot").orderBy("ts_us", "seq")
    ranked = e.withColumn("rn", F.row_number().over(in_slot)).join(offsets, [*number_within, "id_slot"])
    rank = (F.col("offset") + F.col("rn")).cast("long")
    return ranked.select(
        "event_id", *by, rank.alias("rank"), F.format_string("J%06d", rank).alias("journey_id")
    )


@dataclass
class Stitched:
    """The outputs of one stitching run, defined lazily over the same clean detections."""

    clean: DataFrame
    assignments: DataFrame
    journeys: DataFrame
    params: StitchParams
    by: tuple[str, ...]

    def visits(self) -> DataFrame:
        return zone_visits(self.assignments, self.by)

    def orphans(self) -> DataFrame:
        return orphan_events(self.assignments, self.by)


def stitch(
    clean: DataFrame,
    params: StitchParams = StitchParams(),
    by: Sequence[str] = ("store_id",),
    lingers: Sequence[float] | None = None,
    assignments: DataFrame | None = None,
    number: bool = True,
    number_within: Sequence[str] = (),
) -> Stitched:
    """Stitch clean detections into journeys.

    ``journeys`` has the journeys table columns plus ``journey_key``, ``linger_window``,
    ``last_us``, ``congested`` and ``week_start`` (Monday of the UTC entry date).
    With ``number=False`` the numbering is skipped and ``journey_id`` is null. Journeys are
    numbered over all scopes, or from 1 in each value of ``number_within``, within which event ids must be unique.
    """
    by = tuple(by)
    if assignments is None:
        assignments = assign_events(clean, params, by, lingers)
        summaries = matched_journeys(clean, params, by, lingers)
    else:
        summaries = journey_summaries(assignments, params, by)
    closed = with_close_reasons(summaries, sweep_times(clean, params, by), params, by)
    if number:
        ranks = journey_ranks(clean, params, by, number_within)
        ranks = ranks.select(*number_within, F.col("event_id").alias("journey_key"), "journey_id")
        j = closed.join(ranks, [*number_within, "journey_key"])
    else:
        j = closed.withColumn("journey_id", F.lit(None).cast("string"))
    return Stitched(clean=clean, assignments=assignments, journeys=journey_table(j, by), params=params, by=by)


def journey_table(closed: DataFrame, by: Sequence[str] = ("store_id",)) -> DataFrame:
    """Columns of the journeys table, and helpers, from summaries with close reasons and ids."""
    return closed.select(
        *by,
        "journey_id",
        "gender",
        "age_range",
        F.timestamp_micros("entry_us").alias("entry_ts"),
        F.timestamp_micros("last_us").alias("exit_ts"),
        ((F.col("last_us") - F.col("entry_us")) / F.lit(float(US))).alias("duration_s_total"),
        "zone_sequence",
        "num_events",
        "num_zone_visits",
        (F.col("close_reason") == "exit").alias("completed"),
        "close_reason",
        "stitch_confidence",
        "max_gap_s",
        "journey_key",
        "linger_window",
        "last_us",
        "congested",
        week_start(F.timestamp_micros("entry_us")).alias("week_start"),
    )


# The same results stated in DuckDB SQL over the raw detections table (see journeys.sql);
# tests compare the Spark jobs with them.
def journeys_sql(linger_s: float = 600.0) -> str:
    """The WITH prefix of journeys.sql for one linger window (exit 1200 s, stale 1800 s, sweep every 500)."""
    text = Template((Path(__file__).with_name("journeys.sql")).read_text())
    return text.substitute(linger_us=int(round(linger_s * US)), low_gap_s=repr(0.8 * linger_s))


JOURNEYS_SQL = journeys_sql()

ASSIGN_EVENTS_SQL = JOURNEYS_SQL + """
SELECT store_id, event_id, journey_key, gap_s, candidates FROM assignments
"""

ORPHAN_EVENTS_SQL = JOURNEYS_SQL + """
SELECT event_id, store_id, timestamp, zone_id, event_type, gender, age_range, seq
FROM assignments WHERE journey_key IS NULL
"""

ZONE_VISITS_SQL = JOURNEYS_SQL + """
SELECT store_id, journey_key, visit_no, zone_id, enter_ts, exit_ts, dwell_s, linger_events FROM visits
"""

SILENT_VISITS_SQL = JOURNEYS_SQL + """
SELECT store_id, journey_key, visit_no, zone_id, enter_ts, exit_ts, dwell_s
FROM visits WHERE dwell_s >= 300 AND linger_events = 0
"""

ZONE_SEQUENCES_SQL = JOURNEYS_SQL + """
SELECT store_id, journey_key, string_agg(zone_id, '>' ORDER BY visit_no) AS zone_sequence,
       count(*)::BIGINT AS num_zone_visits
FROM visits GROUP BY store_id, journey_key
"""

CLOSE_REASONS_SQL = JOURNEYS_SQL + """
SELECT store_id, journey_key, exit_ts AS last_ts, close_reason FROM journeys
"""

STITCH_CONFIDENCE_SQL = JOURNEYS_SQL + """
SELECT store_id, journey_key, max_gap_s, congested, stitch_confidence FROM journeys
"""

JOURNEY_IDS_SQL = JOURNEYS_SQL + """
SELECT event_id, store_id, rank::BIGINT AS rank, printf('J%06d', rank) AS journey_id FROM entry_ranks
"""

STITCH_JOURNEYS_SQL = JOURNEYS_SQL + """
SELECT store_id, journey_id, gender, age_range, entry_ts, exit_ts, duration_s_total, zone_sequence, num_events,
       num_zone_visits, completed, close_reason, stitch_confidence, max_gap_s
FROM journeys
"""
