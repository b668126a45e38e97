"""Folding newly arrived detections into stored journeys.

Detections may arrive late and change journeys of earlier days, so a batch can't just be
stitched and appended. A new detection only affects its own segment, though: the run of a
demographic bucket's activity between two long silences (see :mod:`footfall.operators.stitching`).
Only segments with a new detection are matched again. All other journeys stay, but for those
without an exit, whose close reason depends on the store's latest sweep.

Stored journeys are identified by ``journey_key``, the entry's event id, as journey numbers shift
when an entry arrives late.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import stitching
from footfall.operators.cleaning import clean_detections
from footfall.params import StitchParams
from footfall.plans.jobs import RunFolder, replace_outputs
from footfall.schemas import CLEAN_COLUMNS, JOURNEY_COLUMNS
from footfall.session import configure, scratch_path
from footfall.sources import tables

STORED_COLUMNS = ["journey_key", *(c for c in JOURNEY_COLUMNS if c != "journey_id")]


@dataclass
class Folded:
    """Detections and journeys with a batch folded in, and what it changed in the journeys."""

    clean: DataFrame
    journeys: DataFrame
    changes: DataFrame


def stored_journeys(clean: DataFrame, params: StitchParams = StitchParams()) -> DataFrame:
    """Journeys of all ``clean`` detections in the form in which they are stored."""
    return stitching.stitch(clean, params, number=False).journeys.select(*STORED_COLUMNS)


def _keep(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _changed(clean: DataFrame, batch: DataFrame) -> DataFrame:
    """Detections that a batch brings and stored ones that it replaces; ``change`` is 'in' or 'out'.

    An id keeps its first delivery in the feed, which may arrive late and replace a stored one.
    """
    fresh = _keep(clean_detections(batch), "fresh-detections")
    known = clean.join(fresh.select("event_id", F.col("seq").alias("fresh_seq")), "event_id")
    known = _keep(known.select("event_id", (F.col("fresh_seq") < F.col("seq")).alias("replaced")), "known-ids")
    coming = fresh.join(known.filter("not replaced"), "event_id", "left_anti")
    going = clean.join(known.filter("replaced"), "event_id", "left_semi")
    marked = [df.select(*CLEAN_COLUMNS, F.lit(change).alias("change")) for df, change in ((coming, "in"), (going, "out"))]
    return _keep(marked[0].unionByName(marked[1]), "changed-detections")


def _differs(left: str, right: str, columns: list[str]) -> Column:
    return reduce(Column.__or__, [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def fold_in(
    clean: DataFrame,
    journeys: DataFrame,
    batch: DataFrame,
    params: StitchParams = StitchParams(),
    keep: Callable[[DataFrame, str], DataFrame] = _keep,
) -> Folded:
    """Fold the raw detections ``batch`` into the stored ``clean`` detections and their ``journeys``.

    ``changes`` has ``change`` ('new', 'changed' or 'removed') and the new values, or the old ones
    of removed journeys. The result equals stitching everything anew; folding the same batch in
    again changes nothing. ``keep`` stores the new tables ``detections`` and ``changes`` and returns them as stored.
    """
    changed = _changed(clean, batch)
    stays = clean.join(changed.filter("change = 'out'"), "event_id", "left_anti")
    after = keep(stays.select(*CLEAN_COLUMNS).unionByName(changed.filter("change = 'in'").drop("change")), "detections")

    # changed detections come once more, to mark the segments that they touch
    marked = after.withColumn("change", F.lit(None).cast("string")).unionByName(changed)
    touched = stitching.with_segments(marked, params, having=F.col("change").isNotNull())
    near = _keep(touched.select(*CLEAN_COLUMNS, "change"), "touched-segments")
    sweeps = _keep(stitching.sweep_times(after, params), "sweep-times")
    again = stitching.matched_journeys(near.filter("change is null").drop("change"), params)
    closed = stitching.with_close_reasons(again, sweeps, params)
    matched = stitching.journey_table(closed.withColumn("journey_id", F.lit(None).cast("string"))).select(*STORED_COLUMNS)

    entries = near.filter("event_type = 'entry'").select(F.col("event_id").alias("journey_key"))
    old = journeys.join(entries, "journey_key", "left_semi")
    both = old.alias("old").join(matched.alias("new"), F.col("old.journey_key") == F.col("new.journey_key"), "full")
    change = F.when(F.col("old.journey_key").isNull(), "new").when(F.col("new.journey_key").isNull(), "removed")
    change = change.when(_differs("old", "new", STORED_COLUMNS), "changed")
    value = lambda c: F.when(F.col("new.journey_key").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c)
    rematched = both.select(change.alias("change"), *map(value, STORED_COLUMNS)).filter("change is not null")

    # journeys elsewhere that no exit closed: idle for too long at the latest sweep, or not
    waiting = journeys.filter("not completed").join(entries, "journey_key", "left_anti")
    waiting = waiting.withColumnRenamed("close_reason", "last_reason").withColumns(
        {"has_exit": F.lit(False), "last_us": F.unix_micros("exit_ts")}
    )
    moved_on = stitching.with_close_reasons(waiting, sweeps, params).filter("close_reason <> last_reason")
    changes = keep(rematched.unionByName(moved_on.select(F.lit("changed").alias("change"), *STORED_COLUMNS)), "changes")

    kept = journeys.join(changes.select("journey_key"), "journey_key", "left_anti")
    return Folded(after, kept.unionByName(changes.filter("change <> 'removed'").drop("change")), changes)


def nightly_update(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Fold the detections of the last ``hours`` into the journeys of those before, store both, and return the changes."""
    raw = tables.read_detections(configure(spark), data_dir)
    end = raw.agg(F.max("received_at").alias("end")).select((F.col("end") - F.expr(f"interval {int(hours)} hours")).alias("end"))
    start = F.lit(end.first()["end"])
    clean = _keep(clean_detections(raw.filter(F.col("received_at") <= start)), "stored-detections")
    journeys = _keep(stored_journeys(clean), "stored-journeys")

    def write(folder: RunFolder) -> None:
        def keep(df: DataFrame, name: str) -> DataFrame:
            return spark.read.parquet(folder.write_parquet(df, name))

        folded = fold_in(clean, journeys, raw.filter(F.col("received_at") > start), keep=keep)
        folder.write_parquet(folded.journeys, "journeys")

    return spark.read.parquet(replace_outputs(spark, "nightly_update", write)("changes"))
