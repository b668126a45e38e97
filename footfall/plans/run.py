"""One analysis run over a data folder: every table the jobs produce, defined once.

``FootfallRun`` reads the input tables from ``data_dir`` and defines clean
detections, journeys, metrics, insights and audits lazily. Tables that many
outputs reuse are written once as Parquet into the shared folder named by
``spark.checkpoint.dir`` and read back: clean detections (read by matching, the
sweep times and the journey numbering) and, with ``materialize``, the journeys.
Writing cuts their lineage, so a lost executor recomputes from the written table
rather than from the raw feed, and readers prune columns and push filters into
the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import cleaning, insights, metrics, quality, reports, stitching
from footfall.params import InsightParams, QualityParams, StitchParams, SweepParams
from footfall.schemas import JOURNEY_COLUMNS
from footfall.session import configure, scratch_path
from footfall.sources import tables

# Shuffled visits and journeys take many times their compressed size in memory, so a task reads little of them.
TASK_BYTES = "16m"


class FootfallRun:
    """Lazily defined outputs of the weekly pipeline for all stores in ``data_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        stitch_params: StitchParams = StitchParams(),
        insight_params: InsightParams = InsightParams(),
        quality_params: QualityParams = QualityParams(),
        sweep_params: SweepParams = SweepParams(),
        by: tuple[str, ...] = ("store_id",),
        materialize: bool = True,
        keep_clean: bool = True,
        share_sweep: bool = False,
        share_metrics: bool = False,
    ) -> None:
        self.spark = configure(spark)
        self.spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES)
        self.data_dir = data_dir
        self.stitch_params = stitch_params
        self.insight_params = insight_params
        self.quality_params = quality_params
        self.sweep_params = sweep_params
        self.by = tuple(by)
        self.materialize = materialize
        self.keep_clean = keep_clean
        self.share_sweep = share_sweep
        self.share_metrics = share_metrics

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once below the shared work folder and read it back."""
        path = scratch_path(self.spark, name)
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    # inputs
    @cached_property
    def raw_detections(self) -> DataFrame:
        return tables.read_detections(self.spark, self.data_dir)

    @cached_property
    def stores(self) -> DataFrame:
        return tables.read_stores(self.spark, self.data_dir)

    @cached_property
    def reports(self) -> DataFrame:
        return tables.read_reports(self.spark, self.data_dir)

    @cached_property
    def templates(self) -> DataFrame:
        return tables.read_templates(self.spark, self.data_dir)

    @cached_property
    def raw_past_journeys(self) -> DataFrame:
        return tables.read_past_journeys(self.spark, self.data_dir)

    # cleaning and stitching
    @cached_property
    def clean_lazy(self) -> DataFrame:
        """Clean detections as a plan over the raw feed, for single-use readers."""
        return cleaning.clean_detections(self.raw_detections)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean detections for readers that use them several times."""
        return self._keep(self.clean_lazy, "clean-detections") if self.keep_clean else self.clean_lazy

    @cached_property
    def stitched(self) -> stitching.Stitched:
        return stitching.stitch(self.clean, self.stitch_params, self.by)

    @cached_property
    def swept_journeys(self) -> DataFrame:
        """Journeys of the base and every swept linger window from one stitching job, written once.

        Journey ids depend only on the entry, so each window's journeys carry the
        same ids; the base window's slice is the journeys table.
        """
        windows = sorted({float(w) for w in self.sweep_params.linger_windows} | {float(self.stitch_params.linger_s)})
        journeys = stitching.stitch(self.clean, self.stitch_params, self.by, lingers=windows).journeys
        return self._keep(journeys, "swept-journeys")

    @cached_property
    def journeys_full(self) -> DataFrame:
        """Journeys with helper columns (journey_key, week_start, congested, ...).

        With ``share_sweep`` they are the base window's slice of :attr:`swept_journeys`.
        """
        if self.share_sweep:
            return self.swept_journeys.filter(F.col("linger_window") == float(self.stitch_params.linger_s))
        journeys = self.stitched.journeys
        return self._keep(journeys, "journeys") if self.materialize else journeys

    @property
    def assignments(self) -> DataFrame:
        return self.stitched.assignments

    @property
    def journeys(self) -> DataFrame:
        return self.journeys_full.select(*JOURNEY_COLUMNS)

    # metrics
    def _metrics_table(self, df: DataFrame, name: str) -> DataFrame:
        """With ``share_metrics``, tables that both insights and metrics documents read are written once."""
        return self._keep(df, name) if self.share_metrics else df

    @cached_property
    def by_hour(self) -> DataFrame:
        return self._metrics_table(metrics.by_hour(self.journeys_full, self.by), "by-hour")

    @cached_property
    def by_zone(self) -> DataFrame:
        return self._metrics_table(metrics.by_zone(self.clean_lazy if not self.materialize else self.clean, self.by), "by-zone")

    @cached_property
    def by_demographic(self) -> DataFrame:
        return self._metrics_table(metrics.by_demographic(self.journeys_full, self.by), "by-demographic")

    @cached_property
    def top_sequences(self) -> DataFrame:
        top = metrics.top_sequences(self.journeys_full, self.by, self.insight_params.top_sequences_n)
        return self._metrics_table(top, "top-sequences")

    @cached_property
    def metrics_document(self) -> DataFrame:
        names = ("by_hour", "by_zone", "by_demographic", "top_sequences") if self.share_metrics else ()
        ready = {name: getattr(self, name) for name in names}
        return metrics.metrics_document(self.clean, self.journeys_full, self.by, self.insight_params.top_sequences_n, ready)

    @cached_property
    def insights(self) -> DataFrame:
        return insights.detect_insights(
            self.by_hour, self.by_zone, self.by_demographic, self.top_sequences, self.by, self.insight_params
        )

    # quality
    @cached_property
    def endpoints(self) -> DataFrame:
        return quality.infer_endpoints(self.journeys_full, self.stores, self.by, self.quality_params)

    @cached_property
    def sensitivity(self) -> DataFrame:
        windows = [float(w) for w in self.sweep_params.linger_windows]
        if self.share_sweep:
            swept = self.swept_journeys.filter(F.col("linger_window").isin(windows))
        else:
            swept = stitching.stitch(self.clean, self.stitch_params, self.by, lingers=windows, number=False).journeys
        summary = quality.sensitivity_summary(swept, self.by, self.sweep_params)
        return self._keep(summary, "sensitivity") if self.materialize else summary

    # reports
    @cached_property
    def latest_reports(self) -> DataFrame:
        return reports.latest_reports(self.reports)

    def audit(self, which: DataFrame | None = None) -> DataFrame:
        """Audit scores of ``which`` reports (all reports by default)."""
        return reports.audit_reports(self.reports if which is None else which, self.metrics_document, self.insights)

    @cached_property
    def prompts(self) -> DataFrame:
        return reports.prepare_report_prompts(self.metrics_document, self.insights, self.templates)

    @cached_property
    def evaluation(self) -> DataFrame:
        """Per scope with journeys: the quality scores, the latest grounded report's audit, the sweep."""
        scope = metrics.scope_of(self.by)
        cons = quality.consistency(self.journeys_full, self.by)
        cov = quality.coverage(self.clean, self.journeys_full, self.by)
        comp = quality.completeness(self.journeys_full, self.endpoints, self.by)
        anom = quality.anomaly_rate(self.journeys_full, self.by, self.stitch_params, self.quality_params)
        grounded = self.latest_reports.filter(F.col("variant") == "grounded")
        aud = self.audit(grounded)
        sens = self.sensitivity.groupBy(*scope).agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        "linger_window", "total_journeys", "completed_journeys", "completion_rate",
                        "low_confidence_pct", "delta_journeys_vs_base",
                    )
                )
            ).alias("sensitivity")
        )
        out = cons.select(*scope, F.struct("consistent_journeys", "total_journeys", "pct").alias("consistency"))
        out = out.join(cov.select(*scope, F.struct("total_events", "events_assigned", "pct").alias("coverage")), scope, "left")
        out = out.join(
            comp.select(
                *scope,
                F.struct("complete_journeys", "total_journeys", "pct", "zone_entry", "zone_checkout").alias("completeness"),
            ),
            scope,
            "left",
        )
        out = out.join(
            anom.select(*scope, F.struct("anomalous_journeys", "total_journeys", "pct").alias("anomalies")), scope, "left"
        )
        out = out.join(
            aud.select(
                *scope,
                F.struct(
                    F.col("verified_numbers"), F.col("total_numbers"), F.col("precision_pct").alias("pct"), F.col("skipped")
                ).alias("numeric_precision"),
                F.struct(
                    F.col("verified_claims"), F.col("total_claims"), F.col("grounding_pct").alias("pct"), F.col("skipped")
                ).alias("grounding"),
            ),
            scope,
            "left",
        )
        out = out.join(sens, scope, "left")
        sens_type = sens.schema["sensitivity"].dataType
        return out.withColumn("sensitivity", F.coalesce(F.col("sensitivity"), F.array().cast(sens_type))).select(
            *scope, "consistency", "coverage", "completeness", "anomalies", "numeric_precision", "grounding", "sensitivity"
        )
