"""Report prompts and report audits.

A report belongs to the scope (store, week) it was written for. Audits compare its
text with that scope's metrics document and insights:

- numeric precision: every number in the text should lie within max(1, 1% of the
  number) of some numeric value of the metrics document;
- grounding: known zones named in the text pass, unknown zone-like tokens fail, and
  insight evidence values (> 10) found in the text pass.

Reports are joined to per-scope arrays (metric values, known zones, evidence), so
each audit is a per-row expression over small arrays; no report text is split
across rows except to list its numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import NUMBER_PATTERN, ascii_digits, fixed_text, round_half_even
from footfall.functions.text import WORD_CHAR

SCOPE = ["store_id", "week_start"]
EVIDENCE_NUMBERS = ["hour", "journeys", "avg_dwell_s", "weekly_avg", "share_pct", "delta_pp", "count"]
SLOT = "{{DATA}}"


def latest_reports(reports: DataFrame) -> DataFrame:
    """Newest report per (store, week, variant): greatest created_at, then greatest report_id.

    A newest report with null or empty text is kept. Aggregated with ``max_by`` so
    rewrites collapse map-side.
    """
    row = F.struct("report_id", "created_at", "text")
    best = reports.groupBy("store_id", "week_start", "variant").agg(
        F.max_by(row, F.struct("created_at", "report_id")).alias("r")
    )
    return best.select(
        F.col("r.report_id").alias("report_id"), "store_id", "week_start", "variant",
        F.col("r.created_at").alias("created_at"), F.col("r.text").alias("text"),
    )


LATEST_REPORTS_SQL = """
SELECT report_id, store_id, week_start, variant, created_at, text
FROM reports
QUALIFY row_number() OVER (
  PARTITION BY store_id, week_start, variant ORDER BY created_at DESC, report_id DESC
) = 1
"""


def number_tokens(text: F.Column) -> F.Column:
    """All numbers in a text, left to right, as strings (null text gives null)."""
    return F.regexp_extract_all(text, F.lit(NUMBER_PATTERN), F.lit(0))


def number_value(token: F.Column) -> F.Column:
    """Decimal value of a number token; Unicode decimal digits count as their ASCII digit."""
    return ascii_digits(token).cast("double")


def extract_numbers(reports: DataFrame) -> DataFrame:
    """One row per number written in each report, in order, repeats kept."""
    tokens = reports.select("report_id", F.posexplode(number_tokens(F.col("text"))).alias("position", "token"))
    return tokens.select(
        "report_id", F.col("position").cast("int").alias("position"), "token", number_value(F.col("token")).alias("value")
    )


def _numeric_leaves() -> F.Column:
    """Every numeric leaf of a metrics document row, as an array of doubles (nulls dropped)."""
    c = F.col
    scalars = F.array(
        c("period.days").cast("double"),
        c("volume.total_events").cast("double"),
        c("volume.total_journeys").cast("double"),
        c("volume.completed_journeys").cast("double"),
        c("volume.completion_rate").cast("double"),
    )

    def leaves(list_name: str, fields: list[str]) -> F.Column:
        return F.flatten(
            F.transform(F.col(list_name), lambda e: F.array(*[e[f].cast("double") for f in fields]))
        )

    parts = F.concat(
        scalars,
        leaves("by_day", ["journeys", "avg_duration_s", "peak_hour"]),
        leaves("by_hour", ["hour", "journey_count"]),
        leaves("by_zone", ["entries", "avg_dwell_s", "share_pct"]),
        leaves("by_demographic", ["journeys", "avg_duration_s"]),
        leaves("top_sequences", ["count"]),
    )
    return F.filter(parts, lambda x: x.isNotNull())


def metric_value_sets(metrics: DataFrame) -> DataFrame:
    """Per scope, the distinct numeric values of its metrics document, each rounded to 4 dp."""
    rounded = F.transform(_numeric_leaves(), lambda x: round_half_even(x, 4))
    return metrics.select(*SCOPE, F.array_distinct(rounded).alias("metric_values"))


def metric_values(metrics: DataFrame) -> DataFrame:
    """One row per scope and distinct numeric value of its metrics document (4 dp)."""
    return metric_value_sets(metrics).select(*SCOPE, F.explode("metric_values").alias("value"))


def _supported(number: F.Column, values: F.Column) -> F.Column:
    """Whether some value is within 1 or 1% of the number, whichever is more."""
    tol = F.greatest(F.lit(1.0), F.abs(number) * F.lit(0.01))
    return F.exists(values, lambda v: F.abs(number - v) <= tol)


def _verified_count(numbers: F.Column, values: F.Column) -> F.Column:
    return F.size(F.filter(numbers, lambda n: _supported(n, values))).cast("long")


def _pct_or_100(verified: F.Column, total: F.Column) -> F.Column:
    return F.when(total > 0, round_half_even(verified / total * F.lit(100.0), 2)).otherwise(F.lit(100.0))


def numeric_precision(reports: DataFrame, metrics: DataFrame) -> DataFrame:
    """Share of each report's numbers within max(1, 1%) of a value of its scope's metrics.

    100.0 with zero counts when the text has no numbers; null counts and
    ``skipped`` when the text is null. A scope without metrics has no values.
    """
    values = metric_value_sets(metrics)
    r = reports.join(values, SCOPE, "left").withColumn(
        "metric_values", F.coalesce(F.col("metric_values"), F.array().cast("array<double>"))
    )
    nums = F.transform(number_tokens(F.col("text")), number_value)
    r = r.withColumn("nums", nums)
    total = F.size("nums").cast("long")
    verified = _verified_count(F.col("nums"), F.col("metric_values"))
    null_text = F.col("text").isNull()
    return r.select(
        "report_id",
        F.when(~null_text, verified).alias("verified_numbers"),
        F.when(~null_text, total).alias("total_numbers"),
        F.when(~null_text, _pct_or_100(verified, total)).alias("pct"),
        null_text.alias("skipped"),
    )


def _nearest(number: F.Column, values: F.Column) -> F.Column:
    """The value closest to a number, compared as decimals, ties to the smaller; null without values."""
    as_decimal = number.try_cast("decimal(38,10)")
    distances = F.transform(
        values, lambda v: F.struct(F.abs(v.try_cast("decimal(38,10)") - as_decimal).alias("away"), v.alias("value"))
    )
    # a number too long for a decimal is beyond every value
    return F.when(as_decimal.isNull(), F.array_max(values)).otherwise(F.array_min(distances)["value"])


def unsupported_numbers(reports: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every number of a report that its scope's metrics don't support, with its line and the nearest metric.

    The counterpart of :func:`numeric_precision`: a report has as many rows as numbers that
    aren't verified. ``position`` counts all numbers of the text from 0, ``line`` its lines
    from 1. Lines end at a line feed only, and no number goes across one.
    """
    lines = F.transform(
        F.split("text", "\n", -1),
        lambda text, k: F.transform(
            number_tokens(text), lambda t: F.struct(t.alias("token"), (k + 1).cast("int").alias("line"), text.alias("line_text"))
        ),
    )
    numbers = reports.filter(F.col("text").isNotNull()).select("report_id", *SCOPE, F.posexplode(F.flatten(lines)).alias("position", "n"))
    numbers = numbers.select("report_id", *SCOPE, F.col("position").cast("int").alias("position"), "n.*")
    numbers = numbers.withColumn("value", number_value(F.col("token"))).join(metric_value_sets(metrics), SCOPE, "left")
    values = F.coalesce("metric_values", F.array().cast("array<double>"))
    return numbers.filter(~_supported(F.col("value"), values)).select(
        "report_id", "position", "token", "value", "line", "line_text", _nearest(F.col("value"), values).alias("nearest_value")
    )


def known_zone_sets(metrics: DataFrame) -> DataFrame:
    """Per scope: known zones (by_zone ids) and the zone-token pattern built from their prefixes."""
    zones = F.transform(F.col("by_zone"), lambda z: z["zone_id"])
    prefixes = F.array_distinct(
        F.filter(F.transform(zones, lambda z: F.regexp_extract(z, r"^[A-Za-z_]+", 0)), lambda p: p != "")
    )
    pattern = F.when(
        F.size(prefixes) > 0,
        F.concat(
            F.lit(f"(?<!{WORD_CHAR})(?:"),
            F.array_join(prefixes, "|"),
            F.lit(f")[A-Za-z0-9_]+(?!{WORD_CHAR})"),
        ),
    )
    return metrics.select(*SCOPE, zones.alias("known_zones"), pattern.alias("zone_pattern"))


def zone_mentions(reports: DataFrame, metrics: DataFrame) -> DataFrame:
    """Pass rows for known zones found in the text (case-sensitive substring), failure rows for
    distinct zone-like tokens that are not known zones."""
    z = reports.filter(F.col("text").isNotNull()).join(known_zone_sets(metrics), SCOPE, "inner")
    passes = z.select(
        "report_id", F.explode(F.filter("known_zones", lambda k: F.col("text").contains(k))).alias("token")
    ).withColumn("passed", F.lit(True))
    tokens = F.array_distinct(F.regexp_extract_all(F.col("text"), F.col("zone_pattern"), F.lit(0)))
    fails = z.filter(F.col("zone_pattern").isNotNull()).select(
        "report_id", F.explode(F.array_except(tokens, F.col("known_zones"))).alias("token")
    ).withColumn("passed", F.lit(False))
    return passes.unionByName(fails)


def evidence_texts(insights: DataFrame) -> DataFrame:
    """Per insight, each numeric evidence value above 10 as it would be written:
    integer digits when whole, else one decimal."""
    stacked = F.array(
        *[F.struct(F.lit(f).alias("field"), F.col(f"evidence.{f}").cast("double").alias("v")) for f in EVIDENCE_NUMBERS]
    )
    e = insights.select(*SCOPE, F.col("id").alias("insight_id"), F.inline(stacked))
    e = e.filter(F.col("v").isNotNull() & (F.col("v") > 10))
    text = F.when(F.col("v") == F.floor("v"), F.col("v").cast("decimal(38,0)").cast("string")).otherwise(
        fixed_text(F.col("v"), 1)
    )
    return e.select(*SCOPE, "insight_id", "field", text.alias("value_text"))


def evidence_mentions(reports: DataFrame, insights: DataFrame) -> DataFrame:
    """Insight evidence values each report states (substring match), one row per value found."""
    r = reports.filter(F.col("text").isNotNull()).select("report_id", *SCOPE, "text")
    e = r.join(evidence_texts(insights), SCOPE, "inner")
    return e.filter(F.col("text").contains(F.col("value_text"))).select(
        "report_id", "insight_id", "field", "value_text"
    )


def grounding(reports: DataFrame, metrics: DataFrame, insights: DataFrame) -> DataFrame:
    """Share of each report's checkable claims (zone names, evidence values) that pass."""
    checks = zone_mentions(reports, metrics).select("report_id", "passed").unionByName(
        evidence_mentions(reports, insights).select("report_id", F.lit(True).alias("passed"))
    )
    counts = checks.groupBy("report_id").agg(
        F.count_if("passed").alias("verified_claims"), F.count(F.lit(1)).alias("total_claims")
    )
    g = reports.select("report_id", "text").join(counts, "report_id", "left")
    null_text = F.col("text").isNull()
    verified = F.coalesce(F.col("verified_claims"), F.lit(0).cast("long"))
    total = F.coalesce(F.col("total_claims"), F.lit(0).cast("long"))
    return g.select(
        "report_id",
        F.when(~null_text, verified).alias("verified_claims"),
        F.when(~null_text, total).alias("total_claims"),
        F.when(~null_text, _pct_or_100(verified, total)).alias("pct"),
        null_text.alias("skipped"),
    )


def audit_reports(reports: DataFrame, metrics: DataFrame, insights: DataFrame) -> DataFrame:
    """Numeric precision and grounding of every report, side by side."""
    base = reports.select("report_id", "store_id", "week_start", "variant")
    p = numeric_precision(reports, metrics).select(
        "report_id", "verified_numbers", "total_numbers", F.col("pct").alias("precision_pct"), "skipped"
    )
    g = grounding(reports, metrics, insights).select(
        "report_id", "verified_claims", "total_claims", F.col("pct").alias("grounding_pct")
    )
    return base.join(p, "report_id").join(g, "report_id").select(
        "report_id", "store_id", "week_start", "variant", "verified_numbers", "total_numbers", "precision_pct",
        "verified_claims", "total_claims", "grounding_pct", "skipped",
    )


def variant_audit_summary(reports: DataFrame, metrics: DataFrame, insights: DataFrame) -> DataFrame:
    """Per prompt variant: newest reports, how many were skipped, mean precision and grounding."""
    latest = latest_reports(reports)
    a = audit_reports(latest, metrics, insights)
    return a.groupBy("variant").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if("skipped").alias("skipped"),
        F.avg(F.when(~F.col("skipped"), F.col("precision_pct"))).alias("mean_precision_pct"),
        F.avg(F.when(~F.col("skipped"), F.col("grounding_pct"))).alias("mean_grounding_pct"),
    )


def prompt_data(metrics: DataFrame, insights: DataFrame) -> DataFrame:
    """Per scope, the JSON handed to a text generator: the metrics document and the
    insights in id order (null evidence fields omitted). Raw detections never appear."""
    found = insights.groupBy(*SCOPE).agg(
        F.array_sort(
            F.collect_list(F.struct("id", "type", "headline", "evidence", "metric_refs", "confidence"))
        ).alias("insights")
    )
    doc = metrics.join(found, SCOPE, "left")
    insights_col = F.coalesce(F.col("insights"), F.array().cast(found.schema["insights"].dataType))
    payload = F.struct(
        F.struct("period", "volume", "by_day", "by_hour", "by_zone", "by_demographic", "top_sequences").alias("metrics"),
        insights_col.alias("insights"),
    )
    return doc.select(*SCOPE, F.to_json(payload, {"ignoreNullFields": "true"}).alias("data_json"))


# Templates are prompt texts, one per variant; up to this many are sent whole to every task.
BROADCAST_TEMPLATES_MAX = 1000


def prepare_report_prompts(metrics: DataFrame, insights: DataFrame, templates: DataFrame) -> DataFrame:
    """Every template filled with each scope's data: every exact '{{DATA}}' is replaced.

    The output has one row per scope and template by definition; both joins below
    are equi-joins whose sides are sized first, so no task ever pairs unbounded sides.

    - At most ``BROADCAST_TEMPLATES_MAX`` templates: each scope row is repeated once
      per variant (the distinct variant names, a list of proven size) and joined to
      the broadcast templates on ``variant``, so scopes are never shuffled.
    - More: templates are spread over ``ceil(n / BROADCAST_TEMPLATES_MAX)`` hash
      buckets of their variant; each scope row is repeated once per bucket and
      joined on the bucket number, a shuffle join in which every template row meets
      every scope exactly once.
    """
    data = prompt_data(metrics, insights)
    small = templates.limit(BROADCAST_TEMPLATES_MAX + 1).count() <= BROADCAST_TEMPLATES_MAX
    if small:
        variants = sorted({r["variant"] for r in templates.select("variant").collect()})
        per_variant = data.withColumn("variant", F.explode(F.array(*[F.lit(v) for v in variants]).cast("array<string>")))
        filled = per_variant.join(F.broadcast(templates), "variant")
    else:
        buckets = -(-templates.count() // BROADCAST_TEMPLATES_MAX)
        bucket = F.pmod(F.xxhash64("variant"), F.lit(buckets))
        per_bucket = data.withColumn("template_bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)).cast("array<long>")))
        filled = per_bucket.join(templates.withColumn("template_bucket", bucket), "template_bucket")
    return filled.select(
        *SCOPE, "variant", "data_json", F.replace(F.col("template"), F.lit(SLOT), F.col("data_json")).alias("prompt")
    )
