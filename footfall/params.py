"""Job parameters as frozen dataclasses, used as literal values in plans."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class StitchParams:
    """Rules of journey reconstruction.

    linger_s: largest gap a non-exit event may have to the journey it joins.
    exit_s: largest gap an exit may have to the journey it closes.
    stale_s: idle time after which a periodic sweep closes a journey as stale.
    sweep_every: a store sweeps after every event whose 0-based index is a multiple of this.
    low_ratio, medium_gap_s: confidence is low above low_ratio x linger_s, medium from medium_gap_s.
    segment_slot_s: time slot used to cut buckets into independently matched
        segments; at least max(linger_s, exit_s). Smaller slots give smaller
        segments and a larger per-slot table.
    id_slot_s: time slot used to number journeys globally without one big sort.
    """

    linger_s: float = 600.0
    exit_s: float = 1200.0
    stale_s: float = 1800.0
    sweep_every: int = 500
    low_ratio: float = 0.8
    medium_gap_s: float = 300.0
    segment_slot_s: float = 1200.0
    id_slot_s: float = 60.0

    def __post_init__(self) -> None:
        widest = max(self.linger_s, self.exit_s)
        if self.stale_s < widest:
            raise ValueError(
                "stale_s must be at least max(linger_s, exit_s); otherwise a sweep could change matches"
            )
        if self.segment_slot_s < widest:
            raise ValueError("segment_slot_s must be at least max(linger_s, exit_s)")
        if self.sweep_every < 1:
            raise ValueError("sweep_every must be positive")

    @property
    def widest_s(self) -> float:
        return max(self.linger_s, self.exit_s)

    def with_linger(self, linger_s: float) -> "StitchParams":
        return StitchParams(
            linger_s=linger_s,
            exit_s=self.exit_s,
            stale_s=self.stale_s,
            sweep_every=self.sweep_every,
            low_ratio=self.low_ratio,
            medium_gap_s=self.medium_gap_s,
            segment_slot_s=max(self.segment_slot_s, linger_s, self.exit_s),
            id_slot_s=self.id_slot_s,
        )


@dataclass(frozen=True)
class InsightParams:
    """Thresholds of the insight rules."""

    peak_hour_multiplier: float = 2.0
    demographic_skew_pp: float = 15.0
    bounce_dwell_max_s: float = 30.0
    top_sequences_n: int = 10


@dataclass(frozen=True)
class QualityParams:
    """Journey quality scoring.

    zone_entry, zone_checkout: fixed endpoints for every store; None means use the
        store's configured zone, else infer the most common one.
    """

    zone_entry: str | None = None
    zone_checkout: str | None = None
    anomaly_min_events: int = 2
    anomaly_gap_ratio: float = 0.9


@dataclass(frozen=True)
class SweepParams:
    """Linger windows for the threshold sensitivity sweep."""

    linger_windows: tuple[int, ...] = (300, 600, 900)
    base_linger: int = 600
