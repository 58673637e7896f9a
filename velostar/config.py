"""Project parameters, in one frozen dataclass.

Every operator that depends on a business rule takes a ``Config``; the defaults are
the scheme's published rules (calendar span, duration cap, retirement limits and the
thresholds used by the analyses).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class Config:
    # Calendar dimension span, both ends included.
    calendar_start: date = date(2015, 1, 1)
    calendar_end: date = date(2023, 1, 15)
    # Rentals longer than this many seconds are "anomalous" unless they end at a workshop.
    duration_cap_sec: int = 86_400
    # A bike is over the retirement threshold above either limit.
    retirement_rentals: int = 5_000
    retirement_hours: int = 2_000
    # Lifetime |imbalance %| above this marks a structurally imbalanced station.
    imbalance_pct_limit: int = 10
    # Month-over-month relative change of the mean duration that raises an alert.
    duration_alert_ratio: float = 0.15
    # End-station names containing this word (any case) are workshop returns.
    workshop_word: str = "workshop"
    # Rolling band over monthly rentals.
    band_window: int = 12
    band_min_periods: int = 6
    band_k: float = 3.0
    histogram_bins: int = 80
    top_n: int = 15
    page_size: int = 50
    maintenance_ceiling: int = 2_000
    # Dimensions up to this many rows are broadcast; larger ones are shuffle-joined.
    broadcast_row_limit: int = 2_000_000
    # "exact" uses the lower median; "approx" uses a quantile sketch.
    median_mode: str = "exact"
    median_accuracy: int = 1_000
    extra: dict = field(default_factory=dict, compare=False)

    def __post_init__(self) -> None:
        if self.calendar_start > self.calendar_end:
            raise ValueError("calendar_start must not be after calendar_end")
        if self.median_mode not in ("exact", "approx"):
            raise ValueError("median_mode must be 'exact' or 'approx'")


DEFAULT = Config()
