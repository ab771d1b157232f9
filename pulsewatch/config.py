"""Source specifications, thresholds and defaults shared by the operators."""

from __future__ import annotations

from dataclasses import dataclass

# Report time of the bundled example tables; every job takes ``as_of`` explicitly
# and only falls back to this when the caller gives none.
DEFAULT_AS_OF = "2024-05-08 00:00:00"

# Series identity: one time series per (source, key).
SERIES_COLS = ("source", "key")


@dataclass(frozen=True)
class SourceSpec:
    """How one event source maps onto the silver row shape."""

    name: str
    key_field: str
    value_field: str
    metric_name: str
    lower: float
    upper: float
    lower_inclusive: bool
    attribute_fields: tuple[str, ...]
    range_check: str
    contamination: float

    @property
    def missing_key_reason(self) -> str:
        return f"missing_{self.key_field}"

    @property
    def missing_value_reason(self) -> str:
        return f"missing_{self.value_field}"

    @property
    def out_of_range_reason(self) -> str:
        return f"{self.value_field}_out_of_range"


# Stock ticks: key is the symbol, value the price, valid in (0, 5000].
STOCK = SourceSpec(
    name="stock",
    key_field="symbol",
    value_field="price",
    metric_name="price",
    lower=0.0,
    upper=5000.0,
    lower_inclusive=False,
    attribute_fields=("volume", "injected_anomaly", "injected_anomaly_type"),
    range_check="stock_price_range",
    contamination=0.01,
)

# Social mentions: key is the topic, value the mention count, valid in [0, 100000].
SOCIAL = SourceSpec(
    name="social",
    key_field="topic",
    value_field="mentions",
    metric_name="mentions",
    lower=0.0,
    upper=100000.0,
    lower_inclusive=True,
    attribute_fields=("sentiment", "engagement", "injected_anomaly", "injected_anomaly_type"),
    range_check="social_mentions_range",
    contamination=0.02,
)

SOURCES: tuple[SourceSpec, ...] = (STOCK, SOCIAL)

# Detector method labels stored with alerts and evaluation rows.
METHOD_EWMA = "EWMA_Z"
METHOD_IFOREST = "IFOR"
METHOD_ALL = "ALL"
DETECTOR_METHODS = (METHOD_EWMA, METHOD_IFOREST, METHOD_ALL)

# DQ rate thresholds: (warn, fail), a rate at or above the bound reaching that status.
DQ_NULL_RATE = (0.01, 0.05)
DQ_DUPLICATE_RATE = (0.005, 0.02)
DQ_LATE_RATE = (0.02, 0.10)
DQ_RANGE_RATE = (0.001, 0.01)
DQ_LATE_SECONDS = 30
DQ_MAX_KEYS = 200

# Reconciliation thresholds in percent.
RECON_WARN_PCT = 1.0
RECON_FAIL_PCT = 5.0
