"""Monitor settings, status labels and the audit-log schema.

A monitored table is any table with a date column, a dimension column and a
numeric measure.  ``MonitorSpec`` names those columns and carries the rules
the checks apply; every operator in the package takes one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The ten ad platforms the paid-media monitor keeps, matched exactly.
DEFAULT_PLATFORMS = (
    "facebook",
    "twitter",
    "youtube",
    "google_ads",
    "tiktok",
    "pinterest",
    "bing",
    "amazon",
    "twitch",
    "dv",
)

# Status labels, in the order the status rule tests them.
ZERO = "ZERO"
NEGATIVE = "NEGATIVE"
DROP = "DROP"
SPIKE = "SPIKE"
OK = "OK"
STATUSES = (ZERO, NEGATIVE, DROP, SPIKE, OK)

# Completeness labels.
COMPLETE = "OK"
INCOMPLETE = "ERROR"

LOG_KEY = ("day", "dataset", "table_name", "dimension")

LOG_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("prev_total", T.DoubleType()),
        T.StructField("pct_change", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("missing_count", T.IntegerType()),
        T.StructField("completeness_status", T.StringType()),
        T.StructField("missing_dates", T.ArrayType(T.StringType())),
        T.StructField("created_at", T.TimestampType()),
    ]
)
LOG_COLUMNS = tuple(f.name for f in LOG_SCHEMA.fields)

METRIC_COLUMNS = (
    "day",
    "dataset",
    "table_name",
    "dimension",
    "total",
    "prev_total",
    "pct_change",
    "status",
)

COMPLETENESS_COLUMNS = (
    "day",
    "dataset",
    "table_name",
    "missing_count",
    "completeness_status",
    "missing_dates",
)


@dataclass(frozen=True)
class MonitorSpec:
    """What to monitor and how to assess it.

    ``allowed`` keeps dimension values by exact match; ``None`` keeps every
    non-null value.  ``lookback_days`` widens the gap check before the start
    of a run.  A total below ``drop_ratio`` times the previous one is a drop,
    above ``spike_ratio`` times it a spike.  ``timezone`` decides which
    calendar day is "yesterday" for a scheduled run.  ``exact_sums`` sums the
    measure exactly in decimal (totals independent of partitioning, about
    three times the aggregation CPU); ``False`` uses a plain double sum.
    """

    dataset: str
    table_name: str
    date_col: str
    dimension_col: str
    measure_col: str
    allowed: tuple[str, ...] | None = None
    lookback_days: int = 30
    drop_ratio: float = 0.05
    spike_ratio: float = 1.5
    timezone: str = "America/Sao_Paulo"
    exact_sums: bool = True

    def __post_init__(self):
        if self.lookback_days < 0:
            raise ValueError("lookback_days must be >= 0")
        if self.allowed is not None and not isinstance(self.allowed, tuple):
            object.__setattr__(self, "allowed", tuple(self.allowed))


def ad_spend_spec(dataset: str = "media_gold", table_name: str = "ad_spend") -> MonitorSpec:
    """Settings of the paid-media spend monitor over the consolidated table."""
    return MonitorSpec(
        dataset=dataset,
        table_name=table_name,
        date_col="spend_date",
        dimension_col="platform",
        measure_col="cost",
        allowed=DEFAULT_PLATFORMS,
    )


def export_feed_spec(dataset: str = "media_raw", table_name: str = "spend_export") -> MonitorSpec:
    """Settings of the monitor over the typed export feed (no allow-list)."""
    return MonitorSpec(
        dataset=dataset,
        table_name=table_name,
        date_col="day",
        dimension_col="platform",
        measure_col="cost",
        allowed=None,
        lookback_days=7,
    )
