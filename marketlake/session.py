"""Session settings the library relies on."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession

# Audit time stamped on every built table unless the caller gives another.
DEFAULT_AS_OF = _dt.datetime(2018, 11, 1, 0, 0, 0)

_REQUIRED = {
    # Order and review times are exported as UTC text; every date taken
    # from a timestamp must be the UTC calendar day.
    "spark.sql.session.timeZone": "UTC",
}

_PREFERRED = {
    # Runtime re-planning: coalesces small shuffle partitions, turns a
    # sort-merge join into a broadcast only once the measured side is under
    # the broadcast threshold, and splits skewed join partitions (one seller
    # holds a large share of all items).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the UTC session zone and enable adaptive execution.

    Settings the cluster already chose explicitly (other than the zone)
    are left alone.
    """
    for key, value in _REQUIRED.items():
        spark.conf.set(key, value)
    for key, value in _PREFERRED.items():
        try:
            spark.conf.get(key)
        except Exception:
            spark.conf.set(key, value)
        else:
            if spark.conf.get(key) in (None, ""):
                spark.conf.set(key, value)
    return spark


def as_of_timestamp(as_of) -> _dt.datetime:
    """Normalise an ``as_of`` argument (datetime, date or ISO text)."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, _dt.datetime):
        return as_of.replace(tzinfo=None)
    if isinstance(as_of, _dt.date):
        return _dt.datetime(as_of.year, as_of.month, as_of.day)
    return _dt.datetime.fromisoformat(str(as_of)).replace(tzinfo=None)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    if value:
        return value
    try:
        value = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        value = None
    return value or None
