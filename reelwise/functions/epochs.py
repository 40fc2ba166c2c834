"""Convert epoch seconds to UTC dates and timestamps. Values outside the years 1 to 9999 become null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, when, year

# 0001-01-01 00:00:00 and 9999-12-31 23:59:59 in epoch seconds.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799
SECONDS_PER_DAY = 86_400


def is_valid_epoch(seconds: str) -> Column:
    """Check that epoch seconds are in range, to catch values such as millisecond timestamps."""
    return expr(f"{seconds} BETWEEN {MIN_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS}")


def _utc_date(seconds: str) -> Column:
    return when(
        is_valid_epoch(seconds),
        expr(f"date_from_unix_date(int(floor({seconds} / {SECONDS_PER_DAY})))"),
    )


def utc_year(seconds: str) -> Column:
    return year(_utc_date(seconds))


def format_utc_date(seconds: str) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd`` in UTC."""
    return _utc_date(seconds).cast("string")


def format_utc_timestamp(seconds: str) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    timestamp_expr = (
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '1' SECOND * {seconds}"
    )
    return when(is_valid_epoch(seconds), expr(f"string({timestamp_expr})"))


def period_start(seconds: Column, period_seconds: int) -> Column:
    """Round ``seconds`` down to a multiple of ``period_seconds``."""
    return seconds - pmod(seconds, lit(period_seconds))
