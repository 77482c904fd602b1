"""Shares of a group total and changes against the previous period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from gridlens.functions.expressions import safe_divide


def group_total(value: str, by: Sequence[str]) -> Column:
    """Sum of ``value`` over the rows sharing ``by``, beside each row.

    Used on rows that are already aggregated (one per month and entity), so a
    window partition is one month's handful of rows, never a raw hot key.
    """
    return F.sum(value).over(Window.partitionBy(*by))


def previous_value(value: str, order: str) -> Column:
    """``value`` of the previous row by ``order``; null on the first row.

    The window is unpartitioned: it is meant for series with one row per
    month, whose length is bounded by the calendar, not by the data volume.
    """
    return F.lag(value).over(Window.orderBy(order))


def period_change(value: str, order: str) -> Column:
    return F.col(value) - previous_value(value, order)


def period_relative_change(value: str, order: str) -> Column:
    prev = previous_value(value, order)
    return safe_divide(F.col(value) - prev, prev)
