"""Scalar column functions.

Every function returns a ``Column`` built from built-in Spark expressions, so
it stays inside whole-stage code generation.  None of them depends on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Queue ids of ranked games on the classic map (solo/duo and flex).
RANKED_QUEUES = (420, 440)

# Leading or trailing Unicode white space (tab, no-break and ideographic
# space included); (?U) makes \s follow the Unicode White_Space property.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(c: Column | str) -> Column:
    """Trim leading/trailing Unicode white space and lower-case; inner spaces kept."""
    return F.lower(F.regexp_replace(_col(c), _EDGE_SPACE, ""))


def patch_id(version: Column | str) -> Column:
    """Game version up to (not including) its second dot, kept as text.

    ``'14.10.5.1'`` gives ``'14.10'`` and ``'14'`` stays ``'14'``.
    """
    return F.substring_index(_col(version), ".", 2)


def game_mode(mode: Column | str, queue: Column | str) -> Column:
    """Classify a game: ``Ranked`` / ``Norms`` for the classic map, else the raw mode.

    An absent mode is ``'Unknown'``; a classic game without queue is ``Norms``.
    """
    mode, queue = _col(mode), _col(queue)
    return (
        F.when(mode.isNull(), F.lit("Unknown"))
        .when((mode == "CLASSIC") & queue.isin(*RANKED_QUEUES), F.lit("Ranked"))
        .when(mode == "CLASSIC", F.lit("Norms"))
        .otherwise(mode)
    )


def local_wall_time(epoch_ms: Column | str, tz: str | Column = "UTC") -> Column:
    """Epoch milliseconds as a ``TIMESTAMP_NTZ`` wall-clock time in ``tz``.

    Milliseconds are kept and daylight saving applies.  They are added to a
    fixed UTC wall time, so the session's zone plays no part.
    """
    target = tz if isinstance(tz, Column) else F.lit(tz)
    seconds = (_col(epoch_ms).cast("decimal(18,3)") / 1000).cast("decimal(18,6)")
    utc_wall = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return F.convert_timezone(F.lit("UTC"), target, utc_wall)


def match_datetime(epoch_ms: Column | str) -> Column:
    """Game start as UTC wall-clock time."""
    return local_wall_time(epoch_ms, "UTC")


def total_cs(minions: Column | str, neutral: Column | str) -> Column:
    """Creep score: lane plus neutral minions, a missing count being 0."""
    return F.coalesce(_col(minions), F.lit(0)) + F.coalesce(_col(neutral), F.lit(0))


def cs_per_min(cs: Column | str, seconds: Column | str) -> Column:
    """``cs / (seconds / 60)``; NULL for a zero-length game instead of an error."""
    return F.try_divide(_col(cs).cast("double"), _col(seconds).cast("double") / F.lit(60.0))


def win_flag(win: Column | str) -> Column:
    """Boolean result as 0/1 (NULL stays NULL)."""
    return _col(win).cast("int")


def rate(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def _two_decimals(x: Column) -> Column:
    """A double written with exactly two decimals, halves to even.

    ``format_number`` rounds from the double's exact binary value (1/32 * 100
    is exactly 3.125 and gives ``3.12``; 0.02675 * 100 lies just below 2.675
    and gives ``2.67``).  A cast to decimal first would round its shortest
    decimal form instead.
    """
    return F.format_number(x, 2)


def build_label(slot: Column | str, item: Column | str, win_rate: Column | str) -> Column:
    """Printed best-build line, e.g. ``ITEM1: Axe (Win Rate: 100.00%)``."""
    pct = F.regexp_replace(_two_decimals(_col(win_rate) * F.lit(100.0)), ",", "")
    return F.concat(
        F.lit("ITEM"), _col(slot).cast("string"), F.lit(": "), _col(item),
        F.lit(" (Win Rate: "), pct, F.lit("%)"),
    )


def time_label(ts: Column | str) -> Column:
    """Trend axis label ``YYYY-MM-DD HH:MM`` (seconds dropped, not rounded)."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm")


def rune_label(rune_id: Column, rune_name: Column) -> Column:
    """Rune name, ``'Unknown (<id>)'`` for an id the catalog lacks, NULL for no id."""
    return F.when(rune_id.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(rune_name, F.concat(F.lit("Unknown ("), rune_id.cast("string"), F.lit(")")))
    )
