"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int) -> Column:
    """Round half to even at ``digits`` decimals, as NumPy does.

    Spark's ``round`` rounds half up and ``bround`` works on the decimal
    expansion, so both differ from NumPy on binary ties; ``rint`` of the
    scaled value matches it.  Null stays null.
    """
    scale = float(10**digits)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def clip(c, lo=None, hi=None) -> Column:
    """Clamp a value to [lo, hi]; null stays null (``greatest`` would skip it)."""
    x = col_(c)

    def as_col(v):
        return F.lit(float(v)) if isinstance(v, (int, float)) else col_(v)

    out = x
    if hi is not None:
        out = F.when(x > as_col(hi), as_col(hi)).otherwise(out)
    if lo is not None:
        out = F.when(x < as_col(lo), as_col(lo)).otherwise(out)
    return out


def nan_to_null(c) -> Column:
    """NaN becomes null, so every later aggregate skips it."""
    x = col_(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def normalise_location(c) -> Column:
    """Site ids arrive with stray case and white space: trim and upper-case."""
    return F.upper(F.trim(col_(c)))


def is_on_the_hour(ts) -> Column:
    """True when a zone-less timestamp has zero minutes, seconds and micros."""
    t = col_(ts)
    return (F.minute(t) == 0) & (F.extract(F.lit("SECOND"), t) == 0)


def hash_uniform(seed: int, *parts, purpose: str = "") -> Column:
    """A repeatable draw in (0, 1) from the seed, the given key columns and a
    purpose tag.

    It is ``(first 13 hex digits of md5(seed|parts|purpose) + 0.5) / 2^52``:
    the same value in every engine that has md5, whatever the partitioning or
    the order of rows.
    """
    pieces = [F.lit(str(seed))] + [col_(p).cast("string") for p in parts] + [F.lit(purpose)]
    hexed = F.substring(F.md5(F.concat_ws("|", *pieces)), 1, 13)
    as_int = F.conv(hexed, 16, 10).cast("double")
    return (as_int + F.lit(0.5)) / F.lit(TWO_POW_52)


DRAW_BITS = 60


def hash_draw(seed: int, *parts, purpose: str = "") -> Column:
    """A repeatable draw spread uniformly over ``[0, 2^60)``: the first 15 hex
    digits of md5(seed|parts|purpose) as a long.  Any engine with md5 gives
    the same value, so samples drawn with it can be stated in SQL."""
    pieces = [F.lit(str(seed))] + [col_(p).cast("string") for p in parts] + [F.lit(purpose)]
    return F.conv(F.substring(F.md5(F.concat_ws("|", *pieces)), 1, DRAW_BITS // 4), 16, 10).cast("long")


def hash_order_key(seed: int, *parts, purpose: str = "") -> Column:
    """A repeatable 64-bit sort key (cheaper than md5) for random orders."""
    return F.xxhash64(F.lit(seed), F.lit(purpose), *[col_(p) for p in parts])


def season_of_month(month) -> Column:
    """Meteorological season: 0 Winter (Dec-Feb), 1 Spring, 2 Summer, 3 Autumn."""
    return F.floor(F.pmod(col_(month), F.lit(12)) / F.lit(3)).cast("int")


# English season names, indexed by the season number.
SEASON_NAMES = ["Winter", "Spring", "Summer", "Autumn"]


def season_name(season) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in SEASON_NAMES]), col_(season) + 1)


def day_of_week_monday0(ts) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(col_(ts)).cast("int")


def cyclic(x, period: float, fn: str) -> Column:
    angle = F.lit(2.0 * math.pi) * col_(x).cast("double") / F.lit(float(period))
    return F.sin(angle) if fn == "sin" else F.cos(angle)


def pv_power(ghi, temp_c, capacity) -> Column:
    """Solar output: cap * ghi/1000 * 0.80 * (1 - 0.004 * max(0, temp - 25)),
    clipped to [0, cap]; null when irradiance or temperature is null."""
    cap = col_(capacity).cast("double")
    heat = F.when(col_(temp_c) > 25.0, col_(temp_c) - 25.0).otherwise(F.lit(0.0))
    heat = F.when(col_(temp_c).isNull(), F.lit(None).cast("double")).otherwise(heat)
    raw = cap * col_(ghi) / F.lit(1000.0) * F.lit(0.80) * (F.lit(1.0) - F.lit(0.004) * heat)
    return F.when(raw < 0.0, F.lit(0.0)).when(raw > cap, cap).otherwise(raw)


def wind_power(speed, capacity) -> Column:
    """Wind output by the cubic curve: 0 below 3 m/s, cap * ((v-3)/9)^3 up to
    12 m/s, cap up to 25 m/s inclusive, 0 above and for missing speed."""
    v = col_(speed)
    cap = col_(capacity).cast("double")
    return (
        F.when((v >= 3.0) & (v < 12.0), cap * F.pow((v - F.lit(3.0)) / F.lit(9.0), F.lit(3.0)))
        .when((v >= 12.0) & (v <= 25.0), cap)
        .otherwise(F.lit(0.0))
    )


def target_label(c) -> Column:
    """Display name of a power target: the ``_power_kw`` suffix stripped and
    the rest in title case ('solar_power_kw' -> 'Solar')."""
    return F.initcap(F.replace(col_(c), F.lit("_power_kw"), F.lit("")))


def date_range_label(lo, hi) -> Column:
    """'yyyy-MM-dd to yyyy-MM-dd' from two timestamps or dates."""
    return F.concat_ws(" to ", F.date_format(col_(lo), "yyyy-MM-dd"), F.date_format(col_(hi), "yyyy-MM-dd"))
