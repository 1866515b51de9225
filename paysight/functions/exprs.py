"""Column expressions shared by the payments jobs.

All are native Spark expressions, so they stay inside whole-stage code
generation. The grain, NULL and denominator rules of the payments model live
here once:

* only ``auth_result = 'Approved'`` (exact text) is an approval;
* approval rate divides by attempts, ticket and chargeback rate by approvals;
* a sum over only NULLs stays NULL;
* ratios return NULL on a zero divisor unless a job asks for ``div0``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

APPROVED = "Approved"
DECLINED = "Declined"
REFERRED = "Referred"
ACQUIRER_REVENUE = "Acquirer Revenue"
PASS_THROUGH = "Pass-through"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_approved(result: str | Column = "auth_result") -> Column:
    """True only for the exact text 'Approved'; NULL results are not approvals."""
    return F.coalesce(col(result) == F.lit(APPROVED), F.lit(False))


def result_is(value: str, result: str | Column = "auth_result") -> Column:
    return F.coalesce(col(result) == F.lit(value), F.lit(False))


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def sum_where(cond: Column, value: str | Column) -> Column:
    """``SUM(CASE WHEN cond THEN value END)``: NULL when nothing matches."""
    return F.sum(F.when(cond, col(value)))


def month_start(ts: str | Column) -> Column:
    """First day of the month as a DATE (never a zoned timestamp)."""
    return F.trunc(F.to_date(col(ts)), "month")


def week_start(ts: str | Column) -> Column:
    """Monday of the ISO week as a DATE."""
    return F.date_trunc("week", F.to_date(col(ts)).cast("timestamp_ntz")).cast("date")


def pct(num: str | Column, den: str | Column) -> Column:
    """``100 * num / den`` as a double, NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double") * F.lit(100.0), col(den).cast("double"))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def div0(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, 0 when den is 0, NULL when either side is NULL."""
    n, d = col(num), col(den)
    return (
        F.when(d.isNull() | n.isNull(), F.lit(None).cast("double"))
        .when(d == 0, F.lit(0.0))
        .otherwise(n.cast("double") / d.cast("double"))
    )


def div0_pct(num: str | Column, den: str | Column) -> Column:
    return div0(col(num).cast("double") * F.lit(100.0), den)


def _rounded_quotient(n: Column, d: Column, scale: int, precision: int) -> Column:
    """``n / d`` for whole numbers, rounded once, half away from zero; NULL when d is 0 or NULL.

    The quotient is counted in units of the last place: twice the numerator plus
    the divisor, divided by twice the divisor, drops the fraction exactly.
    """
    whole = "decimal(38,0)"
    top = (F.abs(n) * F.lit(10**scale).cast("decimal(10,0)")).cast(whole)
    units = F.call_function("div", (top * 2 + d).cast(whole), F.nullif(d * 2, F.lit(0)).cast(whole))
    signed = units * F.signum(n).cast("bigint")
    return (signed.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal({precision},{scale})")


def round_ratio(
    num: str | Column, den: str | Column, scale: int, precision: int, multiplier: int = 1
) -> Column:
    """``round(multiplier * num / den, scale)`` for two counts, half up and exact."""
    n = col(num).cast("decimal(24,0)") * F.lit(multiplier).cast("decimal(4,0)")
    return _rounded_quotient(n.cast("decimal(27,0)"), col(den).cast("decimal(24,0)"), scale, precision)


def round_decimal_ratio(num: str | Column, den: str | Column, scale: int, precision: int) -> Column:
    """``round(num / den, scale)`` for an amount of up to four decimals and a count, half up and exact."""
    ten_thousandths = (col(num).cast("decimal(26,4)") * F.lit(10_000).cast("decimal(5,0)")).cast("decimal(27,0)")
    return _rounded_quotient(ten_thousandths, (col(den).cast("decimal(20,0)") * F.lit(10_000)).cast("decimal(25,0)"), scale, precision)


def round_half_up(c: str | Column, scale: int, precision: int) -> Column:
    """Round a decimal or double half up to ``scale`` places as ``decimal(precision, scale)``."""
    return F.round(col(c).cast("decimal(38,10)"), scale).cast(f"decimal({precision},{scale})")


def tenure_months(start: str | Column, as_of: str | Column) -> Column:
    """Calendar month boundaries crossed from start to as_of (31 Jan to 1 Feb is 1)."""
    s, a = col(start), col(as_of)
    return (F.lit(12) * (F.year(a) - F.year(s)) + F.month(a) - F.month(s)).cast("int")


def hash_draw(key: str | Column, salt: str) -> Column:
    """A repeatable pseudo-random integer in [0, 2^32) from a key and a salt.

    Uses the first eight hex digits of ``md5(salt:key)``, which any SQL engine
    can reproduce; it depends on the key only, never on partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_bucket(key: str | Column, salt: str, n: int) -> Column:
    """``hash_draw(key, salt) mod n``, a repeatable bucket in [0, n)."""
    return F.pmod(hash_draw(key, salt), F.lit(n))


def hash_uniform(key: str | Column, salt: str) -> Column:
    """A repeatable draw in [0, 1)."""
    return hash_draw(key, salt).cast("double") / F.lit(4294967296.0)


def mask_email(c: str | Column) -> Column:
    """Replace the leading run of characters other than '@' by '****'."""
    return F.regexp_replace(col(c), r"^[^@]+", "****")


def nvl0(c: str | Column, dtype: str) -> Column:
    return F.coalesce(col(c), F.lit(0).cast(dtype))
