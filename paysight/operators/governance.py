"""Role-dependent row filters and column masks.

These produce role-specific views and extracts; the caller's role is an
explicit argument. Apply them at read time, before any join, so every later
query and export over the result inherits the restriction. They are not a
security boundary: anyone who can read the files can bypass them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.functions import exprs as X

ADMIN_ROLES = ("ACCOUNTADMIN", "SYSADMIN")
# Regional roles and the acquiring region each one may see.
REGIONAL_ROLES = {"SOUTHERN_EUROPE_MANAGER": "Southern Europe"}
DEFAULT_ROLES = ("ACCOUNTADMIN", "SYSADMIN", "SOUTHERN_EUROPE_MANAGER", "ANALYST")


def row_filter(merchants: DataFrame, role: str, regional_roles: dict[str, str] = REGIONAL_ROLES) -> DataFrame:
    """Merchant rows visible to ``role``: admins all, a regional role its region, others none."""
    if role in ADMIN_ROLES:
        return merchants
    region = regional_roles.get(role)
    if region is None:
        return merchants.filter(F.lit(False))
    return merchants.filter(F.col("acquiring_region") == F.lit(region))


def is_masked(role: str) -> bool:
    return role not in ADMIN_ROLES


def mask(df: DataFrame, column: str, role: str) -> DataFrame:
    """Non-admin roles see '****' in place of an email's local part."""
    if not is_masked(role):
        return df
    return df.withColumn(column, X.mask_email(column))


def visibility_report(merchants: DataFrame, roles: Sequence[str] = DEFAULT_ROLES) -> DataFrame:
    """Rows and regions each role can see, and whether emails are masked for it.

    One pass over merchants: each role's policy is a conditional count.
    """
    aggs = []
    for i, role in enumerate(roles):
        if role in ADMIN_ROLES:
            visible = F.lit(True)
        elif role in REGIONAL_ROLES:
            visible = F.coalesce(F.col("acquiring_region") == F.lit(REGIONAL_ROLES[role]), F.lit(False))
        else:
            visible = F.lit(False)
        aggs += [
            F.count_if(visible).alias(f"m{i}"),
            F.count_distinct(F.when(visible, F.col("acquiring_region"))).alias(f"r{i}"),
        ]
    wide = merchants.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(role).alias("role"),
            F.col(f"m{i}").cast("bigint").alias("visible_merchants"),
            F.col(f"r{i}").cast("bigint").alias("visible_regions"),
            F.lit(is_masked(role)).alias("email_masked"),
        )
        for i, role in enumerate(roles)
    ])
    return wide.select(F.inline(rows))
