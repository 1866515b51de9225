"""Invented merchants in any number, with the mix of an acquirer's portfolio."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Percent of merchants by segment, and the terminals one of them has.
SEGMENTS = {"Enterprise": 3, "Mid-Market": 12, "SMB": 85}
TERMINALS = {"Enterprise": (12, 40), "Mid-Market": (4, 12), "SMB": (1, 3)}
RISK_TIERS = {"Low": 52, "Standard": 31, "Elevated": 12, "High": 5}
COUNTRIES = {"DE": 20, "FR": 18, "IT": 14, "ES": 13, "NL": 10, "BE": 6, "IE": 6, "PT": 5, "AT": 5, "GR": 3}
REGIONS = {
    "NL": "Benelux", "BE": "Benelux", "DE": "DACH", "AT": "DACH", "IE": "Ireland & France", "FR": "Ireland & France",
    "IT": "Southern Europe", "ES": "Southern Europe", "PT": "Southern Europe", "GR": "Southern Europe",
}
# Category codes with their share in percent, description, and what such a business may call itself.
CATEGORIES = {
    "5812": (18, "Eating Places and Restaurants", ("Trattoria", "Brasserie", "Taverna")),
    "5814": (15, "Fast Food Restaurants", ("Burger Bar", "Kebab Corner", "Noodle Box")),
    "5411": (12, "Grocery Stores and Supermarkets", ("Market", "Greengrocer", "Food Hall")),
    "7230": (12, "Beauty and Barber Shops", ("Barber", "Hair Studio", "Beauty Room")),
    "8999": (11, "Professional Services", ("Consulting", "Translations", "Surveyors")),
    "5999": (10, "Miscellaneous and Specialty Retail", ("Gift Shop", "Hobby Store", "Candle Shop")),
    "5813": (7, "Drinking Places and Bars", ("Wine Bar", "Pub", "Taproom")),
    "5912": (5.5, "Drug Stores and Pharmacies", ("Pharmacy", "Drugstore", "Dispensary")),
    "5541": (5, "Service Stations and Fuel", ("Fuel Stop", "Service Station", "Filling Station")),
    "7997": (4.5, "Health Clubs and Fitness", ("Gym", "Fitness Club", "Tennis Club")),
}
# Syllables of the invented names behind that.
SYLLABLES = (("Bel", "Cor", "Dra", "Fen", "Gal", "Hol", "Mar", "Nor", "Per", "Sol", "Tor", "Vel"),
             ("a", "e", "i", "o", "u", "an", "en", "in", "or", "ur"),
             ("bach", "dini", "fort", "gard", "lund", "mont", "nova", "quist", "rello", "veer"))
FIRST_DAY, LAST_DAY = dt.date(2022, 6, 3), dt.date(2025, 6, 1)


def _even(number: Column, prime: int) -> Column:
    """Multiples of a root modulo 1.

    They fill the range from 0 to 1 evenly, however many there are, so shares
    are met closely. The roots of different primes keep attributes independent.
    """
    return (number * F.lit(prime ** 0.5)) % 1


def _share(at: Column, shares: dict[str, float]) -> Column:
    """The value in whose part of the range from 0 to 1 the number lies."""
    upper, out = 0.0, F.lit(None)
    for value, percent in shares.items():
        upper += percent
        out = F.coalesce(out, F.when(at * 100 < upper, F.lit(value)))
    return F.coalesce(out, F.lit(value))


def _one_of(values: Sequence[str] | Column, number: Column, salt: str) -> Column:
    array = values if isinstance(values, Column) else F.array(*map(F.lit, values))
    return F.get(array, F.pmod(F.xxhash64(F.lit(salt), number), F.size(array)).cast("int"))


def _looked_up(key: str, values: dict) -> Column:
    return F.create_map(*[F.lit(x) for item in values.items() for x in item])[F.col(key)]


def generate(spark: SparkSession, count: int, after: int) -> DataFrame:
    """``count`` merchants in the layout of the merchants table, with ids from ``after`` + 1 on."""
    n = F.col("id")
    drawn = spark.range(count).select(
        n, (n + after + 1).alias("merchant_id"),
        _share(_even(n, 2), SEGMENTS).alias("merchant_segment"), _share(_even(n, 3), RISK_TIERS).alias("risk_tier"),
        _share(_even(n, 5), COUNTRIES).alias("country_code"),
        _share(_even(n, 7), {code: c[0] for code, c in CATEGORIES.items()}).alias("mcc"),
    )
    words = F.create_map(*[x for code, c in CATEGORIES.items() for x in (F.lit(code), F.array(*map(F.lit, c[2])))])[F.col("mcc")]
    name = F.concat(*[_one_of(part, n, f"name-{i}") for i, part in enumerate(SYLLABLES)])
    fewest, most = (_looked_up("merchant_segment", {s: t[i] for s, t in TERMINALS.items()}) for i in (0, 1))
    return drawn.select(
        "merchant_id",
        F.concat(name, F.lit(" "), _one_of(words, n, "word")).alias("dba_name"),
        "mcc",
        _looked_up("mcc", {code: c[1] for code, c in CATEGORIES.items()}).alias("mcc_description"),
        "merchant_segment", "risk_tier", "country_code",
        _looked_up("country_code", REGIONS).alias("acquiring_region"),
        F.date_add(F.lit(FIRST_DAY), F.floor(_even(n, 11) * ((LAST_DAY - FIRST_DAY).days + 1)).cast("int")).alias("onboarded_date"),
        (fewest + F.floor(_even(n, 13) * (most - fewest + 1))).cast("int").alias("terminal_count"),
        # Every fourth merchant has given no address.
        F.when(n % 4 != 0, F.concat(F.lit("office@merchant-"), F.col("merchant_id"), F.lit(".example"))).alias("contact_email"),
    )
