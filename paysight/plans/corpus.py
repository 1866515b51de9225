"""Stand-in merchant feedback and support case corpora.

The corpora are built the way a prompted text generator builds them, as one
Spark pipeline:

1. per-theme targets become numbered prompts, cycling style hints;
2. each prompt is completed into a numbered list of items; the completion
   here is a deterministic template writer (theme statements, a style opener
   and a closing remark chosen by hashes of the prompt and item number), so a
   rerun gives the same corpus and no external service is called;
3. responses are split into items, pieces under 40 characters are dropped and
   list markers stripped, then white space is normalised;
4. each theme is trimmed to its quota, and every kept item gets a gap-free id,
   a merchant (power-law skewed toward the first merchants), a date, and a
   rating (feedback) or a category and priority (cases).

Themes that explain the approval dip are dated mostly in the dip month, so a
search of the corpora can corroborate what the metrics show.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as ST

from paysight.operators import relational, text
from paysight.plans import generate

# Statements a merchant might make, per feedback theme.
FEEDBACK_STATEMENTS = {
    "settlement_delay": (
        "the payout for last weekend arrived two days late",
        "settlement funds did not reach our account on the promised day",
        "our cash flow suffers because deposits are always delayed",
        "the settlement report shows a different date than the bank credit",
        "the funds from Friday only landed on Wednesday",
        "we had to call twice to find out where the settlement was",
    ),
    "terminal_reliability": (
        "the countertop terminal reboots during the lunch rush",
        "card reads keep failing on the portable terminal",
        "the printer jams and the terminal drops off the network",
        "contactless payments time out when the shop is busy",
        "the device loses its connection several times a day",
        "the new firmware made the terminal slower to start",
    ),
    "fees_transparency": (
        "the monthly statement does not explain the scheme charges",
        "we cannot see which fees are pass-through and which are yours",
        "the basis points on the invoice differ from the contract",
        "interchange on credit cards went up without any notice",
        "the fee summary is too vague to reconcile",
        "there is a gateway charge we never agreed to",
    ),
    "onboarding": (
        "the onboarding checklist asked for the same document twice",
        "setup was quick and the welcome pack was clear",
        "it took three weeks before we could take the first payment",
        "the identity checks were repeated after we had passed them",
        "our account manager guided us through activation",
        "the terminal arrived before the account was approved",
    ),
    "support_responsiveness": (
        "the helpline kept us on hold for forty minutes",
        "nobody answered the ticket we opened last week",
        "the support agent solved the problem on the first call",
        "we were passed between three departments for one question",
        "the chat support closes before our shop does",
        "the promised call back never came",
    ),
    "reporting": (
        "the portal reports do not match our till totals",
        "the daily export is missing the card scheme column",
        "the dashboard takes ages to load at month end",
        "we cannot filter transactions by terminal in the portal",
        "the chargeback report arrives after the response deadline",
        "the monthly report is clear and easy to share",
    ),
    "general_positive": (
        "everything works smoothly and customers like tapping to pay",
        "contactless is fast and the staff love the new device",
        "payouts are on time and the statements are clear",
        "the terminal has been reliable all season",
        "the team was friendly and quick to help us",
        "we are happy with the service and would recommend it",
    ),
}

# Statements a support agent might record, per case theme.
CASE_STATEMENTS = {
    "terminal_fault": (
        "merchant reports the terminal restarts while taking a payment",
        "card reader fails on chip cards at the main till",
        "terminal shows a network error after the firmware update",
        "printer on the terminal jams on every second receipt",
        "replacement device requested after repeated boot loops",
        "contactless antenna stopped responding this morning",
    ),
    "settlement_query": (
        "merchant asks why the weekend settlement has not arrived",
        "settlement amount is lower than the day's approved sales",
        "deposit went to an old bank account after a change request",
        "merchant wants the settlement schedule moved to daily",
        "funds held pending a review the merchant was not told about",
        "two settlements were combined into one credit",
    ),
    "interchange_fee_query": (
        "merchant asks why interchange on credit cards went up",
        "fee basis points differ from the contract",
        "scheme fees on the statement look doubled",
        "merchant disputes the gateway fee on online sales",
        "merchant wants a breakdown of pass-through and acquirer fees",
        "blended rate on the invoice does not match the quote",
    ),
    "chargeback_representment": (
        "merchant wants to contest a chargeback for goods delivered",
        "evidence for the representment was rejected as late",
        "a chargeback was raised twice for the same sale",
        "merchant asks which documents prove the customer was present",
        "fraud chargeback received on a chip and PIN sale",
        "merchant did not receive the chargeback notification in time",
    ),
    "declined_transaction": (
        "customers report do not honour on valid cards",
        "many payments declined as issuer unavailable at peak hours",
        "regular customers are declined while their bank shows funds",
        "a wave of declines hit online orders this month",
        "declines rose sharply with no change on the merchant side",
        "tourist cards are being declined at the terminal",
    ),
    "account_admin": (
        "merchant asks to add a second outlet to the account",
        "contact email needs to change after a staff change",
        "merchant wants to close one terminal and keep the rest",
        "legal entity name changed and invoices must follow",
        "merchant requests access to the portal for the accountant",
        "bank details need updating for the new account",
    ),
}

# Opening phrases per style hint, in the order of the style hints.
STYLE_OPENERS = (
    ("", "For the record, "),
    ("Again this month ", "Urgent: "),
    ("We would kindly ask you to look at this: ", "Please note that "),
    ("Over the last few weeks ", "On three days last month "),
    ("Nous avons constaté que ", "Abbiamo notato che "),
    ("Honestly, ", "So basically "),
    ("We formally complain that ", "Our manager noticed that "),
    ("Overall fine, but ", "Good service, although "),
)

# Closing remarks appended to some items.
CLOSERS = ("", " Thanks.", " Please fix this.", " Regards", " Merci.", " Danke.")

# When and where an item says it was reported.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
DAY_PARTS = ("morning", "afternoon", "evening")
PLACES = ("harbour shop", "station kiosk", "market stall", "old town branch", "airport counter", "garden centre", "ski hut",
          "bakery", "main office", "beach bar", "museum shop", "car park")

# Numbers of items are multiplied by this prime, so that items in a row differ in all parts.
SPREAD = 15_485_863

# Case categories per case theme.
CASE_CATEGORIES = {
    "terminal_fault": "Hardware", "settlement_query": "Funding", "interchange_fee_query": "Pricing",
    "chargeback_representment": "Disputes", "declined_transaction": "Authorisation", "account_admin": "Account",
}

# Case priorities with cumulative thresholds in hundredths.
PRIORITIES = (("P1", 5), ("P2", 25), ("P3", 75), ("P4", 100))

# Rating draws per feedback theme: lowest rating and number of ratings above it.
RATING_RANGES = {"general_positive": (3, 3), "onboarding": (2, 3)}
DEFAULT_RATING_RANGE = (1, 3)

# First names for contact emails.
CONTACT_NAMES = ("anna", "marco", "joost", "lea", "pablo", "sofia", "lukas", "chloe", "nina", "tomas")

# Themes dated mostly in the dip month, and the share of them placed there (percent).
DIP_THEMES = ("declined_transaction", "terminal_fault")
DIP_SHARE = 60

FIRST_DAY = dt.date(2025, 6, 1)
DAYS = 122
MIN_ITEM_LENGTH = 40


def _draw(key: Column, salt: str, n: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), key), F.lit(n))


def _choose(values: Sequence[str], draw: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(draw, F.lit(len(values))) + 1).cast("int"))


def _statements(spark: SparkSession) -> DataFrame:
    rows = [("FEEDBACK", t, list(s)) for t, s in FEEDBACK_STATEMENTS.items()]
    rows += [("CASES", t, list(s)) for t, s in CASE_STATEMENTS.items()]
    return spark.createDataFrame(rows, "corpus STRING, theme STRING, statements ARRAY<STRING>")


def written(number: Column, statements: Column, openers: Column) -> Column:
    """The item with this number, counted from 0 within a theme; no two numbers give the same text.

    An item has one choice for each of its parts. All combinations are numbered,
    the number's digits being the choices. Beyond the last one they start
    again, with a reference that tells the rounds apart.
    """
    count = F.size(statements).cast("long")
    sizes = [count, count - 1, *[F.lit(len(p)).cast("long") for p in (WEEKDAYS, DAY_PARTS, PLACES, CLOSERS)], F.size(openers).cast("long")]
    combinations = sizes[0]
    for size in sizes[1:]:
        combinations = combinations * size
    rest, choices = F.pmod(F.pmod(number, combinations) * SPREAD, combinations), []
    for size in sizes:
        choices.append((rest % size).cast("int"))
        rest = F.floor(rest / size)
    first, other, weekday, part, place, closer, opener = choices
    second = F.get(statements, ((first + 1 + other) % count).cast("int"))
    round_no = F.floor(number / combinations)
    return F.concat(
        F.get(openers, opener), F.get(statements, first), F.lit(". "), F.upper(F.left(second, F.lit(1))), F.substr(second, F.lit(2)),
        F.lit(". Reported on "), _choose(WEEKDAYS, weekday), F.lit(" "), _choose(DAY_PARTS, part), F.lit(" from the "),
        _choose(PLACES, place), F.lit("."), F.when(round_no > 0, F.concat(F.lit(" Reference "), round_no, F.lit("."))).otherwise(""),
        _choose(CLOSERS, closer))


def complete(prompts: DataFrame, statements: DataFrame, items_per_prompt: int = 25) -> DataFrame:
    """One numbered-list response per prompt from the template writer."""
    openers = F.element_at(
        F.array(*[F.array(*[F.lit(o) for o in pair]) for pair in STYLE_OPENERS]), F.col("style_hint"))
    number = (F.col("batch_no").cast("long") - 1) * items_per_prompt + F.col("item") - 1
    # Every seventh item is a bare fragment, which the splitter drops.
    item_text = F.when(F.pmod(F.col("item"), F.lit(7)) == 0, F.left(F.get("statements", F.lit(0)), F.lit(30))).otherwise(
        written(number, F.col("statements"), openers))
    items = prompts.join(statements, ["corpus", "theme"]).select(
        "corpus", "theme", "batch_no", "style_hint",
        F.explode(F.sequence(F.lit(1), F.lit(items_per_prompt))).alias("item"), "statements")
    lines = items.select("corpus", "theme", "batch_no", "item",
                         F.concat(F.col("item").cast("string"), F.lit(". "), item_text).alias("line"))
    return lines.groupBy("corpus", "theme", "batch_no").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("item", "line"))), lambda s: s["line"]),
                     "\n").alias("response"))


PROMPT_KEY = ("corpus", "theme", "batch_no")


def complete_stored(prompts: DataFrame, backend: Callable, store: str) -> DataFrame:
    """One response per prompt from a text-generation ``backend``, kept in ``store``.

    ``backend`` takes a pandas Series of prompt texts and returns a Series of
    responses (for example a call to a hosted model). It runs inside the tasks
    through ``mapInPandas``, on Arrow batches. Prompts already answered in the
    store are left out by an anti-join, so a rerun, or a restart after a
    failure, sends each prompt once; new responses are appended to the store.
    """
    spark = prompts.sparkSession
    keys = list(PROMPT_KEY)
    schema = ST.StructType(list(prompts.select(*keys, "prompt").schema.fields)
                           + [ST.StructField("response", ST.StringType())])
    asked = prompts.select(*keys, "prompt")
    try:
        stored = spark.read.schema(schema).parquet(store)
        todo = asked.join(stored.select(*keys), keys, "left_anti")
    except AnalysisException:
        todo = asked

    def answer(batches: Iterator) -> Iterator:
        for pdf in batches:
            out = pdf.copy()
            out["response"] = backend(pdf["prompt"]).astype(object).values
            yield out

    todo.mapInPandas(answer, schema).write.mode("append").parquet(store)
    answered = spark.read.schema(schema).parquet(store).dropDuplicates(keys)
    return answered.join(asked.select(*keys), keys, "left_semi").select(*keys, "response")


def split_items(responses: DataFrame, min_length: int = MIN_ITEM_LENGTH) -> DataFrame:
    """Items of each response: short pieces dropped first, then list markers stripped."""
    pieces = responses.select("corpus", "theme", "batch_no",
                              F.posexplode(F.split("response", "\n")).alias("pos", "piece"))
    kept = pieces.filter(F.length(F.trim("piece")) >= F.lit(min_length))
    cleaned = F.regexp_replace(F.col("piece"), r"^\s*(\d+[.)]|[-*•])\s*", "")
    return kept.select("corpus", "theme", "batch_no", "pos", text.normalise(cleaned).alias("text"))


def trim_to_quotas(items: DataFrame, quotas: dict[tuple[str, str], int]) -> DataFrame:
    """Distinct texts per theme, cut to each (corpus, theme) quota in a repeatable order."""
    distinct = items.dropDuplicates(["corpus", "theme", "text"]).withColumn(
        "_group", F.concat_ws("/", "corpus", "theme")).withColumn(
        "_order", F.xxhash64(F.lit("quota"), F.col("text")))
    by_group = {f"{c}/{t}": n for (c, t), n in quotas.items()}
    return relational.quota_per_group(distinct, "_group", [F.col("_order"), F.col("text")], by_group).drop(
        "_group", "_order")


def assign_attributes(items: DataFrame, ranked_merchants: DataFrame, n_merchants: int, seed: int = 43) -> DataFrame:
    """Merchant, date, rating, category and priority for each kept item, from hashes of its text."""
    key = F.concat_ws(":", F.lit(str(seed)), "corpus", "theme", "text")
    u = _draw(key, "merchant", 1 << 30).cast("double") / F.lit(float(1 << 30))
    rank = F.least(F.lit(n_merchants), F.floor(F.pow(u, 3) * F.lit(n_merchants)) + 1).cast("bigint")
    dip_start = (dt.date(2025, generate.DIP_MONTH, 1) - FIRST_DAY).days
    in_dip = F.col("theme").isin(*DIP_THEMES) & (_draw(key, "dip", 100) < DIP_SHARE)
    offset = F.when(in_dip, F.lit(dip_start) + _draw(key, "dip-day", 31)).otherwise(_draw(key, "day", DAYS))
    low = F.coalesce(*[F.when(F.col("theme") == t, F.lit(lo)) for t, (lo, _) in RATING_RANGES.items()],
                     F.lit(DEFAULT_RATING_RANGE[0]))
    spread = F.coalesce(*[F.when(F.col("theme") == t, F.lit(k)) for t, (_, k) in RATING_RANGES.items()],
                        F.lit(DEFAULT_RATING_RANGE[1]))
    rating = (low + F.pmod(_draw(key, "rating", 1 << 20), spread)).cast("int")
    category = F.coalesce(*[F.when(F.col("theme") == t, F.lit(c)) for t, c in CASE_CATEGORIES.items()])
    pr = _draw(key, "priority", 100)
    priority = F.when(pr < PRIORITIES[0][1], PRIORITIES[0][0])
    for p, upper in PRIORITIES[1:]:
        priority = priority.when(pr < upper, p)
    with_rank = items.withColumn("merchant_rank", rank)
    joined = with_rank.join(ranked_merchants.select("merchant_rank", "merchant_id"), "merchant_rank")
    return joined.select(
        "corpus", "theme", "text", "merchant_id", "merchant_rank",
        F.date_add(F.lit(FIRST_DAY), offset.cast("int")).alias("doc_date"),
        F.when(F.col("corpus") == "FEEDBACK", rating).alias("rating"),
        F.when(F.col("corpus") == "CASES", category).alias("case_category"),
        F.when(F.col("corpus") == "CASES", priority).alias("priority"),
        F.concat(_choose(CONTACT_NAMES, _draw(key, "name", 1 << 20)), F.lit("."), F.col("merchant_rank").cast("string"),
                 F.lit("@merchant-"), (F.col("merchant_rank") + F.lit(768)).cast("string"), F.lit(".example"))
        .alias("contact_email"),
    )


def corpora(spark: SparkSession, ranked_merchants: DataFrame, n_merchants: int, quotas: dict[tuple[str, str], int],
            overshoot: float = 1.25, seed: int = 43, backend: Callable | None = None,
            store: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(feedback, cases, targets) built from theme prompts and trimmed to quotas.

    ``ranked_merchants`` numbers the merchants 1..n_merchants, as
    ``generate.ranked_merchants`` does. Responses come from the template
    writer unless a ``backend`` is given, whose answers are kept in ``store``.
    """
    targets = spark.createDataFrame([(c, t, n) for (c, t), n in quotas.items()],
                                    "corpus STRING, theme STRING, target_count INT")
    asked = targets.select("corpus", "theme", F.ceil(F.col("target_count") * F.lit(overshoot)).cast("int")
                           .alias("target_count"))
    themes = targets.select("corpus", "theme")
    # Enough batches for the overshoot target, so the cap never binds below a quota.
    max_batches = max(12, -(-int(max(quotas.values(), default=0) * overshoot) // 25))
    prompts = text.prompt_batches(themes, asked, max_batches=max_batches)
    if backend is None:
        responses = complete(prompts, _statements(spark))
    else:
        if store is None:
            raise ValueError("a completion backend needs a store for its responses")
        responses = complete_stored(prompts, backend, store)
    items = split_items(responses)
    kept = trim_to_quotas(items, quotas)
    docs = assign_attributes(kept, ranked_merchants, n_merchants, seed)
    order = [F.col("theme"), F.col("text")]
    fb = relational.sequence_ids(docs.filter(F.col("corpus") == "FEEDBACK"), order, "FB-00-", 6, "doc_id").select(
        F.col("doc_id").alias("feedback_id"), "merchant_id", F.col("doc_date").alias("feedback_date"), "rating",
        F.col("theme").alias("feedback_theme"), F.col("text").alias("feedback_text"), "contact_email")
    cs = relational.sequence_ids(docs.filter(F.col("corpus") == "CASES"), order, "CS-00-", 6, "doc_id").select(
        F.col("doc_id").alias("case_id"), "merchant_id", F.col("doc_date").alias("opened_date"), "case_category",
        "priority", F.col("theme").alias("case_theme"), F.col("text").alias("case_text"))
    return fb, cs, targets
