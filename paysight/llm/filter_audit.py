"""How filters interact: what each removes at each place of each possible order.

A document's failures are a set of filters, so documents fall into few cells: one
for each language and set of failures. A recursive query starts with no filter
and appends every filter not yet used, carrying the applied ones as bits. Each
step reads its figures off the cells, so its cost doesn't depend on the number of
documents. Steps that several orders begin with are worked out once.

Null texts count as empty. A document without an id repeats no other. Ids that
occur twice are judged row by row, and their labels hold for all of their rows.
An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.llm.tables import stored, whole_text, words_of


def text_rules(text: Column) -> dict[str, Column]:
    """Filters on a text of its own: the condition under which each one removes it."""
    words = words_of(text)
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, good, toxic`` and a flag per filter for each document; filter E removes later copies of a text."""
    text = whole_text()
    judged = stored(docs.select(
        "doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("text_id"), *[fails.alias(name) for name, fails in text_rules(text).items()],
    ), "filter_failures")
    # A text's first document is joined by its id, so a text with very many copies is no hot key.
    first = judged.groupBy("text_id").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return judged.join(first, ["doc_id", "text_id"], "left").join(marks, "doc_id", "left").select(
        "part", "A", "B", "C", "D", (F.col("doc_id").isNotNull() & F.col("is_first").isNull()).alias("E"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")],
    )


def _total(count: str, condition: str) -> str:
    """SQL for the sum of a count over the cells that meet a condition."""
    return f"aggregate(filter(cells, c -> {condition}), 0L, (total, c) -> total + c.{count})"


_REMOVED = "c.fails & applied = 0 AND getbit(c.fails, next) = 1"

# Every row is one way to begin. ``part_cells`` has one row per part with all of its cells.
STEPS = f"""
WITH RECURSIVE steps AS (
  SELECT part, cells, '' AS begun, 0 AS applied, 0L AS kept, 0L AS removed, 0L AS redundant,
         0L AS unique_fails, 0L AS good_lost, 0L AS toxic_lost
  FROM {{part_cells}}
  UNION ALL
  SELECT part, cells, concat(begun, substr({{names}}, next + 1, 1)), applied | shiftleft(1, next),
         {_total("docs", "c.fails & (applied | shiftleft(1, next)) = 0")},
         {_total("docs", _REMOVED)},
         {_total("docs", "c.fails & applied <> 0 AND getbit(c.fails, next) = 1")},
         {_total("docs", "c.fails = shiftleft(1, next)")},
         {_total("good", _REMOVED)},
         {_total("toxic", _REMOVED)}
  FROM (SELECT *, explode(filter(sequence(0, length({{names}}) - 1), i -> getbit(applied, i) = 0)) AS next FROM steps)
)
SELECT * EXCEPT (cells, applied) FROM steps WHERE begun <> '' LIMIT ALL
"""

# Every order, followed step by step; a filter's share is what it removes over all orders.
ORDERS = """
WITH orders AS (
  SELECT part, begun AS filter_order, explode(sequence(1, length(begun))) AS step
  FROM {steps} WHERE length(begun) = length({names})
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, substr(filter_order, step, 1)) AS shapley
FROM orders JOIN (SELECT part AS of_part, * EXCEPT (part) FROM {steps})
  ON part = of_part AND left(filter_order, step) = begun
"""


def audit(judged: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """One row per part, order of ``filters`` and step, with what the step's filter does there.

    ``filters`` names flag columns of one letter each. There are as many orders
    as permutations, so it should be few filters.
    """
    spark = judged.sparkSession
    fails = sum((F.when(F.col(name), 1 << i).otherwise(0) for i, name in enumerate(filters)), F.lit(0))
    cells = judged.groupBy("part", fails.alias("fails")).agg(
        F.count(F.lit(1)).alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    # At most one cell for each set of filters.
    part_cells = cells.groupBy("part").agg(F.collect_list(F.struct("fails", "docs", "good", "toxic")).alias("cells"))
    steps = stored(spark.sql(STEPS, part_cells=stored(part_cells, "filter_cells"), names=filters), "filter_steps")
    return spark.sql(ORDERS, steps=steps, names=filters)
