"""Keyword categorisation of free-text product names.

Each distinct normalised name is scored against the keyword list once (the
list is a small fixed lookup, broadcast), then joined back to the products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions.text import partial_ratio

# Container words checked, in this order, for a name without a hyphen.
CONTAINER_WORDS = ("cup", "container", "bag", "towel")
# Words that make a low-confidence name a supply item, then a food-service item.
SUPPLY_WORDS = ("container", "bag", "glove", "cleaner")
FOOD_SERVICE_WORD = "cup"
MIN_CONFIDENCE = 60


def name_parts(name: str) -> tuple[F.Column, F.Column]:
    """(text, primary word) of a product name.

    Text is the trimmed lower-cased name. With a hyphen, both become the text
    before the first hyphen. Else the primary word is the first container word
    the text contains; else punctuation becomes spaces and the first word is
    primary.
    """
    t0 = F.lower(F.trim(F.col(name)))
    has_hyphen = t0.contains("-")
    before = F.trim(F.substring_index(t0, "-", 1))
    container = F.lit(None).cast("string")
    for w in reversed(CONTAINER_WORDS):
        container = F.when(t0.contains(w), F.lit(w)).otherwise(container)
    spaced = F.regexp_replace(t0, r"[^\p{L}\p{N}_ ]", " ")
    text = F.when(has_hyphen, before).when(container.isNotNull(), t0).otherwise(spaced)
    first_word = F.coalesce(F.element_at(F.split(F.trim(text), r"\s+"), 1), F.lit(""))
    primary = F.when(has_hyphen, before).otherwise(F.coalesce(container, first_word))
    return text, primary


def categorize(products: DataFrame, keywords: DataFrame, name_col: str = "product_name"
               ) -> DataFrame:
    text, primary = name_parts(name_col)
    named = products.select("*", text.alias("_t"), primary.alias("primary_word"))
    distinct = named.where(F.col(name_col).isNotNull()).select("_t", "primary_word").distinct()
    kw = F.broadcast(keywords.select("priority", "main_category", "sub_category", "keyword"))
    first_word = F.coalesce(F.element_at(F.split(F.trim("_t"), r"\s+"), 1), F.lit(""))
    score = (F.when(F.col("keyword") == F.col("primary_word"), F.lit(1000))
             .when(F.col("keyword") == F.col("_t"), F.lit(100))
             .when(F.col("keyword") == first_word, F.lit(90))
             .otherwise(F.round(partial_ratio("keyword", "_t"), 0).cast("int")))
    scored = distinct.crossJoin(kw).withColumn("_s", score)
    best = scored.groupBy("_t", "primary_word").agg(
        F.max_by(F.struct("main_category", "sub_category", "_s"),
                 F.struct(F.col("_s"), -F.col("priority"))).alias("b"))
    best = best.select("_t", "primary_word", "b.main_category", "b.sub_category",
                       F.least(F.col("b._s"), F.lit(100)).alias("confidence"))
    j = named.join(best, ["_t", "primary_word"], "left")
    low = F.col("confidence") < MIN_CONFIDENCE
    supply = F.lit(False)
    for w in SUPPLY_WORDS:
        supply = supply | F.col("_t").contains(w)
    food = F.col("_t").contains(FOOD_SERVICE_WORD)
    is_null = F.col(name_col).isNull()
    main = (F.when(is_null, F.lit("Invalid")).when(~low, F.col("main_category"))
            .when(supply, F.lit("Non-Food Items")).when(food, F.lit("Non-Food Items"))
            .otherwise(F.lit("Uncategorized")))
    sub = (F.when(is_null, F.lit("Invalid")).when(~low, F.col("sub_category"))
           .when(supply, F.lit("Supplies")).when(food, F.lit("Food Service"))
           .otherwise(F.lit("Low Confidence")))
    conf = (F.when(is_null, F.lit(0)).when(~low, F.col("confidence"))
            .when(supply, F.lit(90)).when(food, F.lit(85)).otherwise(F.lit(30)))
    return j.select("product_id", F.when(~is_null, F.col("primary_word")).alias("primary_word"),
                    main.alias("main_category"), sub.alias("sub_category"),
                    conf.cast("int").alias("confidence"))
