"""Price matching and sold-out substitution for purchase requests.

The cheapest product at or under a wanted price is the category's cheapest
product whenever that one qualifies, so matching needs only one row per
category (cheapest and first product) and an equi-join -- no per-request scan
of the category's products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.columns import clean_label, keyed_uniform
from storeline.operators.inventory import product_category_leaf
from storeline.operators.lines import latest_rows
from storeline.operators.taxonomy import best_node


def category_products(products: DataFrame) -> DataFrame:
    """Latest snapshot of each product with its normalised leaf category."""
    return latest_rows(products, ["product_id"]).select(
        "product_id", product_category_leaf("category").alias("leaf"), "unit_price", "stock")


def match_offers(lines: DataFrame, products: DataFrame, mode: str = "cheapest") -> DataFrame:
    """The product that each request takes. ``cheapest``: the cheapest at or
    under the wanted price, else the category's first product. ``nearest``: the
    one whose price is nearest to the wanted one, above or below."""
    if mode == "nearest":
        wanted = lines.where("category is not null and unit_price is not null").select(
            "transaction_id", F.lower(F.trim("category")).alias("leaf"), F.col("unit_price").alias("wanted"))
        offers = category_products(products).select("leaf", F.col("unit_price").alias("price"), "product_id")
        found = wanted.join(nearest_offers(wanted, offers, "leaf"), ["leaf", "wanted"], "left")
        return found.select("transaction_id", "leaf", F.col("product_id").alias("matched_product_id"),
                            F.col("price").alias("matched_price"), (F.col("price") <= F.col("wanted")).alias("within_price"))
    if mode != "cheapest":
        raise ValueError(f"unknown mode {mode!r}")
    prods = category_products(products)
    per_cat = prods.groupBy("leaf").agg(
        F.min_by(F.struct("unit_price", "product_id"),
                 F.struct(F.col("unit_price"), -F.col("product_id"))).alias("cheap"),
        F.min("product_id").alias("first_id"))
    first_price = prods.select(F.col("leaf"), F.col("product_id").alias("first_id"),
                               F.col("unit_price").alias("first_price"))
    per_cat = per_cat.join(first_price, ["leaf", "first_id"])
    req = (lines.where(F.col("category").isNotNull() & F.col("unit_price").isNotNull())
           .select("transaction_id", F.lower(F.trim("category")).alias("leaf"),
                   F.col("unit_price").alias("wanted")))
    j = req.join(per_cat, "leaf", "left")
    within = F.col("cheap.unit_price") <= F.col("wanted")
    return j.select(
        "transaction_id", "leaf",
        F.when(within, F.col("cheap.product_id")).otherwise(F.col("first_id"))
        .alias("matched_product_id"),
        F.when(within, F.col("cheap.unit_price")).otherwise(F.col("first_price"))
        .alias("matched_price"),
        F.when(F.col("first_id").isNotNull(), F.coalesce(within, F.lit(False)))
        .alias("within_price"))


def substitute_offers(matches: DataFrame, products: DataFrame, seed: int = 42,
                      quit_threshold: float = 0.8) -> DataFrame:
    """For sold-out matches: lost, or a uniformly drawn in-stock product of the category."""
    prods = category_products(products)
    in_stock = prods.where(F.col("stock") > 0)
    numbered = in_stock.withColumn(
        "_idx", F.row_number().over(Window.partitionBy("leaf").orderBy("product_id")) - 1)
    counts = in_stock.groupBy("leaf").agg(F.count(F.lit(1)).alias("_n"))
    m = (matches.where(F.col("matched_product_id").isNotNull())
         .join(prods.select(F.col("product_id").alias("matched_product_id"),
                            F.col("stock").alias("_mstock")), "matched_product_id", "left")
         .join(counts, "leaf", "left")
         .withColumn("sold_out", F.coalesce(F.col("_mstock"), F.lit(0)) == 0))
    u_quit = keyed_uniform(seed, "quit", "transaction_id")
    u_pick = keyed_uniform(seed, "pick", "transaction_id")
    lost = F.when(~F.col("sold_out"), F.lit(False)).when(
        F.col("_n").isNull(), F.lit(True)).otherwise(u_quit > quit_threshold)
    m = m.withColumn("lost", lost).withColumn(
        "_idx", F.when(F.col("sold_out") & ~F.col("lost"),
                       F.floor(u_pick * F.col("_n")).cast("long")))
    j = m.join(numbered.select("leaf", "_idx", F.col("product_id").alias("substitute_product_id")),
               ["leaf", "_idx"], "left")
    return j.select("transaction_id", "matched_product_id", "sold_out", "lost",
                    "substitute_product_id")


def nearest_offers(wanted: DataFrame, offers: DataFrame, group: str, ranges: int = 64) -> DataFrame:
    """For each distinct (``group``, ``wanted``) the offer (``price``,
    ``product_id``) of the group nearest in price, and their ``gap`` in whole
    cents. Equal gaps go to the lower price, then to the smaller product_id.

    Both sides are lined up by price, and each wanted price looks back to the
    last offer and forth to the next one. Requests are first reduced to distinct
    prices. A crowded group is cut into price ranges that are lined up apart; the
    lowest and highest offer of every range tell the others what lies beyond.
    """
    bids = offers.where(F.col(group).isNotNull() & F.col("price").isNotNull()).groupBy(group, "price").agg(
        F.min("product_id").alias("product_id"))
    steps = [i / ranges for i in range(1, ranges)] or [0.5]
    edges = bids.groupBy(group).agg(F.array_distinct(F.percentile_approx("price", steps, 100 * ranges)).alias("edges"))
    offer = F.struct("price", "product_id")
    both = wanted.select(group, F.col("wanted").alias("at"), F.lit(None).cast(bids.select(offer).schema[0].dataType).alias("offer")).distinct()
    both = both.unionByName(bids.select(group, F.col("price").alias("at"), offer.alias("offer"))).join(edges, group).withColumn(
        "range", F.size(F.filter("edges", lambda e: e < F.col("at")))).drop("edges")
    by_price = Window.partitionBy(group, "range").orderBy("at", F.col("offer").isNull())  # offers first
    up_to, beyond = Window.unboundedPreceding, Window.unboundedFollowing
    lined = both.withColumn("below", F.last("offer", True).over(by_price.rowsBetween(up_to, 0))).withColumn(
        "above", F.first("offer", True).over(by_price.rowsBetween(0, beyond))).where("offer is null")
    ends = both.groupBy(group, "range").agg(F.min("offer").alias("low"), F.max("offer").alias("high"))
    by_range = Window.partitionBy(group).orderBy("range")  # at most ``ranges`` rows a group
    ends = ends.select(group, "range", F.last("high", True).over(by_range.rowsBetween(up_to, -1)).alias("before"),
                       F.first("low", True).over(by_range.rowsBetween(1, beyond)).alias("after"))
    sides = lined.join(ends, [group, "range"]).select(
        group, F.col("at").alias("wanted"), F.coalesce("below", "before").alias("below"), F.coalesce("above", "after").alias("above"))

    def choice(side: str) -> F.Column:
        gap = F.round(F.abs(F.col(f"{side}.price") - F.col("wanted")), 2)
        return F.when(F.col(side).isNotNull(), F.struct(gap.alias("gap"), F.col(f"{side}.price").alias("price"),
                                                        F.col(f"{side}.product_id").alias("product_id")))

    return sides.select(group, "wanted", F.least(choice("below"), choice("above")).alias("o")).select(group, "wanted", "o.*")


def path_key(path: F.Column) -> F.Column:
    """The names of a category path, trimmed and in lower case."""
    return F.transform(F.split(path, ">"), lambda name: F.lower(F.trim(name)))


def link_invoices(invoices: DataFrame, products: DataFrame, tree: DataFrame) -> DataFrame:
    """The product that each invoice most likely sold: of those filed at or
    below the tree node of its product line, the one nearest in price."""
    invoices = invoices.dropDuplicates(["invoice_id"]).select(
        "invoice_id", clean_label("product_line").alias("label"), F.col("unit_price").alias("wanted"))
    nodes = best_node(invoices.where("label <> ''").select("label"), tree).select(
        F.col("key").alias("label"), F.array_join(path_key(F.col("path")), ">").alias("node"))
    placed = invoices.join(nodes, "label", "left")
    names = path_key(F.col("category"))
    above = F.transform(F.sequence(F.lit(1), F.size(names)), lambda n: F.array_join(F.slice(names, 1, n), ">"))
    offers = latest_rows(products, ["product_id"]).where("category is not null").select(
        F.explode(above).alias("node"), F.col("unit_price").alias("price"), "product_id")
    asked = placed.where("node is not null and wanted is not null").select("node", "wanted")
    return placed.join(nearest_offers(asked, offers, "node"), ["node", "wanted"], "left").select(
        "invoice_id", "product_id", F.col("price").alias("product_price"), F.col("gap").alias("price_gap"))
