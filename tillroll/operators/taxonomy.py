"""Keyword taxonomy of products and revenue per category.

Each clean line is put in the first category whose keywords occur as whole
words in its upper-cased description; lines matching none are 'Other'. The
rules compile to one CASE expression, so classification stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import MONEY, pct

# Category rules, first match wins: (category, keywords as whole words).
CATEGORY_RULES = (
    ("Christmas", ("CHRISTMAS", "XMAS", "ADVENT", "SANTA", "REINDEER", "SNOWFLAKE", "NOEL")),
    ("Kitchen & Dining", ("MUG", "CUP", "CUPS", "PLATE", "PLATES", "BOWL", "TEA", "CAKE", "JAM", "SPOON", "TRAY",
                          "LUNCH", "BOTTLE", "JUG", "TEAPOT", "APRON", "CUTLERY")),
    ("Bags & Storage", ("BAG", "BAGS", "TOTE", "PURSE", "BOX", "BOXES", "TIN", "TINS", "BASKET", "STORAGE")),
    ("Home Decor", ("CANDLE", "HOLDER", "FRAME", "CLOCK", "LANTERN", "MIRROR", "CUSHION", "SIGN", "ORNAMENT", "VASE",
                    "LIGHT", "LIGHTS", "DOORMAT", "HOOK", "HANGING", "WREATH")),
    ("Stationery & Craft", ("CARD", "CARDS", "WRAP", "PAPER", "STICKER", "NOTEBOOK", "PEN", "PENCIL", "PENCILS",
                            "RIBBON", "RIBBONS", "CRAFT", "KIT")),
    ("Garden", ("GARDEN", "PLANT", "PLANTER", "WATERING", "FLOWER", "POT")),
    ("Toys & Games", ("TOY", "GAME", "GAMES", "DOLL", "PUZZLE", "SKIPPING", "SPACEBOY", "DOMINOES")),
    ("Party", ("PARTY", "BUNTING", "BALLOON", "BALLOONS", "NAPKINS", "CONFETTI")),
)
OTHER = "Other"


def category_of(description: str = "description", rules=CATEGORY_RULES):
    d = F.upper(F.coalesce(F.col(description), F.lit("")))
    expr = None
    for name, words in rules:
        cond = d.rlike(r"\b(" + "|".join(words) + r")\b")
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(OTHER)


def product_keyword_taxonomy(tx: DataFrame, rules=CATEGORY_RULES) -> DataFrame:
    """Per category: products, lines, units, revenue and share of revenue.

    A product has one category, by the description that most of its lines carry.
    """
    sums = [F.sum(c).alias(c) for c in ("lines", "quantity", "revenue")]
    spelled = tx.groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("lines"), *sums[1:])
    usual = F.max_by("description", F.struct(F.col("description").isNotNull(), "lines", "description"))
    products = spelled.groupBy("stock_code").agg(usual.alias("description"), *sums)
    g = products.groupBy(category_of(rules=rules).alias("category")).agg(
        F.count("stock_code").alias("products"),
        F.sum("lines").alias("lines"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("revenue").cast(MONEY).alias("rev"),
    )
    return g.select(
        "category", "products", "lines", "total_quantity", F.col("rev").cast("double").alias("total_revenue"),
        pct("rev", F.sum("rev").over(Window.partitionBy()), 2).alias("revenue_share_pct"),
    )
