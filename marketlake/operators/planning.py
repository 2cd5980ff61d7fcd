"""Figures for planning: how sellers grow, where stock is needed, what buyers
write in reviews, what to recommend to them, and what a new build changes."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlake.functions.columns import first_match
from marketlake.operators.ranking import number_in_steps

# Revenue and customers from which on a seller is in a segment, largest first.
SELLER_SEGMENTS = {
    "enterprise_seller": (20000, 100),
    "power_seller": (10000, 50),
    "professional_seller": (5000, 25),
    "regular_seller": (1000, 10),
    "small_seller": (500, 5),
}


def seller_progression(sales: DataFrame) -> DataFrame:
    """Per quarter, how many sellers moved from one size segment to another.

    A segment counts all sales up to the end of the quarter. Sellers without
    sales in a quarter stay in theirs; those who join come from ``new``.
    """
    quarter = (F.year("order_date") * 4 + F.quarter("order_date") - 1).alias("quarter")
    sold = sales.select("seller_id", "customer_id", quarter, F.col("price").cast("decimal(28,2)").alias("price"))
    # A customer counts from the first purchase on, so only that quarter gains one.
    first_bought = sold.groupBy("seller_id", "customer_id").agg(F.min("quarter").alias("quarter"))
    gained = first_bought.groupBy("seller_id", "quarter").agg(F.count("customer_id").alias("gained"))
    earned = sold.groupBy("seller_id", "quarter").agg(F.sum("price").alias("earned"))
    last = sold.agg(F.max("quarter").alias("last"))  # a single row
    since = sold.groupBy("seller_id").agg(F.min("quarter").alias("joined")).join(F.broadcast(last))
    quarters = since.select("seller_id", "joined", F.explode(F.sequence("joined", "last")).alias("quarter"))
    # One row per seller and quarter, however much was sold.
    history = Window.partitionBy("seller_id").orderBy("quarter")
    size = quarters.join(earned, ["seller_id", "quarter"], "left").join(gained, ["seller_id", "quarter"], "left")
    size = size.withColumns({"revenue": F.coalesce(F.sum("earned").over(history), F.lit(0)), "customers": F.coalesce(F.sum("gained").over(history), F.lit(0))})
    rules = [((F.col("revenue") >= revenue) & (F.col("customers") >= customers), name) for name, (revenue, customers) in SELLER_SEGMENTS.items()]
    moved = size.withColumn("to_segment", first_match(rules, "micro_seller"))
    moved = moved.withColumn("from_segment", F.coalesce(F.lag("to_segment").over(history), F.lit("new")))
    name = F.concat(F.floor(F.col("quarter") / 4).cast("string"), F.lit("-Q"), (F.col("quarter") % 4 + 1).cast("string"))
    return moved.groupBy(name.alias("year_quarter"), "from_segment", "to_segment").agg(F.count("*").alias("sellers"))


def regional_stock_demand(fact_detail: DataFrame) -> DataFrame:
    """Weekly demand per product and customer state over all weeks of the fact.

    Weeks begin on Sunday. Weeks without a sale count as 0 in the average and
    the deviation.
    """
    week = F.date_sub("order_date", F.dayofweek("order_date") - 1).alias("week")
    weekly = fact_detail.groupBy("product_id", F.upper(F.trim("customer_state")).alias("customer_state"), week).agg(F.count("*").alias("sold"))
    span = fact_detail.agg(F.min(week).alias("first"), F.max(week).alias("last"))
    weeks = span.select((F.date_diff("last", "first") / 7 + 1).cast("long").alias("n"))
    demand = weekly.groupBy("product_id", "customer_state").agg(
        F.sum("sold").alias("units"),
        F.count("*").alias("weeks_sold"),
        F.sum(F.col("sold").cast("decimal(19,0)") * F.col("sold")).alias("squares"),
        # The most units, and of equal weeks the earliest.
        F.max(F.struct("sold", (-F.unix_date("week")).alias("before"))).alias("peak"),
    )
    units, n = F.col("units"), F.col("n")
    # Whole numbers up to the root: no difference of nearly equal doubles.
    spread = F.col("squares") * n - units.cast("decimal(19,0)") * units
    return demand.join(F.broadcast(weeks)).select(  # a single row
        "product_id",
        "customer_state",
        "units",
        "weeks_sold",
        (units / n).alias("avg_weekly_units"),
        (F.sqrt(spread.cast("double")) / n).alias("weekly_deviation"),
        F.col("peak.sold").alias("peak_units"),
        F.date_from_unix_date(-F.col("peak.before")).alias("peak_week"),
    )


@F.pandas_udf(StringType())
def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")


def words_of(text: Column) -> Column:
    """The words of a text: letters with their combining marks, in lower case and composed form."""
    # All characters below U+0300 are composed already; only other texts go to Python.
    composed = F.coalesce(_composed(F.when(text.rlike(r"[^\x00-\x{2FF}]"), text)), text)
    return F.regexp_extract_all(F.lower(composed), F.lit(r"(\p{L}[\p{L}\p{M}]*)"))


def review_terms(reviews: DataFrame) -> DataFrame:
    """Every word of the reviews, with how those who use it score.

    Title and message are separate texts. Repeated rows of a review and
    repeated words within one count once.
    """
    texts = ["review_comment_title", "review_comment_message"]
    different = reviews.where(F.col("review_score").between(1, 5)).select("review_id", "order_id", "review_score", *texts).distinct()
    words = F.array_distinct(F.concat(*[F.coalesce(words_of(F.col(text)), F.array().cast("array<string>")) for text in texts]))
    used = different.select(F.col("review_score").alias("score"), F.explode(words).alias("word"))
    return used.groupBy("word").agg(
        F.count("*").alias("reviews"),
        F.avg("score").alias("avg_score"),
        F.count_if(F.col("score") >= 4).alias("satisfied_reviews"),
        F.count_if(F.col("score") <= 2).alias("dissatisfied_reviews"),
    )


def product_recommendations(stg_items: DataFrame, headers: DataFrame, stg_customers: DataFrame, k: int = 5) -> DataFrame:
    """For each person, the ``k`` products that most often go with theirs.

    A product's score is the largest share, over the products the person has,
    of baskets with that product which hold both. Ties go to the product in
    more baskets, then to the smaller id.

    Of the partners of one product, a person with m products needs the first
    k + m only: at most m of them are theirs already, and each later partner
    has k better ones before it. So the work per person does not grow with a
    product's popularity.
    """
    baskets = stg_items.where(F.trim("product_id") != "").select("order_id", "product_id").distinct()
    sold = baskets.groupBy("product_id").agg(F.count("*").alias("baskets"))
    first, second = (baskets.select("order_id", F.col("product_id").alias(name)) for name in ("owned", "product_id"))
    pairs = first.join(second, "order_id").where("owned != product_id").groupBy("owned", "product_id").agg(F.count("*").alias("together"))
    scored = pairs.join(sold, "product_id").join(sold.select(F.col("product_id").alias("owned"), F.col("baskets").alias("of")), "owned")
    best = [F.desc("together"), F.desc("baskets"), F.asc("product_id")]
    partners = number_in_steps(scored, "owned", F.struct("together", "baskets"), best, "place", descending=True)
    partners = partners.select("owned", "place", "product_id", "baskets", (F.col("together") / F.col("of")).alias("score"))

    buyers = headers.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"))
    people = stg_customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id")
    has = baskets.join(buyers, "order_id").join(people, "customer_id").select("customer_unique_id", F.col("product_id").alias("owned")).distinct()
    needed = has.join(has.groupBy("customer_unique_id").agg((F.count("*") + k).alias("depth")), "customer_unique_id")
    # Joined by place too, which spreads the buyers of a popular product.
    places = needed.select("customer_unique_id", "owned", F.explode(F.sequence(F.lit(1).cast("long"), "depth")).alias("place"))
    offered = places.join(partners, ["owned", "place"]).groupBy("customer_unique_id", "product_id").agg(F.max("score").alias("score"), F.first("baskets").alias("baskets"))
    fresh = offered.join(has.withColumnRenamed("owned", "product_id"), ["customer_unique_id", "product_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_unique_id").orderBy(F.desc("score"), F.desc("baskets"), "product_id"))
    return fresh.withColumn("rank", rank.cast("long")).where(F.col("rank") <= k).select("customer_unique_id", "rank", "product_id", "score")


def compare_builds(previous: DataFrame, current: DataFrame, keys: Sequence[str], ignored: Sequence[str] = ()) -> DataFrame:
    """Rows added, removed or changed from one build of a table to the next.

    Both have the same columns and no key twice. NULL equals NULL, in keys
    too. ``changed_columns`` names the columns that differ, in order of the
    alphabet. One grouping by key sees both builds, so no join is needed.
    """
    values = sorted(set(previous.columns) - set(keys) - set(ignored))
    row = F.struct(*values)
    both = previous.select(*keys, row.alias("before"), F.lit(None).alias("after")).unionByName(current.select(*keys, F.lit(None).alias("before"), row.alias("after")))
    pairs = both.groupBy(*keys).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    differing = F.concat_ws(",", *[F.when(~F.col(f"before.{name}").eqNullSafe(F.col(f"after.{name}")), F.lit(name)) for name in values])
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(differing != "", "changed")
    found = pairs.select(*keys, change.alias("change"), differing.alias("changed_columns")).where("change IS NOT NULL")
    return found.withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")))
