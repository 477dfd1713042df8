"""What reviews say about businesses: which ones share their reviewers, whom they suit, and the words typical of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuemart.runtime import new_run_folder

ACTIVE = 200  # businesses that a member may review before pairs are no longer made one by one
WORD = r"\p{L}+"


def shared_reviewers(reviews: DataFrame, least: int = 2) -> DataFrame:
    """Pairs of businesses with at least ``least`` (2 or more) ``common`` reviewers, and the ``share`` of all reviewers of either.

    Members with up to ``ACTIVE`` businesses give their pairs, added up before the shuffle. A member
    with more would give millions that nobody else shares. Such members are few, so each business keeps
    a list of its own; a pair that has no other reviewer in common is met once, through the first two
    members that are in both lists. So pairs are only made if they are in the result or share somebody else.
    """
    spark, run = reviews.sparkSession, new_run_folder(reviews.sparkSession, "reviewers")
    seen = reviews.where("business_id IS NOT NULL AND user_id IS NOT NULL").select("user_id", "business_id").distinct()
    seen.write.parquet(f"{run}/seen")
    seen = spark.read.parquet(f"{run}/seen")
    many = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > ACTIVE).select("user_id")
    # A list of a business holds only members with more than ACTIVE businesses, who are few.
    sizes = seen.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviewers"))
    lists = seen.join(many, "user_id").groupBy("business_id").agg(F.array_sort(F.collect_list("user_id")).alias("active"))
    businesses = sizes.join(lists, "business_id", "left").withColumn("active", F.coalesce("active", F.array().cast("array<string>")))

    few = seen.join(many, "user_id", "left_anti")
    other = few.withColumnRenamed("business_id", "business_b")
    pairs = few.withColumnRenamed("business_id", "business_a").join(other, "user_id").where("business_a < business_b")
    pairs = pairs.groupBy("business_a", "business_b").agg(F.count(F.lit(1)).alias("few"))

    both = F.explode("active").alias("one")
    keyed = lists.select("business_id", "active", both).select(
        "business_id", "active", "one", F.explode(F.filter("active", lambda u: u > F.col("one"))).alias("two")
    )
    left, right = (keyed.withColumnsRenamed({"business_id": f"business_{s}", "active": f"active_{s}"}) for s in "ab")
    met = left.join(right, ["one", "two"]).where("business_a < business_b")
    first = F.slice(F.array_intersect("active_a", "active_b"), 1, 2) == F.array("one", "two")
    pairs = pairs.unionByName(met.where(first).select("business_a", "business_b", F.lit(0).cast("bigint").alias("few")))
    pairs = pairs.groupBy("business_a", "business_b").agg(F.sum("few").alias("few"))
    for side in "ab":
        pairs = pairs.join(businesses.withColumnsRenamed({c: f"{c}_{side}" for c in ("business_id", "reviewers", "active")}).withColumnRenamed(f"business_id_{side}", f"business_{side}"), f"business_{side}")
    common = F.col("few") + F.size(F.array_intersect("active_a", "active_b"))
    return pairs.withColumn("common", common).where(F.col("common") >= least).select(
        "business_a", "business_b", "common", (F.col("common") / (F.col("reviewers_a") + F.col("reviewers_b") - F.col("common"))).alias("share")
    )


def recommended_restaurants(reviews: DataFrame, restaurants: DataFrame, k: int = 10, neighbours: int = 30) -> DataFrame:
    """The ``k`` best restaurants for each member among those they haven't reviewed, learned from all stars.

    Two restaurants are close if many of the members who like one like the other too; a member likes a
    restaurant if they gave it at least their own average. A restaurant is recommended for its closeness
    to those that the member likes, and held back for closeness to those they don't; only the ``neighbours``
    closest of each restaurant count. Without a positive ``score`` nothing is recommended. Reviews count
    once by their id, and several of one member for one restaurant by their average.
    Columns: ``user_id``, ``rank`` (from 1), ``business_id``, ``score``.
    """
    spark, run = reviews.sparkSession, new_run_folder(reviews.sparkSession, "tastes")
    usable = reviews.where("user_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars)").select("review_id", "user_id", "business_id", "stars")
    rated = usable.dropDuplicates(["review_id"]).join(restaurants.select("business_id").distinct(), "business_id")
    rated = rated.groupBy("user_id", "business_id").agg(F.avg("stars").alias("stars"))
    usual = F.avg("stars").over(Window.partitionBy("user_id"))
    rated.withColumn("likes", F.col("stars") >= usual).drop("stars").write.parquet(f"{run}/rated")
    rated = spark.read.parquet(f"{run}/rated")

    pairs = shared_reviewers(rated.where("likes"))
    both = F.explode(F.array(F.struct("business_a", "business_b"), F.struct(F.col("business_b").alias("business_a"), F.col("business_a").alias("business_b"))))
    # Two common members out of three say less than twenty out of thirty.
    close = pairs.select(both.alias("p"), (F.col("share") * F.col("common") / (F.col("common") + 5)).alias("weight"))
    closest = Window.partitionBy("business_id").orderBy(F.desc("weight"), "other")
    close = close.select(F.col("p.business_a").alias("business_id"), F.col("p.business_b").alias("other"), "weight")
    close = close.withColumn("place", F.row_number().over(closest)).where(F.col("place") <= neighbours).drop("place")

    said = F.when(F.col("likes"), F.col("weight")).otherwise(-F.col("weight"))
    scored = rated.join(close, "business_id").groupBy("user_id", F.col("other").alias("business_id")).agg(F.round(F.sum(said), 12).alias("score"))
    new = scored.where("score > 0").join(rated, ["user_id", "business_id"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "business_id")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("user_id", "rank", "business_id", "score")


def typical_words(reviews: DataFrame, restaurants: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words most typical of each restaurant's reviews, compared with other restaurants'.

    ``reviews`` of a word is the number of the restaurant's reviews that have it, and ``score`` that
    times the logarithm of the restaurants per restaurant with the word. A word is a run of letters in
    lower case. Scores less than a billionth apart are ties, which go to the smaller word. Reviews count once by their id.
    """
    own = restaurants.select("business_id").distinct()
    once = reviews.select("review_id", "business_id", "text").join(own, "business_id").dropDuplicates(["review_id"])
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(WORD), 0), F.lower))
    counts = once.select("business_id", F.explode(words).alias("word")).groupBy("business_id", "word").agg(F.count(F.lit(1)).alias("reviews"))
    spark, run = reviews.sparkSession, new_run_folder(reviews.sparkSession, "words")
    counts.write.parquet(f"{run}/counts")
    counts = spark.read.parquet(f"{run}/counts")
    total = counts.select("business_id").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    scored = counts.join(spread, "word").withColumn("score", F.col("reviews") * F.log(F.lit(float(total)) / F.col("n")))
    order = Window.partitionBy("business_id").orderBy(F.desc(F.round("score", 9)), "word")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("business_id", "rank", "word", "reviews", "score")
