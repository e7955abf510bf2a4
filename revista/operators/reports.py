"""Exploration reports and chart aggregates over clean reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revista.functions.ratings import int_star_rating, rating_value, valid_star

# Two-sided 95% normal quantile used for confidence intervals.
Z95 = 1.959964


def star_rating_rows(clean: DataFrame) -> DataFrame:
    """Product, rating text and date of every clean review (not aggregated)."""
    return clean.select("product_id", "star_rating", "review_date")


def product_means(clean: DataFrame) -> DataFrame:
    """Mean decimal rating per (category, product)."""
    return clean.groupBy("product_category", "product_id").agg(F.avg(rating_value("star_rating")).alias("avg_stars"))


def avg_product_rating(clean: DataFrame) -> DataFrame:
    """Mean decimal rating per (category, product), highest first."""
    return product_means(clean).orderBy(F.col("avg_stars").desc_nulls_last(), "product_category", "product_id")


def describe_values(clean: DataFrame) -> DataFrame:
    """count, mean, stddev, min and max of the decimal rating and both vote columns."""
    values = {
        "star_rating": rating_value("star_rating"),
        "helpful_votes": F.col("helpful_votes").cast("double"),
        "total_votes": F.col("total_votes").cast("double"),
    }
    stats = {
        "count": lambda c: F.count(c).cast("double"),
        "mean": F.avg,
        "stddev": F.stddev_samp,
        "min": F.min,
        "max": F.max,
    }
    aggs = [fn(expr).alias(f"{stat}__{name}") for stat, fn in stats.items() for name, expr in values.items()]
    row = clean.agg(*aggs)
    entries = [
        F.struct(F.lit(stat).alias("summary"), *[F.col(f"{stat}__{name}").alias(name) for name in values])
        for stat in stats
    ]
    return row.select(F.inline(F.array(*entries)))


def word_count_histogram(clean: DataFrame) -> DataFrame:
    return clean.groupBy("word_count").agg(F.count(F.lit(1)).alias("review_count"))


def review_volume(clean: DataFrame) -> DataFrame:
    return clean.groupBy("year", "product_category").agg(F.count(F.lit(1)).alias("review_count"))


def verified_bias(clean: DataFrame) -> DataFrame:
    return clean.groupBy("verified_purchase", "product_category").agg(
        F.avg(rating_value("star_rating")).alias("avg_rating")
    )


def rating_histogram(rating_rows: DataFrame) -> DataFrame:
    return rating_rows.groupBy(int_star_rating("star_rating").alias("int_star_rating")).agg(
        F.count(F.lit(1)).alias("review_count")
    )


def _interval(mean: Column, sd: Column, n: Column, z: float) -> tuple[Column, Column]:
    half = F.lit(z) * sd / F.sqrt(n.cast("double"))
    ok = n >= 2
    return F.when(ok, mean - half), F.when(ok, mean + half)


def category_rating_interval(product_means: DataFrame, z: float = Z95) -> DataFrame:
    """Unweighted mean of product means per category with a normal interval."""
    g = product_means.groupBy("product_category").agg(
        F.count("avg_stars").alias("products"),
        F.avg("avg_stars").alias("mean_avg_stars"),
        F.stddev_samp("avg_stars").alias("_sd"),
    )
    low, high = _interval(F.col("mean_avg_stars"), F.col("_sd"), F.col("products"), z)
    return g.select("product_category", "products", "mean_avg_stars", low.alias("ci_low"), high.alias("ci_high"))


def product_rating_interval(rating_rows: DataFrame, z: float = Z95) -> DataFrame:
    """Mean decimal rating per product with a normal interval."""
    v = rating_value("star_rating")
    g = rating_rows.groupBy("product_id").agg(
        F.count(v).alias("ratings"),
        F.avg(v).alias("mean_rating"),
        F.stddev_samp(v).alias("_sd"),
    )
    low, high = _interval(F.col("mean_rating"), F.col("_sd"), F.col("ratings"), z)
    return g.select("product_id", "ratings", "mean_rating", low.alias("ci_low"), high.alias("ci_high"))


def _rated_mean() -> Column:
    r = F.col("int_star_rating")
    return F.avg(F.when(valid_star(r), r))


def product_rating_summary(clean: DataFrame) -> DataFrame:
    r = F.col("int_star_rating")
    return clean.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(valid_star(r)).alias("rated"),
        *[F.count_if(r == s).alias(f"stars_{s}") for s in range(1, 6)],
        _rated_mean().alias("mean_rating"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
        F.countDistinct("product_title").alias("titles"),
    )


def customer_activity(clean: DataFrame) -> DataFrame:
    return clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("product_id").alias("products"),
        _rated_mean().alias("mean_rating"),
        (F.count_if(F.col("verified_purchase") == "Y") / F.count(F.lit(1))).alias("verified_share"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
    )


# Hash buckets per category for the first stage of a top-k.
TOP_K_BUCKETS = 64


def top_products_by_category(clean: DataFrame, k: int = 10, buckets: int = TOP_K_BUCKETS) -> DataFrame:
    """The k most-reviewed products of every category.

    Counts are aggregated first, so ranking sees one row per (category,
    product). Ranking then runs in two exact stages: the top k within each
    (category, product-hash bucket), then the top k of those at most
    ``buckets * k`` candidates per category. A category holding most
    products is thus ranked by many tasks, not one.
    """
    counts = clean.groupBy("product_category", "product_id").agg(F.count(F.lit(1)).alias("review_count"))
    order = [F.col("review_count").desc(), F.col("product_id")]
    bucketed = counts.withColumn("_b", F.pmod(F.xxhash64("product_id"), F.lit(buckets)))
    local = Window.partitionBy("product_category", "_b").orderBy(*order)
    candidates = bucketed.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    w = Window.partitionBy("product_category").orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("product_category", F.col("rank").cast("int"), "product_id", "review_count")


def monthly_rating_trend(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.trunc("review_date", "month").alias("month"), "product_category").agg(
        F.count(F.lit(1)).alias("review_count"),
        _rated_mean().alias("mean_rating"),
    )


def helpfulness_by_rating(clean: DataFrame) -> DataFrame:
    rated = clean.where(valid_star("int_star_rating"))
    g = rated.groupBy("product_category", "int_star_rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(F.col("helpful_votes").cast("bigint")).alias("helpful_votes"),
        F.sum(F.col("total_votes").cast("bigint")).alias("total_votes"),
    )
    ratio = F.when(F.col("total_votes") != 0, F.col("helpful_votes") / F.col("total_votes"))
    return g.withColumn("helpful_ratio", ratio)


def distinct_review_keys(clean: DataFrame) -> DataFrame:
    return clean.groupBy("product_category").agg(
        F.countDistinct("product_id").alias("products"),
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("review_id").alias("reviews"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_distinct_reviewers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reviewers per category.

    With relative standard deviation 1%, a 5% error is five standard
    deviations; the sketch is merged across partitions, so the result does not
    depend on row order.
    """
    return clean.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
    )


def approx_word_count_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles of word count per category; relative rank
    error is 1/accuracy."""
    q = F.percentile_approx("word_count", [0.5, 0.9, 0.99], accuracy)
    g = clean.groupBy("product_category").agg(F.count(F.lit(1)).alias("reviews"), q.alias("_q"))
    return g.select(
        "product_category",
        "reviews",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def reviewer_category_focus(clean: DataFrame) -> DataFrame:
    """Per reviewer: reviews, categories reviewed, the main category (most
    reviews, ties to the smallest name) and its share of the reviewer's reviews.

    Counts per (reviewer, category) are aggregated first, and the main category
    is the minimum of (minus count, name) per reviewer: plain aggregates with
    map-side combining, so very active reviewers are not a skewed group.
    """
    per = clean.groupBy("customer_id", "product_category").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("product_category").alias("cat")))
    agg = per.groupBy("customer_id").agg(
        F.sum("n").alias("reviews"), F.count(F.lit(1)).alias("categories"), best.alias("_best")
    )
    return agg.select(
        "customer_id",
        "reviews",
        "categories",
        F.col("_best.cat").alias("main_category"),
        (-F.col("_best.neg") / F.col("reviews")).alias("main_share"),
    )


def rating_shifts(rows: DataFrame) -> DataFrame:
    """For each product reviewed on two days or more, the day from which its ratings differ most.

    A day splits the product's ratings in two; its score is the squared error that the two
    means save over one. Equal scores go to the earlier day.
    """
    daily = rows.groupBy("product_id", "review_date").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("int_star_rating").cast("long")).alias("s"))
    product = Window.partitionBy("product_id")
    earlier = product.orderBy("review_date").rowsBetween(Window.unboundedPreceding, -1)
    sums = {"before": F.sum("n").over(earlier), "sum_before": F.sum("s").over(earlier), "n": F.sum("n").over(product), "s": F.sum("s").over(product)}
    splits = daily.select("product_id", "review_date", *(column.alias(name) for name, column in sums.items())).where("before is not null")
    # Whole part and rest of the fraction apart, so that equal scores are found equal.
    difference = F.expr("cast(n * sum_before - before * s as decimal(19, 0))")
    splits = splits.withColumn("top", difference * difference).withColumn("under", F.expr("before * (n - before)"))
    splits = splits.withColumn("whole", F.expr("top div under")).withColumn("rest", F.expr("cast(top % under as double) / under"))
    best = splits.withColumn("place", F.row_number().over(product.orderBy(F.desc("whole"), F.desc("rest"), "review_date"))).where("place = 1")
    return best.select(
        "product_id",
        F.col("review_date").alias("change_date"),
        F.col("before").alias("rows_before"),
        (F.col("sum_before") / F.col("before")).alias("mean_before"),
        (F.col("n") - F.col("before")).alias("rows_after"),
        ((F.col("s") - F.col("sum_before")) / (F.col("n") - F.col("before"))).alias("mean_after"),
        (F.col("top").cast("double") / F.col("under") / F.col("n")).alias("score"),
    )
