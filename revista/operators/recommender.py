"""Collaborative-filtering recommendations with ALS on dense ids."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revista.operators.dense_ids import dense_ids
from revista.functions.hashing import key_hash
from revista.operators.sampling import interaction_key, label_interaction_split

USER = "int_customer_id"
ITEM = "int_product_id"
RATING = "int_star_rating"
RANK = 10
MAX_ITER = 5
REG_PARAM = 0.01
SEED = 42
TOP_K = 10
CANDIDATES = (0.01, 0.1, 0.3, 1.0)  # regularisations to choose from
FOLDS = 3


def id_maps(interactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dense customer ids in numeric order and dense product ids in text order."""
    return dense_ids(interactions, "customer_id", USER), dense_ids(interactions, "product_id", ITEM)


# Id maps up to this many rows (tens of MB) are broadcast to the interactions.
ID_MAP_BROADCAST_ROWS = 2_000_000


def with_ids(interactions: DataFrame, customers: DataFrame, products: DataFrame, limit: int = ID_MAP_BROADCAST_ROWS) -> DataFrame:
    """Interactions with both dense ids.

    A map small enough (by a checked row count) is broadcast, so a very
    popular product or a very active customer never concentrates the join in
    one task; larger maps are joined by shuffle, where adaptive execution
    splits skewed partitions.
    """
    def side(m: DataFrame) -> DataFrame:
        return F.broadcast(m) if m.count() <= limit else m

    return interactions.join(side(customers), "customer_id").join(side(products), "product_id")


def split_interactions(rows: DataFrame) -> DataFrame:
    """Rows with ``split`` by the hash of the customer-product pair."""
    return label_interaction_split(rows)


def tag_scorable(split_rows: DataFrame) -> DataFrame:
    """Add ``scorable``: a test row whose customer and product both occur in
    training. The distinct training ids are joined as flags, so the rows are
    read once."""
    train = split_rows.where(F.col("split") == "train")
    users = train.select(USER).distinct().withColumn("_known_user", F.lit(True))
    items = train.select(ITEM).distinct().withColumn("_known_item", F.lit(True))
    tagged = split_rows.join(users, USER, "left").join(items, ITEM, "left")
    scorable = (F.col("split") == "test") & F.col("_known_user").isNotNull() & F.col("_known_item").isNotNull()
    return tagged.withColumn("scorable", scorable).select(*split_rows.columns, "scorable")


def cold_start_survivors(split_rows: DataFrame) -> DataFrame:
    """Test rows whose customer and product both occur in training."""
    cols = [c for c in split_rows.columns if c != "split"]
    return tag_scorable(split_rows).where("scorable").select(*cols)


def mean_baseline_rmse(split_rows: DataFrame) -> DataFrame:
    """RMSE of predicting every scorable test rating with the training mean.

    One aggregation: the training count and mean, and the first two moments
    of the scorable ratings, from which the squared error around the mean m
    is (s2 - 2 m s1 + n m^2) / n.
    """
    tagged = tag_scorable(split_rows)
    r = F.col(RATING).cast("double")
    is_train = F.col("split") == "train"
    agg = tagged.agg(
        F.count_if(is_train).alias("train_rows"),
        F.avg(F.when(is_train, r)).alias("train_mean"),
        F.count_if("scorable").alias("scored_rows"),
        F.sum(F.when(F.col("scorable"), r)).alias("_s1"),
        F.sum(F.when(F.col("scorable"), r * r)).alias("_s2"),
    )
    m = F.col("train_mean")
    mse = (F.col("_s2") - 2 * m * F.col("_s1") + F.col("scored_rows") * m * m) / F.col("scored_rows")
    rmse = F.when(F.col("scored_rows") > 0, F.sqrt(F.greatest(mse, F.lit(0.0))))
    return agg.select("train_rows", "scored_rows", "train_mean", rmse.alias("rmse"))


def model_rmse(model, split_rows: DataFrame) -> DataFrame:
    """Training rows, scorable test rows and the model's RMSE on the latter,
    from one pass over the model's predictions of both."""
    tagged = tag_scorable(split_rows).where((F.col("split") == "train") | F.col("scorable"))
    predicted = model.transform(tagged)
    err = F.col("prediction") - F.col(RATING)
    return predicted.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if("scorable").alias("scored_rows"),
        F.sqrt(F.avg(F.when(F.col("scorable"), err * err))).alias("rmse"),
    )


def fit_als(train: DataFrame, rank: int = RANK, max_iter: int = MAX_ITER, reg: float = REG_PARAM, seed: int = SEED) -> ALSModel:
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        userCol=USER,
        itemCol=ITEM,
        ratingCol=RATING,
        coldStartStrategy="drop",
        seed=seed,
    )
    return als.fit(train.select(USER, ITEM, F.col(RATING).cast("float").alias(RATING)))


def ranked(recommendations: DataFrame) -> DataFrame:
    """One row per (user, rank) from the recommendation arrays."""
    exploded = recommendations.select(USER, F.posexplode("recommendations").alias("_pos", "_rec"))
    return exploded.select(
        USER,
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col(f"_rec.{ITEM}").alias(ITEM),
        F.col("_rec.rating").alias("rating"),
    )


def title_per_item(lookup: DataFrame) -> DataFrame:
    """The smallest title of every product, so each item has one title."""
    return lookup.groupBy(ITEM).agg(F.min("product_title").alias("product_title"))


def with_fold(train: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Training rows with ``fold``; all ratings of a customer and product share one."""
    return train.withColumn("fold", key_hash(interaction_key()) % folds)


def cross_validate(train: DataFrame, candidates: tuple[float, ...] = CANDIDATES, folds: int = FOLDS) -> dict[float, tuple[int, float | None]]:
    """For each regularisation, the predicted rows over all folds and their RMSE.

    A fold's ratings are predicted by a model of the other folds. Only those whose customer
    and product both occur there are judged, so every candidate is judged on the same rows.
    """
    rows, errors = with_fold(train, folds), dict.fromkeys(candidates, (0, 0.0))
    for fold in range(folds):
        split = rows.withColumn("split", F.when(F.col("fold") == fold, "test").otherwise("train"))
        judged = tag_scorable(split).where("scorable").select(USER, ITEM, RATING).persist()
        others = split.where(F.col("split") == "train").select(USER, ITEM, RATING).persist()
        if not judged.isEmpty():
            for reg in candidates:
                error = F.col("prediction") - F.col(RATING)
                n, squares = fit_als(others, reg=reg).transform(judged).agg(F.count(F.lit(1)), F.sum(error * error)).first()
                errors[reg] = (errors[reg][0] + n, errors[reg][1] + squares)
        judged.unpersist()
        others.unpersist()
    return {reg: (n, (squares / n) ** 0.5 if n else None) for reg, (n, squares) in errors.items()}


def best_candidate(results: dict[float, tuple[int, float | None]]) -> float:
    """The regularisation with the lowest RMSE; the smallest one if there are several or none."""
    return min(results, key=lambda reg: (float("inf") if results[reg][1] is None else results[reg][1], reg))


def most_reviewed(train: DataFrame, top: int = TOP_K) -> DataFrame:
    """The products with the most customers; the smaller id first if equal."""
    return train.groupBy(ITEM).agg(F.count_distinct(USER).alias("customers")).orderBy(F.desc("customers"), ITEM).limit(top).select(ITEM)


def list_recall(judged: DataFrame, lists: dict[str, DataFrame]) -> DataFrame:
    """How many of the ``judged`` pairs of customer and product each method lists.

    A list either has one row for each customer and product, or the products that everyone gets.
    """
    found = None
    for method, items in lists.items():
        keys = [name for name in (USER, ITEM) if name in items.columns]
        counts = judged.join(items.withColumn("hit", F.lit(1)), keys, "left").agg(
            F.count_distinct(USER).alias("customers"), F.count(F.lit(1)).alias("judged_pairs"), F.count("hit").alias("hits")
        )
        row = counts.select(F.lit(method).alias("method"), "*")
        found = row if found is None else found.unionByName(row)
    return found.withColumn("recall", F.when(F.col("judged_pairs") > 0, F.col("hits") / F.col("judged_pairs")))
