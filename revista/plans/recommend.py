"""The recommender job and its named queries.

Command line::

    python -m revista.plans.recommend [lake] [output] [table] [start] [end] [category]

Trains ALS on one category's ratings, prints the test RMSE and the top-10
lists of three customers, and saves the model with its id mappings and the
titled recommendations under ``output``.
"""

from __future__ import annotations

import sys

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revista.operators import recommender as ops
from revista.operators.cleaning import DEFAULT_CATEGORY, recommender_interactions as select_interactions
from revista.operators.loading import in_window
from revista.plans.cli import job_arguments
from revista.plans.common import REPORT_END, REPORT_START, SQL_INT_RATING, lake_window, table, table_version
from revista.session import get_session, scratch_path
from revista.sources.lake import read_lake

REC_START = "2015-01-01"
REC_END = "2015-01-31"
TUNED_MODEL = "als_tuned"  # beside the id mappings it needs

# Folders prepared in this process, by table version, window and category, and those with a model.
_prepared: dict[tuple, str] = {}
_trained: set[str] = set()


def prepare(interactions: DataFrame, output: str) -> None:
    """Dense ids, split, training and test rows, all written under ``output``
    so every later step reads fixed ids and a fixed split."""
    customers, products = ops.id_maps(interactions)
    customers.write.mode("overwrite").parquet(f"{output}/customers")
    products.write.mode("overwrite").parquet(f"{output}/products")
    spark = interactions.sparkSession
    customers = spark.read.parquet(f"{output}/customers")
    products = spark.read.parquet(f"{output}/products")
    rows = ops.split_interactions(ops.with_ids(interactions, customers, products))
    rows.write.mode("overwrite").parquet(f"{output}/interactions")


def fit(spark: SparkSession, output: str) -> ALSModel:
    rows = spark.read.parquet(f"{output}/interactions")
    model = ops.fit_als(rows.where(F.col("split") == "train"))
    model.write().overwrite().save(f"{output}/als")
    return model


def prepared_window(spark: SparkSession, tables: str, start=REC_START, end=REC_END, category: str = DEFAULT_CATEGORY) -> str:
    """Folder with the ids and split ratings of a window, without a model."""
    key = (tables, table_version(spark, tables, "reviews"), str(start), str(end), category)
    if key not in _prepared:
        output = scratch_path(spark, "recommender")
        prepare(select_interactions(lake_window(spark, tables, start, end), category), output)
        _prepared[key] = output
    return _prepared[key]


def train_window(spark: SparkSession, tables: str, start=REC_START, end=REC_END, category: str = DEFAULT_CATEGORY) -> str:
    """The same folder with a trained model."""
    output = prepared_window(spark, tables, start, end, category)
    if output not in _trained:
        fit(spark, output)
        _trained.add(output)
    return output


def recommender_interactions(spark: SparkSession, tables: str, start=REC_START, end=REC_END, category: str = DEFAULT_CATEGORY) -> DataFrame:
    return select_interactions(lake_window(spark, tables, start, end), category)


def dense_customer_ids(spark: SparkSession, tables: str, start=REC_START, end=REC_END, category: str = DEFAULT_CATEGORY) -> DataFrame:
    return ops.dense_ids(recommender_interactions(spark, tables, start, end, category), "customer_id", ops.USER)


def dense_product_ids(spark: SparkSession, tables: str, start=REC_START, end=REC_END, category: str = DEFAULT_CATEGORY) -> DataFrame:
    return ops.dense_ids(recommender_interactions(spark, tables, start, end, category), "product_id", ops.ITEM)


def _rows(spark, tables, start, end, category) -> DataFrame:
    return spark.read.parquet(f"{prepared_window(spark, tables, start, end, category)}/interactions")


def product_title_lookup(spark: SparkSession, tables: str, start=REC_START, end=REC_END, category: str = DEFAULT_CATEGORY) -> DataFrame:
    return _rows(spark, tables, start, end, category).select(ops.ITEM, "product_title").distinct()


def interaction_split(spark: SparkSession, tables: str, start=REC_START, end=REC_END, category: str = DEFAULT_CATEGORY) -> DataFrame:
    return _rows(spark, tables, start, end, category).select(
        "customer_id", "product_id", ops.USER, ops.ITEM, ops.RATING, "split"
    )


def cold_start_survivors(spark: SparkSession, tables: str, start=REC_START, end=REC_END, category: str = DEFAULT_CATEGORY) -> DataFrame:
    return ops.cold_start_survivors(interaction_split(spark, tables, start, end, category))


def mean_rating_baseline_rmse(spark: SparkSession, tables: str, start=REC_START, end=REC_END, category: str = DEFAULT_CATEGORY) -> DataFrame:
    return ops.mean_baseline_rmse(interaction_split(spark, tables, start, end, category))


def _model(spark, tables, start, end, category) -> ALSModel:
    return ALSModel.load(f"{train_window(spark, tables, start, end, category)}/als")


def als_test_rmse(spark: SparkSession, tables: str, start=REC_START, end=REC_END, category: str = DEFAULT_CATEGORY) -> DataFrame:
    rows = interaction_split(spark, tables, start, end, category)
    return ops.model_rmse(_model(spark, tables, start, end, category), rows)


def recommend_all_users(spark: SparkSession, tables: str, start=REC_START, end=REC_END, category: str = DEFAULT_CATEGORY) -> DataFrame:
    return _model(spark, tables, start, end, category).recommendForAllUsers(ops.TOP_K)


def recommend_first_users(spark: SparkSession, tables: str, start=REC_START, end=REC_END, category: str = DEFAULT_CATEGORY, n: int = 3) -> DataFrame:
    rows = interaction_split(spark, tables, start, end, category)
    first = rows.select(ops.USER).distinct().orderBy(ops.USER).limit(n)
    return _model(spark, tables, start, end, category).recommendForUserSubset(first, ops.TOP_K)


def tune(spark: SparkSession, output: str, candidates: tuple[float, ...] = ops.CANDIDATES) -> DataFrame:
    """Choose the regularisation by cross-validation on the training rows of ``output``.

    The model refitted with it on all training rows is saved beside the id mappings. The
    test rows only judge that model. Without training rows no model is saved.
    """
    rows = spark.read.parquet(f"{output}/interactions")
    train = rows.where(F.col("split") == "train").persist()
    results = ops.cross_validate(train, candidates)
    best, rmse = ops.best_candidate(results), None
    if not train.isEmpty():
        model = ops.fit_als(train, reg=best)
        model.write().overwrite().save(f"{output}/{TUNED_MODEL}")
        rmse = ops.model_rmse(model, rows).first().rmse
    train.unpersist()
    table = [(reg, n, error, reg == best, rmse if reg == best else None) for reg, (n, error) in results.items()]
    return spark.createDataFrame(table, "regularisation double, validation_rows bigint, validation_rmse double, selected boolean, test_rmse double")


def tune_recommender(
    spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END, category: str = DEFAULT_CATEGORY, candidates: tuple[float, ...] = ops.CANDIDATES
) -> DataFrame:
    """Validation error of each regularisation, and the test error of the chosen one."""
    return tune(spark, prepared_window(spark, tables, start, end, category), candidates)


def recommendation_recall(spark: SparkSession, tables: str, start=REPORT_START, end=REPORT_END, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Share of later ratings that the recommended lists hold, next to a list of bestsellers."""
    rows = interaction_split(spark, tables, start, end, category)
    train = rows.where(F.col("split") == "train").select(ops.USER, ops.ITEM)
    judged = ops.cold_start_survivors(rows).select(ops.USER, ops.ITEM).distinct().persist()
    lists = {"factors": train.limit(0), "most_reviewed": ops.most_reviewed(train)}
    if not judged.isEmpty():
        model = _model(spark, tables, start, end, category)
        lists["factors"] = ops.ranked(model.recommendForUserSubset(judged.select(ops.USER).distinct(), ops.TOP_K)).select(ops.USER, ops.ITEM)
    return ops.list_recall(judged, lists)


def titled_recommendations(spark: SparkSession, output: str, model: ALSModel) -> DataFrame:
    """One row per (customer, rank) with original ids, title and score."""
    ranked = ops.ranked(model.recommendForAllUsers(ops.TOP_K))
    customers = spark.read.parquet(f"{output}/customers")
    products = spark.read.parquet(f"{output}/products")
    titles = ops.title_per_item(spark.read.parquet(f"{output}/interactions").select(ops.ITEM, "product_title"))
    out = ranked.join(customers, ops.USER).join(products, ops.ITEM).join(titles, ops.ITEM, "left")
    return out.select(ops.USER, "rank", "customer_id", ops.ITEM, "product_id", "product_title", "rating")


def recommend_products(spark: SparkSession, tables: str, start=REC_START, end=REC_END, category: str = DEFAULT_CATEGORY) -> DataFrame:
    output = train_window(spark, tables, start, end, category)
    return titled_recommendations(spark, output, ALSModel.load(f"{output}/als"))


def answer_requests(customers: DataFrame, products: DataFrame, model: ALSModel, requests: DataFrame, category: str) -> DataFrame:
    """Ten products per served request: the request's category must equal the
    model's exactly and its customer must have trained the model."""
    served = requests.where(F.col("product_category") == F.lit(category)).select("request_id", "customer_id")
    users = served.join(customers, "customer_id")
    recs = ops.ranked(model.recommendForUserSubset(users.select(ops.USER).distinct(), ops.TOP_K))
    out = users.join(recs, ops.USER).join(products, ops.ITEM)
    return out.select("request_id", "rank", "customer_id", "product_id", F.col("rating").alias("score"))


def recommend_for_requests(spark: SparkSession, tables: str, start=REC_START, end=REC_END, category: str = DEFAULT_CATEGORY) -> DataFrame:
    output = train_window(spark, tables, start, end, category)
    customers, products = (spark.read.parquet(f"{output}/{name}") for name in ("customers", "products"))
    return answer_requests(customers, products, ALSModel.load(f"{output}/als"), table(spark, tables, "rec_requests"), category)


def recommend(spark: SparkSession, lake: str, output: str, table_name: str = "reviews", start=REC_START, end=REC_END, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """The recommender job: train, report RMSE, show three customers' lists,
    save the model, id mappings and titled recommendations under ``output``."""
    rows = read_lake(spark, lake, table_name).where(in_window(start, end))
    prepare(select_interactions(rows, category), output)
    model = fit(spark, output)
    split_rows = spark.read.parquet(f"{output}/interactions")
    print(ops.model_rmse(model, split_rows).first())
    titled = titled_recommendations(spark, output, model)
    titled.write.mode("overwrite").parquet(f"{output}/recommendations")
    saved = spark.read.parquet(f"{output}/recommendations")
    first = split_rows.select(ops.USER).distinct().orderBy(ops.USER).limit(3)
    saved.join(first, ops.USER, "left_semi").orderBy(ops.USER, "rank").show(30, truncate=False)
    return saved


_REC_SQL_ROWS = f"""
SELECT customer_id, product_id, product_title, int_star_rating FROM (
  SELECT *, {SQL_INT_RATING} AS int_star_rating FROM reviews
  WHERE review_id IS NOT NULL AND review_date BETWEEN DATE '{REC_START}' AND DATE '{REC_END}'
    AND product_category = 'PC') r
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND product_title IS NOT NULL
  AND int_star_rating BETWEEN 1 AND 5
"""

RECOMMENDER_INTERACTIONS_SQL = _REC_SQL_ROWS

DENSE_CUSTOMER_IDS_SQL = f"""
SELECT customer_id, CAST(dense_rank() OVER (ORDER BY customer_id) AS INTEGER) AS int_customer_id
FROM (SELECT DISTINCT customer_id FROM ({_REC_SQL_ROWS}) r) d
"""

DENSE_PRODUCT_IDS_SQL = f"""
SELECT product_id, CAST(dense_rank() OVER (ORDER BY product_id) AS INTEGER) AS int_product_id
FROM (SELECT DISTINCT product_id FROM ({_REC_SQL_ROWS}) r) d
"""

INTERACTION_SPLIT_SQL = f"""
SELECT r.customer_id, r.product_id, c.int_customer_id, p.int_product_id, r.int_star_rating,
  CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(r.customer_id AS VARCHAR) || ':' || r.product_id), 1, 8))::UBIGINT
       AS DOUBLE) / 4294967296.0 < 0.3 THEN 'test' ELSE 'train' END AS split
FROM ({_REC_SQL_ROWS}) r JOIN ({DENSE_CUSTOMER_IDS_SQL}) c USING (customer_id) JOIN ({DENSE_PRODUCT_IDS_SQL}) p USING (product_id)
"""

PRODUCT_TITLE_LOOKUP_SQL = f"""
SELECT DISTINCT p.int_product_id, r.product_title FROM ({_REC_SQL_ROWS}) r JOIN ({DENSE_PRODUCT_IDS_SQL}) p USING (product_id)
"""

COLD_START_SURVIVORS_SQL = f"""
WITH s AS ({INTERACTION_SPLIT_SQL})
SELECT customer_id, product_id, int_customer_id, int_product_id, int_star_rating FROM s
WHERE split = 'test'
  AND int_customer_id IN (SELECT int_customer_id FROM s WHERE split = 'train')
  AND int_product_id IN (SELECT int_product_id FROM s WHERE split = 'train')
"""

MEAN_RATING_BASELINE_RMSE_SQL = f"""
WITH s AS ({INTERACTION_SPLIT_SQL}),
t AS (SELECT count(*) AS train_rows, avg(int_star_rating) AS train_mean FROM s WHERE split = 'train'),
c AS ({COLD_START_SURVIVORS_SQL})
SELECT t.train_rows, (SELECT count(*) FROM c) AS scored_rows, t.train_mean,
  (SELECT sqrt(avg((int_star_rating - t.train_mean) ^ 2)) FROM c) AS rmse
FROM t
"""


def main(argv: list[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    a = job_arguments(
        argv,
        ["lake", "output", "table", "start", "end", "category"],
        {"lake": "lake", "output": "recommender", "table": "reviews", "start": REC_START, "end": REC_END, "category": DEFAULT_CATEGORY},
        "recommend [lake] [output] [table] [start] [end] [category]",
    )
    spark = get_session("revista-recommend")
    recommend(spark, a["lake"], a["output"], a["table"], a["start"], a["end"], a["category"])


if __name__ == "__main__":
    main()
