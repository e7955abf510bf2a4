"""Row selection for the reports, the classifier and the recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revista.functions.ratings import sentiment_label, valid_star
from revista.functions.text import word_count
from revista.schema import ANALYTICAL_COLUMNS, REQUIRED_FOR_REPORTS

MIN_WORDS = 3
MAX_WORDS = 2000
DEFAULT_CATEGORY = "PC"


def clean_reviews(lake: DataFrame) -> DataFrame:
    """Rows with every required field, plus ``word_count`` and ``year``."""
    rows = lake.select(*ANALYTICAL_COLUMNS).dropna(how="any", subset=REQUIRED_FOR_REPORTS)
    return rows.withColumns({"word_count": word_count("review_body"), "year": F.year("review_date")})


def sentiment_input(lake: DataFrame, min_words: int = MIN_WORDS, max_words: int = MAX_WORDS, also: tuple[str, ...] = ()) -> DataFrame:
    """Labelled texts: a plain 1-5 rating, a body of min..max words; ``also`` names further columns to keep."""
    rows = lake.where(F.col("review_id").isNotNull() & F.col("review_body").isNotNull())
    rows = rows.select(
        "review_id",
        "star_rating",
        "review_body",
        sentiment_label("star_rating").alias("label"),
        word_count("review_body").alias("word_count"),
        *also,
    )
    return rows.where(F.col("label").isNotNull() & F.col("word_count").between(min_words, max_words))


def recommender_interactions(lake: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Explicit ratings of one category: customer, product, title, rating 1-5."""
    rows = lake.where(F.col("product_category") == F.lit(category))
    rows = rows.select("customer_id", "product_id", "product_title", "int_star_rating")
    return rows.dropna(how="any").where(valid_star("int_star_rating"))
