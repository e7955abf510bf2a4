"""Column expressions: rating parsing, key hashing and text splitting."""

from revista.functions.dates import utc_date
from revista.functions.hashing import key_hash, unit_hash
from revista.functions.ratings import int_star_rating, rating_value, sentiment_label, valid_star
from revista.functions.text import (
    normalize_tokens,
    split_sentences,
    tokenize_sentences,
    tokenize_text,
    word_count,
)

__all__ = [
    "int_star_rating",
    "key_hash",
    "normalize_tokens",
    "rating_value",
    "sentiment_label",
    "split_sentences",
    "tokenize_sentences",
    "tokenize_text",
    "unit_hash",
    "utc_date",
    "valid_star",
    "word_count",
]
