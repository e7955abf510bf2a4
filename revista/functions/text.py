"""Text expressions for review bodies, all evaluated inside the JVM.

Whitespace means space, tab, line feed, carriage return, form feed and
vertical tab, which is exactly Java's ``\\s``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sentence starts at a non-space character and runs through the first run of
# sentence marks followed by whitespace or the end of the text.
SENTENCE_PATTERN = r"(?s)\S.*?(?:[.!?]+(?:\s|\z)|\z)"

# A token is a word (letters and digits of any script, joined by single
# apostrophes, dots or hyphens) or any one other non-space character.
WHITESPACE = " \t\n\r\f\u000b"

TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:['.-][\p{L}\p{N}]+)*|[^\s\p{L}\p{N}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_count(text="review_body") -> Column:
    """Pieces after splitting at whitespace runs, counting empty edge pieces."""
    return F.size(F.split(_col(text), r"\s+", -1))


def split_sentences(text="review_body") -> Column:
    """The text cut into trimmed sentences, in order."""
    pieces = F.regexp_extract_all(_col(text), F.lit(SENTENCE_PATTERN), 0)
    return F.transform(pieces, lambda s: F.trim(s, F.lit(WHITESPACE)))


def tokenize_text(text="review_body") -> Column:
    """Word and punctuation tokens of a whole text.

    Sentences always end at whitespace and tokens never contain it, so this is
    the same as tokenizing every sentence and concatenating the results, in a
    single regex pass.
    """
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def tokenize_sentences(sentences="sentences") -> Column:
    """Tokens of an array of sentences, flattened in order."""
    return F.flatten(
        F.transform(_col(sentences), lambda s: F.regexp_extract_all(s, F.lit(TOKEN_PATTERN), 0))
    )


def normalize_tokens(tokens="lemmas") -> Column:
    """Lower-case ASCII words: keep letters, ``.`` and ``-``, strip non-letters at
    both ends, lower-case, and drop tokens left empty."""

    def clean(t: Column) -> Column:
        t = F.regexp_replace(t, r"[^A-Za-z.\-]", "")
        t = F.regexp_replace(t, r"^[.\-]+|[.\-]+$", "")
        return F.lower(t)

    return F.filter(F.transform(_col(tokens), clean), lambda t: t != F.lit(""))
