"""Text normalization and similarity expressions for fuzzy name matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 7


def normalize_text(column: Column | str) -> Column:
    """Lowercase text and keep only letters and decimal digits; null if the result is empty."""
    return F.nullif(
        F.regexp_replace(F.lower(column), r"[^\p{L}\p{Nd}]+", ""), F.lit("")
    )


def normalize_phone(column: Column | str) -> Column:
    """Strip non-digits from a phone number; null for bare extensions and all-zero placeholders."""
    digits = F.regexp_replace(column, "[^0-9]+", "")
    return F.regexp_substr(digits, F.lit(f"^(?!0*$)[0-9]{{{MIN_PHONE_DIGITS},}}$"))


def trigrams(column: Column | str) -> Column:
    """Return the distinct character trigrams; empty if the text has fewer than three code points."""
    return F.array_distinct(F.regexp_extract_all(column, F.lit("(?s)(?=(.{3}))."), 1))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two sets; null if both are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    return F.try_divide(
        intersection_size, F.size(left) + F.size(right) - intersection_size
    )


def edit_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Levenshtein similarity in [0, 1], normalized by the longer length; null if either is null."""
    return 1 - F.try_divide(
        F.levenshtein(left, right), F.greatest(F.length(left), F.length(right))
    )
