"""Text cleaning and tokenization, with separate rules for headlines, transcripts and article bodies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerpress.functions.columns import ColumnOrName

_URL_PATTERN = r"http\P{IsWhite_Space}+\p{IsWhite_Space}*"
_SINGLE_LINE_TAG_PATTERN = r"<[^>\v]*+>"


def text_hash(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 hash of the text, for use as a grouping or join key."""
    return F.unhex(F.sha2(text, 256))


def clean_headline(text: ColumnOrName) -> Column:
    """Lowercase the text and remove URLs, digits and punctuation without inserting spaces. Symbols are preserved."""
    return F.regexp_replace(
        F.regexp_replace(F.lower(text), _URL_PATTERN, ""), r"[\p{Nd}\p{P}]+", ""
    )


def clean_transcript(text: ColumnOrName) -> Column:
    """Lowercase the text, replace tags, digits and punctuation with spaces, then collapse and trim whitespace."""
    untagged = F.regexp_replace(F.lower(text), _SINGLE_LINE_TAG_PATTERN, " ")
    return F.trim(F.regexp_replace(untagged, r"[\p{Nd}\p{P}\p{IsWhite_Space}]+", " "))


def extract_words(text: ColumnOrName) -> Column:
    """Extract words (maximal sequences of Unicode letters and marks) from cleaned text."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), 0)


def clean_body(text: ColumnOrName) -> Column:
    """Lowercase the text and remove ASCII punctuation, symbols and digits without inserting spaces."""
    return F.regexp_replace(F.lower(text), r"[\p{Punct}0-9]+", "")


def tokenize_body(text: ColumnOrName, min_length: int = 3) -> Column:
    """Apply :func:`clean_body`, split on ASCII whitespace and drop tokens shorter than ``min_length``."""
    return F.regexp_extract_all(clean_body(text), F.lit(rf"\S{{{min_length},}}"), 0)


def word_count(text: ColumnOrName) -> Column:
    """Count tokens separated by ASCII whitespace. Returns null for null input."""
    return F.regexp_count(text, F.lit(r"\S+"))
