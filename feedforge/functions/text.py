"""Text cleanup for generated replies and broker values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored Markdown fences: an opening run of three backticks, with an
# optional language tag of letters that ends its line, and a closing run of
# three backticks.
OPENING_FENCE = r"^```(?:[A-Za-z]+(?=[ \t]*(?:\r?\n|$)))?"
CLOSING_FENCE = r"```$"
EDGE_SPACE = r"^\s+|\s+$"


def strip_space(text: Column) -> Column:
    return F.regexp_replace(text, EDGE_SPACE, "")


def strip_fences(text: Column) -> Column:
    """Remove surrounding white space and anchored code fences."""
    t = strip_space(text)
    t = F.regexp_replace(t, OPENING_FENCE, "")
    t = F.regexp_replace(t, CLOSING_FENCE, "")
    return strip_space(t)


def utf8_text(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))
