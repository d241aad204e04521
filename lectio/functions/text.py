"""Text normalisation expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab..CR, space, NEL, no-break space, ogham
# space mark, en quad..hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space, ideographic space.
UNICODE_WHITE_SPACE = (
    "\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)


def clean_description(col: Column) -> Column:
    """Collapse each run of space, LF, CR and tab into one space, then strip spaces.

    Other characters, including no-break and other Unicode spaces, are kept;
    null stays null.  Idempotent.
    """
    return F.trim(F.regexp_replace(col, "[ \\n\\r\\t]+", " "))


def trim_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode White_Space; inner spacing is kept."""
    ws = UNICODE_WHITE_SPACE
    return F.regexp_replace(col, f"^[{ws}]+|[{ws}]+\\z", "")


def is_ascii_digits(col: Column) -> Column:
    """True when the text is one or more ASCII digits 0-9 and nothing else."""
    return col.rlike("^[0-9]+\\z")


def is_blank(col: Column) -> Column:
    """True for null or empty text."""
    return col.isNull() | (col == "")
