"""Text cleaning and tests on text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from contact values before they are checked or compared:
# line feed, carriage return, tab, hyphen and space.
CONTACT_NOISE = "[\\n\\r\\t\\- ]"
# The common CJK ideograph block, U+4E00..U+9FA5: text still holding a place name.
CJK_PATTERN = "[一-龥]"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """NULL or the empty string."""
    c = col_(c)
    return c.isNull() | (c == "")


def strip_line_breaks(c: Column | str) -> Column:
    """Removes line feeds and carriage returns (extracts keep one record per line)."""
    return F.translate(col_(c), "\n\r", "")


def clean_contact(c: Column | str) -> Column:
    """Trimmed contact text without line breaks, tabs, hyphens and spaces; NULL -> ''."""
    return F.coalesce(F.regexp_replace(F.trim(col_(c)), CONTACT_NOISE, ""), F.lit(""))


def has_cjk(c: Column | str) -> Column:
    return col_(c).rlike(CJK_PATTERN)


def _drop_last(c: Column) -> Column:
    return F.substring(c, F.lit(1), F.length(c) - 1)


def normalize_city(c: Column | str) -> Column:
    """City name as the area table spells it; the first rule that applies wins:
    a doubled final '市' loses one, text after the first '省' is the city, and
    any other name gets '市' appended. NULL stays NULL."""
    c = col_(c)
    after_province = F.substring(c, F.instr(c, "省") + 1, F.length(c))
    return (F.when(c.endswith("市市"), _drop_last(c))
            .when(F.instr(c, "省") > 0, after_province)
            .otherwise(F.concat(c, F.lit("市"))))


def normalize_province(c: Column | str) -> Column:
    """Province without a final '省'; NULL stays NULL."""
    c = col_(c)
    return F.when(c.endswith("省"), _drop_last(c)).otherwise(c)


def split_tokens(c: Column | str) -> Column:
    """Split on each single space; empty tokens at the end are dropped, empty
    tokens before or between others are kept (Java ``String.split`` rules)."""
    c = col_(c)
    # Trailing spaces only ever produce trailing empty tokens; a text that is
    # empty once they are gone has no token at all.
    trimmed = F.regexp_replace(c, " +\\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " "))


def is_integer_text(c: Column | str) -> Column:
    """Non-empty and fully matching ``[-+]?[0-9]*`` (a lone sign passes)."""
    c = col_(c)
    return (c != "") & c.rlike("^[-+]?[0-9]*\\z")


# Mail addresses accepted by the contact checks.
MAIL_PATTERN = "^[a-zA-Z0-9_.-]+@[a-zA-Z0-9-]+(\\.[a-zA-Z0-9-]+)*\\.[a-zA-Z0-9]{2,6}\\z"


def is_mail(c: Column | str) -> Column:
    return col_(c).rlike(MAIL_PATTERN)
