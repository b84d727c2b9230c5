"""Screening of free text such as review comments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a valid review text may contain, besides CJK U+4E00..U+9FA5,
# ASCII letters and digits: this punctuation list plus the ASCII double quote.
ALLOWED_PUNCTUATION = "[]-_+{}:：“<>`?!—·~@#$%^&*()、，。；‘【】！￥…（）\""

VERDICT_EMPTY = "empty"
VERDICT_BLANK = "blank"
VERDICT_NOT_ALLOWED = "not_allowed"
VERDICT_VALID = "valid"


def _char_class() -> str:
    escaped = "".join("\\" + ch if ch in "[]-\\^&" else ch for ch in ALLOWED_PUNCTUATION)
    return "[\\x{4E00}-\\x{9FA5}A-Za-z0-9" + escaped + "]"


BLANK_PATTERN = r"\A[\x00-\x20]+\z"
VALID_PATTERN = r"\A" + _char_class() + r"+\z"


def text_verdict(text: Column) -> Column:
    """empty, blank, not_allowed or valid, tested in that order."""
    return (F.when(text.isNull() | (text == ""), VERDICT_EMPTY)
            .when(text.rlike(BLANK_PATTERN), VERDICT_BLANK)
            .when(text.rlike(VALID_PATTERN), VERDICT_VALID)
            .otherwise(VERDICT_NOT_ALLOWED))


WHITE_SPACE_EDGES = r"\A[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+\z"


def strip_unicode_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner spaces."""
    return F.regexp_replace(text, WHITE_SPACE_EDGES, "")
