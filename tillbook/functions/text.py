"""Text helpers for defaults, ids and masking."""

from pyspark.sql import Column
from pyspark.sql import functions as F

VISIBLE_CHARACTERS = 4


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def default_if_empty(text: Column, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return non_empty(text).otherwise(default)


def mask(text: Column) -> Column:
    """Mask all but the last four characters with '*'. Values of four characters or fewer are fully masked."""
    length = F.char_length(text)
    visible = F.when(
        length > VISIBLE_CHARACTERS, F.right(text, F.lit(VISIBLE_CHARACTERS))
    ).otherwise("")
    return F.lpad(visible, length, "*")


def deterministic_uuid(*columns: Column | str) -> Column:
    """Hash the columns into a UUID-formatted id that is stable across task retries."""
    digest = F.md5(F.to_json(F.struct(*columns)))
    return F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
