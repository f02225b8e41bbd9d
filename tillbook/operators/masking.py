"""Mask card and approval numbers in stored payments and raw JSON."""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.evaluation import with_computed_columns
from tillbook.functions.text import mask, non_empty
from tillbook.operators.pages import deduplicate_pages, page_body, with_parsed_body

# JSON keys in the feed that hold sensitive numbers.
CARD_KEYS = ("cardNo", "card_no")
APPROVAL_KEYS = ("approvedNo", "approved_no")

_STRING_OR_NUMBER = r'"(?:[^"\\]++|\\.)*+"|-?\d[\d.eE+-]*+'

# This control character can't occur unescaped in JSON, so it is a safe delimiter.
_SPLIT_MARKER = "\x01"


def mask_payments(payments: DataFrame) -> DataFrame:
    """Mask ``approved_no``, converting empty strings to null."""
    return payments.withColumn("approved_no", mask(non_empty(F.col("approved_no"))))


def mask_pages(pages: DataFrame) -> DataFrame:
    """Mask and count strings and numbers under sensitive keys, keeping only pages whose body is a JSON object.

    The body is split around each sensitive value and rejoined after masking, which preserves all other bytes.
    Valid JSON has no unescaped quotes inside strings, so the regex matches only actual keys. A value nested
    under several sensitive keys is attributed to the innermost one.
    """
    sensitive_keys = CARD_KEYS + APPROVAL_KEYS
    body = F.col("response_body")
    first_chars = "".join(key[0] for key in sensitive_keys)
    key_pattern = rf'"(?=[{first_chars}\\])(?<!\\")(?:{"|".join(map(_spellings, sensitive_keys))})"'
    delimited_nested = _delimit_nested_values(
        F.when(body.rlike(key_pattern + r"\s*:\s*[\[{]"), body), key_pattern
    )
    delimited_flat = F.regexp_replace(
        body,
        rf"(({key_pattern})\s*:\s*)({_STRING_OR_NUMBER})",
        f"$1{_SPLIT_MARKER}$2{_SPLIT_MARKER}$3{_SPLIT_MARKER}",
    )
    # Segments repeat in groups of three: unchanged text, sensitive key, value to mask.
    segments = F.split(F.coalesce(delimited_nested, delimited_flat), _SPLIT_MARKER)

    def mask_segment(segment: Column, index: Column) -> Column:
        return F.when(index % 3 == 0, segment).when(
            index % 3 == 2, _mask_json_token(segment)
        )

    def count_masked_values(key_names: tuple[str, ...]) -> Column:
        matched_keys = F.filter(
            "pieces",
            lambda segment, index: F.when(
                index % 3 == 1, _decode_json_token(segment)
            ).isin(*key_names),
        )
        return F.size(matched_keys).cast("long")

    valid_pages = with_parsed_body(deduplicate_pages(pages)).where(
        page_body().is_object()
    )
    return (
        with_computed_columns(
            valid_pages.withColumn("cut", segments),
            F.struct(F.col("cut").alias("pieces")),
        )
        .withColumn(
            "response_body", F.array_join(F.transform("pieces", mask_segment), "")
        )
        .select(
            *pages.columns,
            count_masked_values(CARD_KEYS).alias("cards_masked"),
            count_masked_values(APPROVAL_KEYS).alias("approvals_masked"),
        )
    )


def _delimit_nested_values(body: Column, key: str) -> Column:
    """Delimit values in arrays or objects under a sensitive key. This rare case needs a UDF, as a regex can't balance brackets."""
    token_pattern = re.compile(
        rf"(?P<sensitive>{key})\s*:|(?P<scalar>{_STRING_OR_NUMBER})(?P<colon>\s*:)?|[\[\]{{}},]"
    )

    def insert_delimiters(text: str) -> str:
        # Track the active sensitive key for each open bracket and for the next value.
        key_stack, current_key = [None], None

        def replace_token(match: re.Match) -> str:
            nonlocal current_key
            if match["scalar"]:
                return (
                    f"{_SPLIT_MARKER}{current_key}{_SPLIT_MARKER}{match[0]}{_SPLIT_MARKER}"
                    if current_key and not match["colon"]
                    else match[0]
                )
            if match[0] in "[{":
                key_stack.append(current_key)
            elif match[0] in "]}":
                key_stack.pop()
            current_key = match["sensitive"] or key_stack[-1]
            return match[0]

        return token_pattern.sub(replace_token, text)

    @F.arrow_udf("string")
    def insert_delimiters_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [text and insert_delimiters(text) for text in bodies.to_pylist()],
            pa.string(),
        )

    return insert_delimiters_udf(body)


def _spellings(key: str) -> str:
    """Build a regex that matches ``key`` with each character written literally or as a Unicode escape."""
    return "".join(
        rf"(?:{character}|\\u(?i:{ord(character):04x}))" for character in key
    )


def _decode_json_token(token: Column) -> Column:
    """Decode a JSON string or number token to text. Numbers are left unparsed to avoid precision loss."""
    return F.when(token.startswith('"'), F.parse_json(token).cast("string")).otherwise(
        token
    )


def _mask_json_token(token: Column) -> Column:
    return F.to_json(mask(_decode_json_token(token)).cast("variant"))
