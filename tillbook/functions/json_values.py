"""Lenient parsing of JSON with inconsistent key names and value types, built on Spark's VARIANT type."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps a value's first character to its JSON type. Any other character starts a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_END_SENTINEL = "end of document"

# Match numeric values of object members, except those known to round-trip through VARIANT unchanged.
_MEMBER_END_PATTERN = r"\s*[,}]"
_LOSSLESS_NUMBER_PATTERN = r"0|-?[1-9]\d{0,37}|-?[1-9]\d{0,17}\.\d{0,17}[1-9]"
_LOSSY_NUMBER_PATTERN = rf"(?!(?:{_LOSSLESS_NUMBER_PATTERN}){_MEMBER_END_PATTERN})-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?(?={_MEMBER_END_PATTERN})"


@dataclass(frozen=True)
class Json:
    """A JSON value in a VARIANT column. Paths are relative, dot-separated keys; '' refers to the value itself."""

    variant: Column
    root: str = "$"

    @classmethod
    def document(cls, column_name: str) -> "Json":
        """Wrap the document in a column created by ``with_parsed_json``."""
        return cls(F.col(column_name), "$[0]")

    def get(self, path: str, data_type: str) -> Column:
        """Return the value at ``path``, or null if it is missing or cannot be cast to ``data_type``."""
        return F.try_variant_get(
            self.variant, f"{self.root}.{path}" if path else self.root, data_type
        )

    def text(self, path: str = "") -> Column:
        """Return strings unchanged and any other value as JSON text."""
        return self.get(path, "string")

    def token(self, path: str = "") -> Column:
        """Serialise the value as JSON, which reveals its type. For scalars this is cheaper than any cast."""
        return F.to_json(
            self.get(path, "variant") if path or self.root != "$" else self.variant
        )

    def integer(self) -> Column:
        """Parse a number (truncated toward zero) or digit string. Return 0 for null or '', and null if invalid."""
        token = self.token()
        whole_number = F.get(
            F.regexp_extract_all(token, F.lit(r"^-?\d+\z"), 0), 0
        ).try_cast("long")
        fallback = F.when(token.rlike(r'^(-?\d|"[+-]?\d+")'), self.get("", "bigint"))
        return F.coalesce(
            whole_number, fallback.when(~token.isin("null", '""'), None).otherwise(0)
        )

    def length(self, path: str) -> Column:
        """Return the length of an array without copying its elements, or null for non-arrays."""
        return F.array_size(self.get(path, "array<struct<>>"))

    def string(self, path: str) -> Column:
        """Return the value if it is a JSON string, otherwise null."""
        return F.when(self.token(path).startswith('"'), self.text(path))

    def number(self, path: str) -> Column:
        """Return the value if it is a JSON number, otherwise null."""
        token = self.token(path)
        return F.when(token.rlike(r"^-?\d"), token.cast("double"))

    def is_object(self, path: str = "") -> Column:
        return self.get(path, "struct<>").isNotNull()

    def kind(self, path: str = "") -> Column:
        """Return the JSON type: object, array, string, boolean, number or null (also used for missing values)."""
        type_map = F.map_from_arrays(
            F.lit(list(_JSON_TYPE_BY_FIRST_CHAR)),
            F.lit(list(_JSON_TYPE_BY_FIRST_CHAR.values())),
        )
        first_char = F.substring(F.coalesce(self.token(path), F.lit("null")), 1, 1)
        return F.coalesce(F.try_element_at(type_map, first_char), F.lit("number"))


def coalesce_variants(*variants: Column) -> Column:
    """Return the first VARIANT that is neither missing nor JSON null, even if it is '', 0 or an unexpected type."""
    return F.coalesce(
        *(F.when(~F.is_variant_null(variant), variant) for variant in variants)
    )


def build_struct_type(types_by_path: Mapping[str, str]) -> str:
    """Build a DDL struct type from a mapping of dotted paths to data types.

    Casting to this type reads all keys in a single pass. Per-key lookups are slowest for missing keys, and
    alternative key spellings are usually missing.
    """
    fields, nested = {}, {}
    for path, data_type in types_by_path.items():
        key, _, subpath = path.partition(".")
        if subpath:
            nested.setdefault(key, {})[subpath] = data_type
        else:
            fields[key] = data_type
    fields |= {
        key: build_struct_type(child_types) for key, child_types in nested.items()
    }
    return (
        f"struct<{','.join(f'{key}:{data_type}' for key, data_type in fields.items())}>"
    )


def with_parsed_json(
    df: DataFrame, output_column: str, text_column: str, text_keys: Sequence[str] = ()
) -> DataFrame:
    """Parse a text column once per row. The output is null unless the entire text is valid JSON.

    Spark's parser stops after the first value and ignores the rest. Wrapping the text in an array that ends
    with a sentinel makes trailing garbage a parse error. Read the result with ``Json.document``.

    The parser also normalises 12.0 to 12 and rounds very long numbers, which would make distinct ids collide.
    Such numbers are preserved verbatim as strings when their key is in ``text_keys``, at any depth.
    """
    text = (
        _quote_lossy_numbers(F.col(text_column), text_keys)
        if text_keys
        else F.col(text_column)
    )
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))
    validated = F.filter(
        F.array(parsed),
        lambda value: F.try_variant_get(value, "$[1]", "string") == _END_SENTINEL,
    )
    return df.withColumn(output_column, F.explode_outer(validated))


def _quote_lossy_numbers(text: Column, keys: Sequence[str]) -> Column:
    """Quote lossy numbers under ``keys``. They are rare, so a cheap pre-check guards the regex over all keys."""
    member_pattern = (
        rf'([{{,]\s*"(?:{"|".join(keys)})"\s*:\s*)({_LOSSY_NUMBER_PATTERN})'
    )
    return F.when(
        text.rlike(rf":\s*{_LOSSY_NUMBER_PATTERN}"),
        F.regexp_replace(text, member_pattern, '$1"$2"'),
    ).otherwise(text)
