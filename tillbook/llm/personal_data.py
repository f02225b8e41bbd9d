"""Detect personal data (PII) with built-in Spark functions: regex matching, validation and context scoring.

The patterns use possessive quantifiers and lookbehinds so that Java's regex engine neither recurses on a long
run nor restarts at each of its characters. They match the same text as their unoptimized equivalents.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.evaluation import once
from tillbook.llm.corpus import text_or_empty

# Scores are points out of 100. The context window is measured in code points before and after a span.
CONTEXT_BONUS = 30
CONTEXT_PENALTY = 25
CONTEXT_BEFORE = 40
CONTEXT_AFTER = 20

# Words that suggest a false positive: a dummy value or some other kind of number.
NEGATIVE_CONTEXT_WORDS = (
    "example",
    "sample",
    "dummy",
    "placeholder",
    "version",
    "isbn",
    "sku",
    "serial",
    "invoice",
    "order",
)

# The length of an IBAN by country, as registered under ISO 13616.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU",
    21: "CH HR LI LV",
    22: "BG BH DE GB GE IE ME RS",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ CY HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW",
    31: "MT",
}

_SUMS_PER_CHUNK = 256


@dataclass(frozen=True)
class Detector:
    """A detector for one kind of PII. ``pattern`` runs only on texts that match the cheaper ``hint`` prefilter."""

    kind: str
    pattern: str
    hint: str
    points: int
    context_words: tuple[str, ...]
    confirm: Callable[[Column], Column] | None = None


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def _make_luhn_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (position % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    def validate(match: Column) -> Column:
        checksum = _array_sum(
            F.transform(F.split(F.reverse(_extract_digits(match)), ""), weight_digit)
        )
        return F.when(
            _make_digit_count_validator(min_digits, max_digits)(match),
            checksum % 10 == 0,
        ).otherwise(False)

    return validate


def _passes_mod_97(match: Column) -> Column:
    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
    )
    return remainder == 1


def _has_valid_octets(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|0000$")


def _build_iban_pattern() -> str:
    alternatives = (
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    )
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(alternatives)})\b"


_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "kreditkarte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "tel",
    "telephone",
    "call",
    "mobile",
    "cell",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

# High-confidence formats: these reach the default minimum score even next to a negative context word.
BASE_DETECTORS = (
    Detector(
        "email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        points=90,
        context_words=("email", "mail", "contact", "kontakt", "courriel", "correo"),
    ),
    Detector(
        "ip",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        hint="[0-9]",
        points=75,
        context_words=("ip", "address", "host", "server", "client", "login"),
        confirm=_has_valid_octets,
    ),
    Detector(
        "card",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        hint="[0-9]",
        points=80,
        context_words=_CARD_WORDS,
        confirm=_make_luhn_validator(16, 19),
    ),
    Detector(
        "phone",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        hint="[0-9]",
        points=75,
        context_words=_PHONE_WORDS,
        confirm=_make_digit_count_validator(8, 15),
    ),
)

# Additional detectors. Those with fewer than 50 points need a context word to reach the default minimum score.
EXTRA_DETECTORS = (
    Detector(
        "iban",
        pattern=_build_iban_pattern(),
        hint="[0-9]",
        points=70,
        context_words=(
            "iban",
            "account",
            "bank",
            "transfer",
            "konto",
            "compte",
            "cuenta",
        ),
        confirm=_passes_mod_97,
    ),
    Detector(
        "short_card",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        hint="[0-9]",
        points=40,
        context_words=_CARD_WORDS,
        confirm=_make_luhn_validator(13, 15),
    ),
    Detector(
        "local_phone",
        pattern=r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        hint="[0-9]",
        points=35,
        context_words=_PHONE_WORDS,
    ),
    Detector(
        "ssn",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint="[0-9]",
        points=40,
        context_words=("ssn", "social security", "taxpayer"),
        confirm=_is_valid_ssn,
    ),
    Detector(
        "secret",
        pattern=r"[A-Za-z0-9_-]{32,}+",
        hint="[0-9]",
        points=35,
        context_words=("token", "secret", "password", "key", "apikey", "bearer"),
        confirm=lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
    ),
)


def find_personal_data(
    docs_df: DataFrame,
    *,
    detectors: Sequence[Detector] = BASE_DETECTORS + EXTRA_DETECTORS,
    min_score: int = 50,
) -> DataFrame:
    """Add ``spans``: each match's ``kind``, ``start``, ``end`` and ``score``, ordered by detector and then start.

    Offsets are zero-based code point positions, and the end is exclusive. Each detector takes its pattern's
    leftmost non-overlapping matches; a match that fails validation is dropped without retrying its substrings.
    Spans of different kinds may overlap. A null or empty text has no spans. Rows are processed independently,
    without a shuffle, so duplicate rows get identical spans and empty input gives empty output.
    """
    text = text_or_empty()
    hints = list(dict.fromkeys(detector.hint for detector in detectors))

    def run_detectors(hint_matches: Column) -> Column:
        span_arrays = [
            F.when(
                hint_matches[hints.index(detector.hint)], _find_spans(text, detector)
            ).otherwise(F.array())
            for detector in detectors
        ]
        return F.filter(F.concat(*span_arrays), lambda span: span["score"] >= min_score)

    return docs_df.withColumn(
        "spans", once(F.array(*map(text.rlike, hints)), run_detectors)
    )


def _find_spans(text: Column, detector: Detector) -> Column:
    """Return the detector's matches as spans, with a null for each match that fails validation.

    Spark has no function that returns all match offsets, so they are computed as a cumulative sum of the lengths
    of the matches and the gaps between them. The gaps also provide each match's context.
    """

    def build_spans(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]

        def build_span(end: Column, i: Column) -> Column:
            match = matches[i]
            before = F.substring(gaps[i], -CONTEXT_BEFORE, CONTEXT_BEFORE)
            after = gaps[i + 1]
            context = F.concat_ws(" ", before, F.substring(after, 1, CONTEXT_AFTER))
            span = F.struct(
                F.lit(detector.kind).alias("kind"),
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                once(
                    context, lambda context_text: _score_match(context_text, detector)
                ).alias("score"),
            )
            return F.when(detector.confirm(match), span) if detector.confirm else span

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(once(segment_lengths, _cumulative_sums), build_span)

    matches = F.regexp_extract_all(text, F.lit(detector.pattern), 0)
    return once(
        F.struct(
            matches.alias("matches"), F.split(text, detector.pattern).alias("gaps")
        ),
        build_spans,
    )


def _score_match(context: Column, detector: Detector) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"
        ).cast("int")

    score = detector.points + CONTEXT_BONUS * contains_any(detector.context_words)
    return F.least(
        score - CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS), F.lit(100)
    )


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def _cumulative_sums(numbers: Column) -> Column:
    """Return inclusive prefix sums. Long arrays are processed in chunks because each append copies the array."""

    def prefix_sums(values: Column, start: Column) -> Column:
        initial = F.array(start).cast("array<int>")
        return F.aggregate(
            values,
            initial,
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def accumulate_chunks(chunks: Column) -> Column:
        return once(
            prefix_sums(F.transform(chunks, _array_sum), F.lit(0)),
            lambda offsets: F.transform(
                chunks,
                lambda chunk, i: F.slice(
                    prefix_sums(chunk, offsets[i]), 2, _SUMS_PER_CHUNK
                ),
            ),
        )

    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(_SUMS_PER_CHUNK)
    )
    return F.flatten(
        once(
            F.transform(
                chunk_starts, lambda start: F.slice(numbers, start, _SUMS_PER_CHUNK)
            ),
            accumulate_chunks,
        )
    )
