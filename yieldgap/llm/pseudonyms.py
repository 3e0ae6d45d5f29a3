"""Format-preserving PII pseudonymization using only built-in Spark SQL functions.

Each value that passes validation is mapped to another valid value of the same format by a keyed permutation. The
mapping is deterministic across documents and collision-free, with no lookup table to build, join or secure.
Anyone with the key can reverse it, and the hashed key is visible in query plans.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_max,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    find_in_set,
    flatten,
    floor,
    format_string,
    from_json,
    greatest,
    left,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from yieldgap.llm.feistel import FeistelNetwork
from yieldgap.llm.frames import bind_once

FIRST_YEAR, YEARS, LEAP_DAY = 1900, 200, 229
# Character ranges to permute: digits and Latin, Greek and Cyrillic letters. Each character stays within its range.
ALPHABETS = (
    "0-9",
    "A-Z",
    "a-z",
    "À-Ö",
    "Ø-Þ",
    "ß-ö",
    "ø-ÿ",
    "Ā-ſ",
    "Α-Ρ",
    "Σ-Ϋ",
    "ά-ώ",
    "Ѐ-Я",
    "а-џ",
)
HEXADECIMAL = ("0-9", "A-F", "a-f")
LETTERS = "".join(ALPHABETS[1:])
# Country codes by IBAN length, from the public ISO 13616 registry.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
MONTHS = "January February March April May June July August September October November December".split()
MONTH_NAME = f"(?:{'|'.join(MONTHS)})"
# Match boundaries: no adjacent letter or digit is allowed, except for a time component after a date.
BEFORE = "(?<![0-9A-Za-z])"
AFTER = r"(?:(?![0-9A-Za-z])|(?=T\d\d:))"


@dataclass(frozen=True)
class PiiFormat:
    """The regex, validator and replacement function for one PII format."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    replace: Callable[[Column, FeistelNetwork], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<int>")


def _extract_numbers(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d+"), 0).cast("array<int>")


def _permute_characters(
    value: Column,
    cipher: FeistelNetwork,
    domain: str,
    ranges: tuple[str, ...] = ALPHABETS[:3],
) -> Column:
    """Permute a value's digits and letters. Separators and case are preserved and do not affect the permutation."""
    alphabets = lit(
        [
            "".join(map(chr, range(ord(first), ord(last) + 1)))
            for first, _, last in ranges
        ]
    )
    char_pattern = f"[{''.join(ranges)}]"
    separator_pattern = f"[^{''.join(ranges)}]*"

    def attach_alphabet(token: Column) -> Column:
        alphabet = F.filter(
            alphabets, lambda characters: characters.contains(left(token, lit(1)))
        )[0]
        return struct(token.alias("piece"), alphabet.alias("alphabet"))

    def replace_character(token: Column, digit: Column) -> Column:
        return overlay(token.piece, token.alphabet.substr(digit + 1, lit(1)), 1)

    def permute_tokens(tagged_tokens: Column) -> Column:
        digits = transform(
            tagged_tokens,
            lambda token: position(left(token.piece, lit(1)), token.alphabet) - 1,
        )
        permuted = cipher.permute(
            digits,
            transform(tagged_tokens.alphabet, lambda alphabet: length(alphabet)),
            domain,
        )
        return zip_with(tagged_tokens, permuted, replace_character)

    tokens = regexp_extract_all(value, lit(char_pattern + separator_pattern), 0)
    return concat_ws(
        "",
        regexp_extract(value, f"^{separator_pattern}", 0),
        bind_once(transform(tokens, attach_alphabet), permute_tokens),
    )


def _luhn_remainder(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return aggregate(
        transform(F.reverse(_extract_digits(value)), weight_digit),
        lit(0),
        lambda acc, x: (acc + x) % 10,
    )


def _pseudonymize_card(value: Column, cipher: FeistelNetwork) -> Column:
    """Pseudonymize a card number, preserving the first digit (the network) and recomputing the check digit."""
    account = _permute_characters(
        substr(value, lit(2), length(value) - 2), cipher, "card"
    )

    def append_check_digit(payload: Column) -> Column:
        return concat(
            payload,
            pmod(-_luhn_remainder(concat(payload, lit("0"))), 10).cast("string"),
        )

    return bind_once(concat(left(value, lit(1)), account), append_check_digit)


def _iban_remainder(value: Column) -> Column:
    rotated = concat(substr(value, lit(5)), left(value, lit(4)))

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            remainder * when(character < "A", 10).otherwise(100)
            + conv(character, 36, 10).cast("int")
        ) % 97

    return aggregate(
        regexp_extract_all(rotated, lit(r"\S"), 0), lit(0), update_remainder
    )


def _pseudonymize_iban(value: Column, cipher: FeistelNetwork) -> Column:
    """Pseudonymize an IBAN, preserving the country code and recomputing both check digits."""
    account = _permute_characters(substr(value, lit(5)), cipher, "iban")
    placeholder_iban = concat(left(value, lit(2)), lit("00"), account)
    return bind_once(
        placeholder_iban,
        lambda iban: overlay(
            iban, format_string("%02d", 98 - _iban_remainder(iban)), 3
        ),
    )


def _pseudonymize_phone(value: Column, cipher: FeistelNetwork) -> Column:
    """Pseudonymize only the national number, so it maps consistently with or without a country code."""
    country_code = regexp_extract(value, r"^\+(?:\d{1,3}(?=\D)|\d)", 0)
    return concat(
        country_code,
        _permute_characters(substr(value, length(country_code) + 1), cipher, "phone"),
    )


def _pseudonymize_ssn(value: Column, cipher: FeistelNetwork) -> Column:
    """Pseudonymize an SSN within the valid ranges: area 1-899 (excluding 666), group 1-99 and serial 1-9999."""
    area, group, serial = (_extract_numbers(value)[i] for i in range(3))
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    return bind_once(cipher.permute(digits, lit([898, 99, 9999]), "ssn"), format_ssn)


def _pseudonymize_ip_address(value: Column, cipher: FeistelNetwork) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = _extract_numbers(value)
    lower_bounds = transform(
        octets, lambda octet: when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = transform(
        octets, lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
    )
    digits = cipher.permute(
        zip_with(octets, lower_bounds, lambda octet, low: octet - low), radices, "ip"
    )
    return array_join(
        zip_with(digits, lower_bounds, lambda digit, low: (digit + low).cast("string")),
        ".",
    )


def _pseudonymize_email(value: Column, cipher: FeistelNetwork) -> Column:
    """Pseudonymize an email address, preserving only the top-level domain."""
    tld = substring_index(value, ".", -1)
    prefix = left(value, length(value) - length(tld))
    return concat(_permute_characters(prefix, cipher, "email", ALPHABETS), tld)


def _group_days_by_shape() -> list[list[int]]:
    """Group the days of the year, encoded as ``100 * month + day``, by their shape when formatted.

    A shape is the digit count of the month and day, plus whether the day could be parsed as a month.
    The leap day has its own group.
    """

    def get_shape(month_day: int) -> tuple[bool, ...]:
        return (
            month_day == LEAP_DAY,
            month_day >= 1000,
            month_day % 100 > 9,
            month_day % 100 > 12,
        )

    days = (date(2000, 1, 1) + timedelta(offset) for offset in range(366))
    return [
        list(group)
        for _, group in groupby(
            sorted((100 * day.month + day.day for day in days), key=get_shape),
            get_shape,
        )
    ]


def _build_date_format(pattern: str, field_order: str) -> PiiFormat:
    """Build a PII format for dates whose year, month and day appear in ``field_order``.

    A date maps to the same pseudonym in every format. Its shape is preserved, so it parses with the original format.
    """
    has_month_name = MONTH_NAME in pattern

    def parse_date(value: Column) -> Column:
        year, month, day = (
            split(value, r"\W+")[field_order.index(field)] for field in "ymd"
        )
        if has_month_name:
            month = find_in_set(month, lit(",".join(MONTHS))).cast("string")
        return concat_ws("-", year, month, day).try_cast("date")

    def replace(value: Column, cipher: FeistelNetwork) -> Column:
        def format_date(permuted: Column) -> Column:
            original_parts = split(value, r"\W+")
            separators = regexp_extract_all(value, lit(r"\W+"), 0)
            parts = [
                lpad(permuted[field].cast("string"), length(original_parts[i]), "0")
                for i, field in enumerate(field_order)
            ]
            if has_month_name:
                parts[field_order.index("m")] = lit(MONTHS)[permuted["m"] - 1]
            return concat(parts[0], separators[0], parts[1], separators[1], parts[2])

        return bind_once(
            bind_once(parse_date(value), lambda day: _permute_day(day, cipher)),
            format_date,
        )

    return PiiFormat(
        "date",
        pattern,
        lambda value: (F.year(parse_date(value)) - FIRST_YEAR).between(0, YEARS - 1),
        replace,
    )


def _permute_day(day: Column, cipher: FeistelNetwork) -> Column:
    """Map a date to one of the same shape, as a struct of ``y``, ``m`` and ``d``. Leap days map to leap days."""
    month_day = 100 * F.month(day) + F.day(day)
    shape_groups = from_json(lit(str(_group_days_by_shape())), "array<array<int>>")
    shape_group = F.filter(
        shape_groups, lambda group: array_contains(group, month_day)
    )[0]
    year_step = when(month_day == LEAP_DAY, 4).otherwise(1)
    base_year = FIRST_YEAR + when(month_day == LEAP_DAY, 4).otherwise(0)
    digits = array(
        floor((F.year(day) - base_year) / year_step),
        array_position(shape_group, month_day) - 1,
    )
    radices = array(
        floor((FIRST_YEAR + YEARS - base_year) / year_step), size(shape_group)
    )

    def decode_date(permuted: Column) -> Column:
        year = base_year + year_step * permuted[0]
        new_month_day = shape_group[permuted[1].cast("int")]
        return struct(
            year.alias("y"),
            (new_month_day / 100).cast("int").alias("m"),
            (new_month_day % 100).alias("d"),
        )

    return bind_once(cipher.permute(digits, radices, "date"), decode_date)


def _is_valid_iban(value: Column) -> Column:
    return _iban_remainder(value) == 1


OCTET = r"(?:[1-9]\d{0,2}|0)"
PII_FORMATS = (
    PiiFormat(
        "email",
        rf"[0-9{LETTERS}_.%+-]{{1,64}}+@(?:[0-9{LETTERS}-]{{1,63}}\.){{1,8}}[{LETTERS}]{{2,24}}",
        lambda value: length(value) <= 254,
        _pseudonymize_email,
    ),
    PiiFormat(
        "card",
        # Do not mistake a year followed by four digit groups for the first group of a card number.
        r"(?<!\d\.)(?:\d{13,19}|(?!(?:19|20)\d\d(?:[ -]\d{4}){4})\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})",
        lambda value: _luhn_remainder(value) == 0,
        _pseudonymize_card,
    ),
    PiiFormat(
        "iban",
        "|".join(
            rf"(?:{'|'.join(codes.split())})\d\d(?: ?[0-9A-Z]){{{n - 4}}}"
            for n, codes in IBAN_LENGTHS.items()
        ),
        _is_valid_iban,
        _pseudonymize_iban,
    ),
    PiiFormat(
        "iban",
        # Fallback for other countries and lengths, unless the second group is itself the start of an IBAN.
        r"[A-Z]{2}\d\d(?! [A-Z]{2}\d\d )(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: \d{1,3})?)",
        _is_valid_iban,
        _pseudonymize_iban,
    ),
    PiiFormat(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
        _pseudonymize_ssn,
    ),
    PiiFormat(
        "ip",
        rf"(?<!\d\.){OCTET}(?:\.{OCTET}){{3}}(?!\.\d)",
        lambda value: array_max(_extract_numbers(value)) <= 255,
        _pseudonymize_ip_address,
    ),
    PiiFormat(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}",
        lambda value: size(_extract_digits(value)).between(8, 15),
        _pseudonymize_phone,
    ),
    _build_date_format(r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d", "ymd"),
    _build_date_format(r"\d\d?/\d\d?/\d{4}", "mdy"),
    _build_date_format(r"\d\d/\d\d?/\d{4}|\d\d\.\d\d\.\d{4}", "dmy"),
    _build_date_format(rf"{MONTH_NAME} [1-9]\d?, \d{{4}}", "mdy"),
    _build_date_format(rf"[1-9]\d? {MONTH_NAME} \d{{4}}", "dmy"),
    PiiFormat(
        "token",
        r"\p{XDigit}{32,128}+",
        lambda value: value.rlike(r"\d") & value.rlike(r"\D"),
        lambda value, cipher: _permute_characters(value, cipher, "token", HEXADECIMAL),
    ),
    PiiFormat(
        "token",
        "A[KS]IA[0-9A-Z]{16}",
        lambda _: lit(True),
        lambda value, cipher: overlay(
            value, _permute_characters(substr(value, lit(5)), cipher, "key id"), 5
        ),
    ),
)
# Cheap prefilter that rejects most words before the full patterns are evaluated.
PREFILTER_PATTERN = (
    rf"(?=[\d(+]|[a-zA-ZÀ-џ]{{0,128}}+(?:[\d_%+@-]|\.\S)|{MONTH_NAME} \d|A[KS]IA)"
)
# Zero-width match at each candidate start, so an invalid candidate cannot hide a valid value inside it.
CANDIDATE_START_PATTERN = f"{BEFORE}{PREFILTER_PATTERN}(?=(?:{'|'.join(fmt.pattern for fmt in PII_FORMATS)}){AFTER})"
MAX_CANDIDATE_LENGTH = 640
# Process text in segments to avoid quadratic cost. Segments end at boundaries that no PII value can cross.
SEGMENT_PATTERN = r"(?s).{1,4000}+.*?(?:[\n\t;!?|\"]|, (?!\d{4})|[a-z] (?=[a-z])|\z)"


def replace_pii(text: Column, key: str, reverse: bool = False) -> Column:
    """Return a struct of the pseudonymized ``text`` and the ``kinds`` of PII replaced, in order of appearance.

    Supports card numbers (Luhn), IBANs (modulo 97), US social security numbers, IPv4 addresses, phone numbers, valid
    dates from 1900 to 2099 (ambiguous slash dates are parsed month first), email addresses, long hexadecimal tokens
    and cloud access key IDs. Invalid values and null text are unchanged. If valid values overlap, the first is used.
    ``reverse`` restores the originals, unless a pseudonym and adjacent text happen to form an overlapping valid value.
    """
    cipher = FeistelNetwork(key, inverse=reverse)
    empty_kinds = array().cast("array<string>")

    def make_state(output: Column, kinds: Column, skip_chars: Column) -> Column:
        """Build the scan state. ``skip_chars`` counts upcoming characters consumed by the last replacement."""
        return struct(
            output.alias("text"), kinds.alias("kinds"), skip_chars.alias("covered")
        )

    def try_replace(fmt: PiiFormat, lookahead: Column) -> Column:
        def replace_if_valid(value: Column) -> Column:
            replacement = make_state(
                fmt.replace(value, cipher), lit([fmt.kind]), length(value)
            )
            return when(value != "", when(fmt.is_valid(value), replacement))

        return bind_once(
            regexp_extract(lookahead, f"^(?:{fmt.pattern}){AFTER}", 0), replace_if_valid
        )

    def process_candidate(state: Column, candidate: Column) -> Column:
        def append_replacement(replacement: Column) -> Column:
            output = concat(
                state.text,
                replacement.text,
                substr(candidate.piece, replacement.covered + 1),
            )
            skip_chars = greatest(replacement.covered - length(candidate.piece), lit(0))
            return make_state(
                output, concat(state.kinds, replacement.kinds), skip_chars
            )

        replaced = when(
            state.covered == 0,
            coalesce(*(try_replace(fmt, candidate.ahead) for fmt in PII_FORMATS)),
        )
        return bind_once(
            coalesce(replaced, make_state(lit(""), empty_kinds, state.covered)),
            append_replacement,
        )

    def pseudonymize_segment(segment: Column) -> Column:
        def scan_candidates(lookaheads: Column) -> Column:
            # Prepend a space so the split always yields a leading piece, even if a candidate starts the segment.
            pieces = split(concat(lit(" "), segment), CANDIDATE_START_PATTERN).alias(
                "piece"
            )
            candidates = arrays_zip(
                pieces, array_prepend(lookaheads, "").alias("ahead")
            )
            final_state = aggregate(
                candidates, make_state(lit(""), empty_kinds, lit(1)), process_candidate
            )
            return when(size(lookaheads) > 0, final_state).otherwise(
                make_state(segment, empty_kinds, lit(0))
            )

        return bind_once(
            regexp_extract_all(
                segment,
                lit(f"{CANDIDATE_START_PATTERN}(?=(.{{1,{MAX_CANDIDATE_LENGTH}}}))"),
                1,
            ),
            scan_candidates,
        )

    def concat_segments(segments: Column) -> Column:
        output = when(text.isNotNull(), array_join(segments.text, ""))
        return struct(output.alias("text"), flatten(segments.kinds).alias("kinds"))

    return bind_once(
        transform(
            regexp_extract_all(coalesce(text, lit("")), lit(SEGMENT_PATTERN), 0),
            pseudonymize_segment,
        ),
        concat_segments,
    )


def pseudonymize(documents: DataFrame, key: str, reverse: bool = False) -> DataFrame:
    """Apply :func:`replace_pii` to each row's full ``text``, preserving duplicate rows and all other columns."""
    return documents.withColumn("text", replace_pii(col("text"), key, reverse).text)
