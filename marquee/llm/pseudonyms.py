"""Replace PII with format-preserving pseudonyms, using only SQL expressions.

Each valid value of a format is encoded as a few integers, each with its own radix. A keyed Feistel network permutes
those integers within their ranges (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", CT-RSA 2002), and the
result is formatted with the original punctuation. A pseudonym is therefore valid and has the same format as the value.
Equal values get equal pseudonyms across documents, and across all formats that can represent the pseudonym. Distinct
values in the same format never collide, and the mapping is reversible with the key. No shuffle is required.
"""

from __future__ import annotations

import datetime
import hashlib
import string
from collections.abc import Callable, Collection, Sequence
from functools import cache, partial
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.arrays import let
from marquee.functions.numbers import integer_divide
from marquee.llm.documents import unique_column_name
from marquee.operators.staging import with_column_no_inline

FEISTEL_ROUNDS = 10
FIRST_DATE = datetime.date(1900, 1, 1)
LAST_DATE = datetime.date(2099, 12, 31)
# These radices multiply to the number of days from FIRST_DATE to LAST_DATE, inclusive.
_DATE_RANGES = [17, 4297]
# Over a fifth of all dates fit any given layout, so cycle walking exceeds this limit with probability below 1e-17.
_MAX_DATE_STEPS = 160
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_CYRILLIC = "".join(map(chr, range(ord("а"), ord("я") + 1)))
# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}

# Takes an array of integers, an array of their radices and a tweak; returns the permuted integers.
PermuteFn = Callable[[Column, Column, Column], Column]


class PiiFormat(NamedTuple):
    """A PII regex and a function that returns the pseudonym for a match, or null if the match fails validation."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, PermuteFn], Column]


def _pseudonymise_card(
    match: Column, permute: PermuteFn, mistyped: bool = False
) -> Column:
    """Pseudonymise a Luhn-valid card number, preserving the first digit, which identifies the card network.

    With ``mistyped``, accept 16-digit numbers that fail the Luhn check instead, and preserve the checksum error.
    """

    def rewrite_digits(digits: Column) -> Column:
        payload = F.left(digits, F.length(digits) - 1)
        checksum_error = _digits_to_long(F.right(digits, F.lit(1))) - _luhn_check_digit(
            payload
        )
        is_valid = (
            (checksum_error != 0) & (F.length(digits) == 16)
            if mistyped
            else checksum_error == 0
        )
        permuted = _permute_suffix(
            F.lit(1), payload, F.left(payload, F.lit(1)), permute
        )
        return F.when(
            is_valid,
            let(
                permuted,
                lambda x: F.concat(
                    x, F.pmod(_luhn_check_digit(x) + checksum_error, F.lit(10))
                ),
            ),
        )

    return _replace_digits(match, rewrite_digits)


def _pseudonymise_phone(match: Column, permute: PermuteFn) -> Column:
    """Permute the last ten digits of a phone number, always preserving the first digit of a country code."""

    def rewrite_digits(digits: Column) -> Column:
        prefix_length = F.greatest(
            F.length(digits) - 10, match.startswith("+").cast("int")
        )
        return _permute_suffix(prefix_length, digits, F.lit(""), permute)

    return _replace_digits(match, rewrite_digits)


def _pseudonymise_ssn(match: Column, permute: PermuteFn) -> Column:
    """Pseudonymise an SSN with area 001-899 (excluding 666), group 01-99 and serial number 0001-9999."""
    area, group, serial = (_digits_to_long(F.split(match, "-")[i]) for i in range(3))
    numbers = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid, let(permute(numbers, F.lit([898, 99, 9999]), F.lit("")), format_ssn)
    )


def _pseudonymise_ip_address(match: Column, permute: PermuteFn) -> Column:
    """Pseudonymise an IPv4 address (octets up to 255, no leading zeros), preserving each octet's digit count."""
    octets = F.split(match, r"\.")

    def lookup_by_width(*options: int) -> Column:
        return F.transform(
            octets, lambda octet: F.element_at(F.lit(list(options)), F.length(octet))
        )

    numbers = F.zip_with(
        octets,
        lookup_by_width(0, 10, 100),
        lambda octet, minimum: _digits_to_long(octet) - minimum,
    )
    new_octets = F.zip_with(
        permute(numbers, lookup_by_width(10, 90, 156), F.lit("")),
        lookup_by_width(0, 10, 100),
        lambda a, b: a + b,
    )
    is_valid = F.forall(
        octets,
        lambda octet: (_digits_to_long(octet) <= 255)
        & (_digits_to_long(octet).cast("string") == octet),
    )
    return F.when(is_valid, F.array_join(new_octets.cast("array<string>"), "."))


def _pseudonymise_date(match: Column, permute: PermuteFn) -> Column:
    """Pseudonymise a valid date between ``FIRST_DATE`` and ``LAST_DATE``, with the year first or last.

    When the year is last, slashes imply month-first and other separators day-first, unless only the other order is
    valid. Cycle walking repeats the permutation until the date fits the same field widths and parses in the same order.
    """
    separator = F.regexp_extract(match, r"\D", 0)
    radices = F.lit(_DATE_RANGES)
    low_radix = _DATE_RANGES[1]

    def rewrite_parts(parts: Column) -> Column:
        is_year_first = F.length(parts[0]) == 4
        first = _digits_to_long(parts[0])
        second = _digits_to_long(parts[1])
        is_swapped = ~is_year_first & (
            F.when(separator == "/", first).otherwise(second) > 12
        )
        # Indices of the year, month and day in parts.
        field_order = F.when(is_year_first, F.lit([0, 1, 2])).when(
            (separator == "/") != is_swapped, F.lit([2, 0, 1])
        )
        return let(
            field_order.otherwise(F.lit([2, 1, 0])),
            lambda order: rewrite_with_order(parts, order, is_swapped),
        )

    def rewrite_with_order(parts: Column, order: Column, is_swapped: Column) -> Column:
        def permute_date(date: Column) -> Column:
            day_offset = F.date_diff(date, F.lit(FIRST_DATE))
            permuted = permute(
                F.array(integer_divide(day_offset, low_radix), day_offset % low_radix),
                radices,
                F.lit(""),
            )
            return let(
                permuted,
                lambda x: F.date_add(
                    F.lit(FIRST_DATE), (x[0] * low_radix + x[1]).cast("int")
                ),
            )

        def format_date(date: Column) -> Column:
            def format_part(original: Column, index: Column) -> Column:
                value = F.when(index == order[0], F.year(date)).when(
                    index == order[1], F.month(date)
                )
                digits = value.otherwise(F.day(date)).cast("string")
                return F.lpad(
                    digits, F.greatest(F.length(original), F.length(digits)), "0"
                )

            return F.call_function(
                "array_join", F.transform(parts, format_part), separator
            )

        def cycle_walk(date: Column, step: Column) -> Column:
            fits_layout = (F.length(format_date(date)) == F.length(match)) & (
                ~is_swapped | (F.day(date) > 12)
            )
            return F.when((step > 0) & fits_layout, date).otherwise(permute_date(date))

        parsed_date = F.array_join(
            F.transform(order, lambda index: parts[index]), "-"
        ).try_cast("date")
        steps = F.sequence(
            F.lit(0),
            F.when(is_swapped | (F.length(match) < 10), _MAX_DATE_STEPS).otherwise(0),
        )
        return F.when(
            parsed_date.between(FIRST_DATE, LAST_DATE),
            F.aggregate(steps, parsed_date, cycle_walk, format_date),
        )

    return let(F.split(match, r"\D"), rewrite_parts)


def _pseudonymise_iban(match: Column, permute: PermuteFn) -> Column:
    """Pseudonymise an IBAN that passes the mod-97 check, preserving the country and recomputing the check digits."""
    country = F.substring(match, 1, 2)
    compact_iban = F.replace(match, F.lit(" "))

    def build_iban(account: Column) -> Column:
        def update_mod97(acc: Column, character: Column) -> Column:
            return (
                _digits_to_long(F.concat(acc.cast("string"), F.conv(character, 36, 10)))
                % 97
            )

        remainder = F.aggregate(
            F.split(F.concat(account, country, F.lit("00")), ""),
            F.lit(0).cast("long"),
            update_mod97,
        )
        return F.format_string("%s%02d%s", country, 98 - remainder, account)

    original_account = F.substr(compact_iban, F.lit(5))
    new_iban = let(
        _permute_characters(
            original_account, [string.ascii_lowercase], country, permute
        ),
        build_iban,
    )
    return F.when(
        build_iban(original_account) == compact_iban,
        _interleave(F.split(match, r"\w"), F.split(new_iban, "")),
    )


def _pseudonymise_email(match: Column, permute: PermuteFn) -> Column:
    """Permute the digits and the Latin and Cyrillic letters of the local part, preserving the domain."""
    local_part = F.substring_index(match, "@", 1)
    domain = F.substring_index(match, "@", -1)
    alphabets = [string.ascii_lowercase, _ACCENTED, _CYRILLIC]
    return F.concat(
        _permute_characters(local_part, alphabets, F.lower(domain), permute),
        F.lit("@"),
        domain,
    )


def _pseudonymise_hex_token(match: Column, permute: PermuteFn) -> Column:
    """Pseudonymise a long hex string, such as a key or access token, if it contains both digits and letters."""
    return F.when(
        match.rlike(r"\d") & match.rlike(r"\D"),
        _permute_characters(match, ["abcdef"], F.lit(""), permute),
    )


def _build_iban_pattern(length: int, countries: str) -> str:
    n_groups, remainder = divmod(length - 4, 4)
    grouped_pattern = rf"(?: [A-Z\d]{{4}}){{{n_groups}}}" + (
        rf" [A-Z\d]{{{remainder}}}" if remainder else ""
    )
    return rf"(?:{countries.replace(' ', '|')})\d\d(?:[A-Z\d]{{{length - 4}}}|{grouped_pattern})"


_IBAN_PATTERN = rf"(?=[A-Z][A-Z]\d)(?:{'|'.join(starmap(_build_iban_pattern, IBAN_COUNTRIES.items()))})"
_LETTER_RANGES = r"A-Za-zÀ-ÖØ-öø-ɏЀ-ӿ"
_EMAIL_PATTERN = rf"[A-Za-zА-я\d][{_LETTER_RANGES}\d_.%+-]{{0,63}}+@(?:[{_LETTER_RANGES}\d-]{{1,63}}+\.){{1,8}}[A-Za-z]{{2,24}}+"
_IP_ADDRESS_PATTERN = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4}|\d\d?\.\d\d?\.\d{4}"
_UK_PHONE_PATTERN = r"0\d\d \d{4} \d{4}|0\d{3} \d{3} \d{4}|0\d{4} \d{6}"
_CARD_PATTERN = r"\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{4,5}"
_NORTH_AMERICAN_PHONE_PATTERN = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{3} ?\d{3}[ -]?\d{4}"
PII_FORMATS = (
    PiiFormat("email", _EMAIL_PATTERN, _pseudonymise_email),
    PiiFormat("bank_account", _IBAN_PATTERN, _pseudonymise_iban),
    PiiFormat("secret", r"[\dA-Fa-f]{32,128}+", _pseudonymise_hex_token),
    PiiFormat("card", _CARD_PATTERN, _pseudonymise_card),
    PiiFormat(
        "mistyped_card", _CARD_PATTERN, partial(_pseudonymise_card, mistyped=True)
    ),
    PiiFormat("social_security", r"\d{3}-\d{2}-\d{4}", _pseudonymise_ssn),
    PiiFormat("ip_address", _IP_ADDRESS_PATTERN, _pseudonymise_ip_address),
    PiiFormat("date", _DATE_PATTERN, _pseudonymise_date),
    PiiFormat(
        "phone",
        rf"{_NORTH_AMERICAN_PHONE_PATTERN}|{_UK_PHONE_PATTERN}|\+[2-9](?:\)?[ .-]?\(?\d){{7,14}}",
        _pseudonymise_phone,
    ),
)
PII_KINDS = frozenset(fmt.kind for fmt in PII_FORMATS)


def pseudonymise(
    docs: DataFrame, key: str, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Pseudonymise PII in ``text`` and add ``pii_kinds``, with one entry per replacement. Other columns are preserved.

    A value must not be adjacent to letters or other digits, but a hyphen may join it to a date or an IP address. Values
    that fail format validation are left unchanged. Null text stays null; null and empty texts get no entries. Long
    texts are rewritten in full and keep their length. Rows are processed independently, so nulls in other columns,
    duplicates and empty tables need no special handling. An existing ``pii_kinds`` column is overwritten. A digest of
    the key appears in the query plan: protect plans and event logs like the key itself.
    """
    return _apply_rewrite(
        docs, _build_rewrite_expr(key, frozenset(kinds), backwards=False)
    )


def reidentify(
    docs: DataFrame, key: str, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Reverse ``pseudonymise``, given the same key and kinds."""
    return _apply_rewrite(
        docs, _build_rewrite_expr(key, frozenset(kinds), backwards=True)
    )


def _apply_rewrite(docs: DataFrame, rewrite_expr: Column) -> DataFrame:
    temp_col = unique_column_name(docs, "rewritten")
    rewritten = with_column_no_inline(docs, temp_col, rewrite_expr)
    return rewritten.withColumns(
        {"text": F.col(f"{temp_col}.text"), "pii_kinds": F.col(f"{temp_col}.kinds")}
    ).drop(temp_col)


@cache
def _build_rewrite_expr(key: str, kinds: frozenset[str], backwards: bool) -> Column:
    if not key or not kinds or not kinds <= PII_KINDS:
        raise ValueError(f"Expected a key, and kinds among {sorted(PII_KINDS)}.")
    formats = [fmt for fmt in PII_FORMATS if fmt.kind in kinds]
    text = F.col("text").cast("string")
    alternatives = "|".join(dict.fromkeys(fmt.pattern for fmt in formats))
    range_endpoint = f"(?:{_IP_ADDRESS_PATTERN}|{_DATE_PATTERN})"
    left_boundary = rf"(?<![A-Za-z\d])(?>(?<!\d[.-])|(?<={range_endpoint}-))"
    pattern = rf"{left_boundary}(?:{alternatives})(?:(?![.-]?\d|(?!T\d\d:)[A-Za-z])|(?=-{range_endpoint}))"

    def build_replacement(match: Column) -> Column:
        def try_format(fmt: PiiFormat) -> Column:
            rewritten = fmt.rewrite(
                match, _build_feistel_cipher(key, fmt.kind, backwards)
            )
            with_kind = let(
                rewritten,
                lambda value: F.when(
                    value.isNotNull(), F.array(value, F.lit(fmt.kind))
                ),
            )
            return F.when(match.rlike(f"^(?:{fmt.pattern})$"), with_kind)

        return F.coalesce(*map(try_format, formats), F.array(match, F.lit(None)))

    def apply_replacements(replacements: Column) -> Column:
        new_values = F.transform(replacements, lambda pair: pair[0])
        matched_kinds = F.transform(replacements, lambda pair: pair[1])
        new_text = F.when(
            F.size(replacements) > 0, _interleave(F.split(text, pattern), new_values)
        ).otherwise(text)
        return F.struct(
            new_text.alias("text"), F.array_compact(matched_kinds).alias("kinds")
        )

    matches = F.when(
        text.rlike(r"[\d@]"), F.regexp_extract_all(text, F.lit(pattern), 0)
    ).otherwise(F.array())
    return let(F.transform(matches, build_replacement), apply_replacements)


def _build_feistel_cipher(key: str, kind: str, backwards: bool) -> PermuteFn:
    """Build a Feistel cipher whose two halves are the elements at even and odd indices.

    Each round shifts one half by a keyed hash of the other.
    """
    derived_key = F.lit(hashlib.sha256(f"{kind}:{key}".encode()).hexdigest())
    rounds = F.sequence(*map(F.lit, sorted([0, FEISTEL_ROUNDS - 1], reverse=backwards)))

    def permute(numbers: Column, radices: Column, tweak: Column) -> Column:
        def apply_round(moduli: Column, state: Column, round_index: Column) -> Column:
            fixed_half = F.filter(
                state, lambda number, index: (index + round_index) % 2 == 1
            )

            def shift_element(seed: Column, number: Column, index: Column) -> Column:
                offset = _digits_to_long(
                    F.conv(
                        F.left(F.sha2(F.concat_ws(":", seed, index), 256), F.lit(15)),
                        16,
                        10,
                    )
                )
                shifted = F.pmod(
                    number - offset if backwards else number + offset, moduli[index]
                )
                return F.when((index + round_index) % 2 == 0, shifted).otherwise(number)

            round_seed = F.concat_ws(
                ":",
                derived_key,
                tweak,
                moduli.cast("string"),
                round_index,
                fixed_half.cast("string"),
            )
            return let(
                round_seed,
                lambda seed: F.transform(
                    state, lambda number, index: shift_element(seed, number, index)
                ),
            )

        initial_state = numbers.cast("array<bigint>")
        return let(
            radices,
            lambda moduli: F.aggregate(
                rounds, initial_state, lambda state, i: apply_round(moduli, state, i)
            ),
        )

    return permute


def _permute_suffix(
    prefix_length: Column, digits: Column, tweak: Column, permute: PermuteFn
) -> Column:
    """Permute a digit string, preserving its first ``prefix_length`` digits."""
    suffix_length = F.length(digits) - prefix_length
    prefix = F.left(digits, prefix_length)
    widths = F.array(
        integer_divide(suffix_length, 2), integer_divide(suffix_length + 1, 2)
    ).cast("array<int>")
    halves = F.array(
        _digits_to_long(F.substring(digits, prefix_length + 1, widths[0])),
        _digits_to_long(F.right(digits, widths[1])),
    )
    permuted = permute(
        halves, F.transform(widths, lambda width: F.pow(10, width).cast("long")), tweak
    )
    return F.concat_ws(
        "",
        prefix,
        F.zip_with(
            permuted,
            widths,
            lambda half, width: F.lpad(half.cast("string"), width, "0"),
        ),
    )


def _permute_characters(
    text: Column, alphabets: Sequence[str], tweak: Column, permute: PermuteFn
) -> Column:
    """Permute each digit and letter within its own alphabet. Case is preserved and does not affect the permutation."""
    characters = F.split(text, "")
    all_alphabets = F.lit([string.digits, *alphabets, *map(str.upper, alphabets)])

    def find_alphabet(character: Column) -> Column:
        return F.coalesce(
            F.get(
                F.filter(all_alphabets, lambda alphabet: alphabet.contains(character)),
                0,
            ),
            character,
        )

    def permute_in_alphabets(char_alphabets: Column) -> Column:
        indices = F.zip_with(
            characters,
            char_alphabets,
            lambda character, alphabet: F.position(character, alphabet) - 1,
        )
        permuted = permute(
            indices,
            F.transform(char_alphabets, lambda alphabet: F.length(alphabet)),
            tweak,
        ).cast("array<int>")
        return F.array_join(
            F.zip_with(
                char_alphabets,
                permuted,
                lambda alphabet, index: F.substring(alphabet, index + 1, 1),
            ),
            "",
        )

    return let(F.transform(characters, find_alphabet), permute_in_alphabets)


def _replace_digits(
    match: Column, rewrite_digits: Callable[[Column], Column]
) -> Column:
    """Replace the digits of a match, preserving its punctuation. Return null if ``rewrite_digits`` returns null."""
    new_digits = let(F.regexp_replace(match, r"\D", ""), rewrite_digits)
    return let(
        new_digits,
        lambda digits: _interleave(F.split(match, r"\d"), F.split(digits, "")),
    )


def _interleave(separators: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(
            separators,
            values,
            lambda separator, value: F.concat_ws("", separator, value),
        ),
        "",
    )


def _luhn_check_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = _digits_to_long(digit) * (2 - index % 2)
        return value % 10 + integer_divide(value, 10)

    total = F.aggregate(
        F.transform(F.split(F.reverse(payload), ""), weight_digit),
        F.lit(0).cast("long"),
        lambda a, b: a + b,
    )
    return F.pmod(-total, F.lit(10))


def _digits_to_long(digits: Column) -> Column:
    return digits.try_cast("long")
