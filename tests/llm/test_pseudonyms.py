"""Tests for PII pseudonymisation. All card, account and phone numbers, addresses, dates and keys are synthetic."""

from __future__ import annotations

import datetime
import hashlib
import ipaddress
import random
import re

import pytest

from marquee.llm.pseudonyms import FIRST_DATE, LAST_DATE, pseudonymise, reidentify
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus_df,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal, get_final_plan, rows

KEY = "made-up test key"
EXAMPLES = {
    "4111111111111111": "card",
    "5500-0000-0000-0004": "card",
    "3782 822463 10005": "card",
    "4111111111111112": "mistyped_card",
    "+1 (555) 555-0142": "phone",
    "555.555.0199": "phone",
    "+49 30 5550123": "phone",
    "078-05-1120": "social_security",
    "203.0.113.77": "ip_address",
    "2024-02-29": "date",
    "31.12.1999": "date",
    "07/04/1976": "date",
    "25/12/1980": "date",
    "25-12-1980": "date",
    "5/3/1980": "date",
    "3.5.1980": "date",
    "555 555 0142": "phone",
    "020 7946 0958": "phone",
    "GB82WEST12345698765432": "bank_account",
    "DE89 3704 0044 0532 0130 00": "bank_account",
    "josé@example.com": "email",
    "иван@example.com": "email",
    "Made.Up_7@mail3.example.com": "email",
    "0123456789abcdef0123456789ABCDEF": "secret",
}


def passes_luhn(number: str) -> bool:
    digits = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(re.sub(r"\D", "", number)[::-1])
    ]
    return sum(sum(divmod(digit, 10)) for digit in digits) % 10 == 0


def shape(text: str) -> str:
    for first, last in ("09", "az", "AZ", "àþ", "ая"):
        text = re.sub(f"[{first}-{last}]", first, text)
    return text


def pseudonymise_texts(spark, texts, key: str = KEY) -> list[str]:
    return [
        text
        for _, text in rows(
            pseudonymise(make_corpus_df(spark, enumerate(texts)), key), "doc_id", "text"
        )
    ]


def test_replaces_each_pii_kind_and_preserves_format(spark):
    input_rows = [
        (doc_id, f"see ({value}), é{value}!!\n")
        for doc_id, value in enumerate(EXAMPLES)
    ]
    result_df = pseudonymise(make_corpus_df(spark, input_rows), KEY)
    actual = rows(result_df, "doc_id", "text", "pii_kinds")
    for (_, before), kind, (_, after, kinds) in zip(
        input_rows, EXAMPLES.values(), actual, strict=True
    ):
        assert after != before and shape(after) == shape(before) and kinds == [kind] * 2
        assert re.fullmatch(r"see \((.*)\), é\1!!\n", after)
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result_df))
    assert_extra_columns_preserved(result_df)


def test_pseudonyms_are_consistent_across_formats_and_depend_on_key(spark):
    texts = [
        "4111111111111111",
        "4111 1111 1111 1111",
        "+1 (555) 555-0142",
        "555-555-0142",
        "2024-02-29",
        "29.02.2024",
    ]
    card, spaced_card, intl_phone, national_phone, iso_date, dotted_date = (
        re.sub(r"\D", "", text) for text in pseudonymise_texts(spark, texts)
    )
    assert (card, intl_phone, iso_date) == (
        spaced_card,
        f"1{national_phone}",
        dotted_date[4:] + dotted_date[2:4] + dotted_date[:2],
    )
    lower_email, upper_email = pseudonymise_texts(
        spark, ["made.up@example.org", "MADE.UP@EXAMPLE.ORG"]
    )
    assert lower_email == upper_email.lower() and lower_email.endswith("@example.org")
    assert not set(pseudonymise_texts(spark, texts, "another made-up key")) & set(
        pseudonymise_texts(spark, texts)
    )


def test_invalid_and_embedded_values_are_unchanged(spark):
    texts = [
        "2023-02-29",
        "13/13/2020",
        "1899-12-31",
        "256.1.1.1",
        "01.2.3.4",
        "1.2.3.4.5",
    ]
    texts += ["000-12-3456", "666-12-3456", "version 4.0, 3.14159265358979323"]
    texts += [
        "411111111111112",
        "ab4111111111111111",
        "4111111111111111f",
        "9" * 40,
        "DE88 3704 0044 0532 0130 00",
    ]
    assert pseudonymise_texts(spark, texts) == texts


def test_pseudonyms_are_valid_and_never_collide(spark):
    rng = random.Random(11)
    cards = sorted(
        filter(
            passes_luhn,
            {"".join(rng.choices("0123456789", k=13 + n % 7)) for n in range(3000)},
        )
    )
    addresses = [
        f"{a}.{b}.{c}.{d}"
        for a in (1, 255)
        for b in (0, 99)
        for c in (7, 100)
        for d in range(0, 256, 4)
    ]
    dates = [
        str(FIRST_DATE + datetime.timedelta(offset))
        for offset in range(0, (LAST_DATE - FIRST_DATE).days + 1, 184)
    ]
    masked_texts = pseudonymise_texts(
        spark, [", ".join(values) for values in (cards, addresses, dates)]
    )
    masked_cards, masked_addresses, masked_dates = (
        text.split(", ") for text in masked_texts
    )
    assert len({*masked_cards, *masked_addresses, *masked_dates}) == len(
        cards + addresses + dates
    )
    assert all(
        passes_luhn(card) and card[0] == original[0] and card != original
        for card, original in zip(masked_cards, cards)
    )
    assert all(map(ipaddress.ip_address, masked_addresses))
    assert all(
        FIRST_DATE <= datetime.date.fromisoformat(date) <= LAST_DATE
        for date in masked_dates
    )


def reference_feistel(kind: str, numbers: list[int], moduli: list[int]) -> list[int]:
    derived_key = hashlib.sha256(f"{kind}:{KEY}".encode()).hexdigest()
    for round_index in range(10):
        fixed_half = numbers[(round_index + 1) % 2 :: 2]
        for position in range(round_index % 2, len(numbers), 2):
            digest = hashlib.sha256(
                f"{derived_key}::{moduli}:{round_index}:{fixed_half}:{position}".encode()
            ).hexdigest()
            numbers[position] = (numbers[position] + int(digest[:15], 16)) % moduli[
                position
            ]
    return numbers


def reference_date_pseudonym(
    date: datetime.date, date_format: str, require_day_above_12: bool
) -> str:
    candidate = date
    while True:
        high, low = reference_feistel(
            "date", [*divmod((candidate - FIRST_DATE).days, 4297)], [17, 4297]
        )
        candidate = FIRST_DATE + datetime.timedelta(high * 4297 + low)
        if len(date_format.format(candidate)) == len(date_format.format(date)) and (
            candidate.day > 12 or not require_day_above_12
        ):
            return date_format.format(candidate)


def test_pseudonyms_match_reference_feistel_network(spark):
    expected = {}
    for offset in range(0, 73_000, 1531):
        date = FIRST_DATE + datetime.timedelta(offset)
        short_format = f"{{0.day:0{len(str(date.day))}}}.{{0.month:0{len(str(date.month))}}}.{{0.year}}"
        default_formats = ["{0}", "{0:%m/%d/%Y}", "{0:%d-%m-%Y}", short_format]
        swapped_formats = ["{0:%d/%m/%Y}", "{0:%m-%d-%Y}"]
        for date_format in default_formats + swapped_formats * (date.day > 12):
            expected[date_format.format(date)] = reference_date_pseudonym(
                date, date_format, date_format in swapped_formats
            )
        digits = "{:05}{:05}".format(
            *reference_feistel("phone", [20794, offset], [10**5] * 2)
        )
        expected[f"020 794{offset // 10_000} {offset % 10_000:04}"] = (
            f"0{digits[:2]} {digits[2:6]} {digits[6:]}"
        )
    assert pseudonymise_texts(spark, expected) == list(expected.values())


def test_replaces_both_range_endpoints_and_keeps_iban_checksums_valid(spark):
    endpoints = ["10.0.0.1", "10.0.0.9", "2020-01-01", "2020-02-01"]
    accounts = [
        "GB82WEST12345698765432",
        "GB82 WEST 1234 5698 7654 32 BIC",
        "BE68 5390 0754 7034",
    ]
    masked_texts = pseudonymise_texts(
        spark, [*endpoints, "-".join(endpoints[:2]), "-".join(endpoints[2:]), *accounts]
    )
    assert masked_texts[4:6] == [
        "-".join(masked_texts[:2]),
        "-".join(masked_texts[2:4]),
    ] and not set(masked_texts) & {*endpoints, *accounts}
    ibans = [
        account.removesuffix("BIC").replace(" ", "") for account in masked_texts[6:]
    ]
    assert ibans[0] == ibans[1]
    assert all(
        int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        for iban in ibans
    )


def test_reidentify_restores_original_text(spark):
    rng = random.Random(12)
    fragments = [*EXAMPLES, "word", "12", "2020-01-01T10:30:00"]
    input_rows = [
        (n, "".join(rng.choice(fragments) + rng.choice(" ,;\n") for _ in range(n)))
        for n in range(40)
    ]
    input_rows += [
        *make_edge_case_rows(),
        (77, "filler " * 30_000 + "4111111111111111"),
    ]
    masked_df = pseudonymise(make_corpus_df(spark, input_rows), KEY)
    assert sum(map(len, masked_df.toArrow()["pii_kinds"])) > 500
    assert_rows_equal(rows(reidentify(masked_df, KEY), "doc_id", "text"), input_rows)


def test_empty_input_and_invalid_arguments(spark):
    assert pseudonymise(make_corpus_df(spark, []), KEY).count() == 0
    for key, kinds in (("", ["card"]), (KEY, ["shoe_size"]), (KEY, [])):
        with pytest.raises(ValueError):
            pseudonymise(make_corpus_df(spark, []), key, kinds)
