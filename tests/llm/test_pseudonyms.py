"""Test that pseudonyms are valid, format-preserving, consistent and reversible with the key.

All addresses, numbers and keys here are synthetic test data.
"""

from __future__ import annotations

import ipaddress
import random
import re
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from roadtally.llm.feistel import Feistel
from roadtally.llm.pseudonyms import pseudonymise, restore
from tests.comparison import physical_plan
from tests.llm.corpus import collect_by_id, documents, create_df, generate_text

KEY = "made-up key"


def passes_luhn(card):
    digits = [int(digit) for digit in reversed(re.findall(r"\d", card))]
    return (
        sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10
        == 0
    )


def is_iban(iban):
    return (
        int("".join(str(int(c, 36)) for c in (iban[4:] + iban[:4]).replace(" ", "")))
        % 97
        == 1
    )


def is_social_security_number(number):
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def shape(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


def generate_valid_values(template, is_valid, count=60):
    rng, values = random.Random(template), set()
    while len(values) < count:
        value = re.sub("#", lambda _: str(rng.randrange(10)), template)
        try:
            values |= {value} if is_valid(value) else set()
        except ValueError:
            continue
    return sorted(values)


def rewrite_texts(spark, texts, transform=pseudonymise, key=KEY):
    text_by_id = collect_by_id(
        transform(documents(spark, enumerate(texts)), key), "text"
    )
    return [text_by_id[doc_id] for doc_id in range(len(texts))]


FORMATS = {
    "4###############": passes_luhn,
    "5### #### #### ####": passes_luhn,
    "37##-######-#####": passes_luhn,
    "DE4# #### #### #### #### ##": is_iban,
    "GB7#WEST##############": is_iban,
    "###-##-####": is_social_security_number,
    "+1 (###) 555-####": bool,
    "+44 20 #### ####": bool,
    "###.###.####": bool,
    "###.#.##.###": ipaddress.IPv4Address,
    "19##-##-##": date.fromisoformat,
    "Jo.doe+##@mail.example.org": bool,
}


def test_pseudonyms_are_unique_valid_and_format_preserving(spark):
    cases = [
        (value, is_valid)
        for fmt, is_valid in FORMATS.items()
        for value in generate_valid_values(fmt, is_valid)
    ]
    texts = [f"é ({value})." for value, _ in cases]
    pseudonymised_texts = rewrite_texts(spark, texts)
    pseudonyms = [text[3:-2] for text in pseudonymised_texts]
    assert len(set(pseudonyms)) == len(cases)
    for (value, is_valid), pseudonym in zip(cases, pseudonyms):
        assert (
            pseudonym != value
            and shape(pseudonym) == shape(value)
            and is_valid(pseudonym)
        )
    assert rewrite_texts(spark, pseudonymised_texts, restore) == texts


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    texts = [
        "4111111111111111;2001-02-03;+1 (212) 555-0100;ann.lee@example.org",
        "4111-1111-1111-1111;03.02.2001;212-555-0100;ANN.Lee@example.org",
        "02/03/2001",
    ]
    first, second, (us_date,) = (
        text.split(";") for text in rewrite_texts(spark, texts)
    )
    day = date.fromisoformat(first[1])
    assert first[0] == second[0].replace("-", "")
    assert (second[1], us_date) == (f"{day:%d.%m.%Y}", f"{day:%m/%d/%Y}")
    assert re.findall(r"\d", first[2]) == ["1", *re.findall(r"\d", second[2])]
    assert first[3] == second[3].lower() and first[3].endswith("@example.org")
    assert not set(first) & set(
        rewrite_texts(spark, texts, key="another key")[0].split(";")
    )


def test_pii_lookalikes_are_unchanged(spark):
    texts = [
        "4111111111111112",
        "DE00 3704 0044 0532 0130 00",
        "666-12-3456",
        "123-00-4567",
    ]
    texts += [
        "256.1.1.1",
        "1.2.3.4.5",
        "2023-02-29",
        "31.04.2020",
        "0.4111111111111111",
        "a@b",
    ]
    texts += [
        "ab4111111111111111",
        "version 4.0, page 12",
        "+12",
        "7" * 100_000,
        "",
        None,
    ]
    texts += ["13/13/2020", "31/4/2020", "0/5/2020", "1/2-2020", "2020.1.3"]
    result_df = pseudonymise(documents(spark, enumerate(texts)), KEY)
    assert sorted(result_df.collect()) == [(n, text, 0) for n, text in enumerate(texts)]


def test_replaces_adjacent_values_at_end_of_long_text(spark):
    values = [
        "+1 (826) 555-4081",
        "190.137.223.204",
        "4111111111111111",
        "4012888888881881",
    ]
    values += ["of.92@example.com", "2020-02-29"]
    prefix = generate_text(1, 3_000) * 50
    text = f"{prefix} {' '.join(values)}T10:30"
    (row,) = pseudonymise(documents(spark, [(1, text)]), KEY).collect()
    assert row.n_pseudonyms == len(values) and len(row.text) == len(text)
    assert row.text.startswith(prefix) and not any(
        value in row.text for value in values
    )


def test_boundary_dates_round_trip(spark):
    dates = [
        str(date(1900, 1, 1) + timedelta(n))
        for n in (0, 58, 59, 36_524, 73_047, 73_048)
    ]
    assert dates[-1] == "2099-12-31"
    assert rewrite_texts(spark, rewrite_texts(spark, dates), restore) == dates


def test_date_permutation_preserves_format(spark):
    dates = [date(1900, 1, 1) + timedelta(n) for n in range(0, 73_049, 173)]
    cases = {}
    for fmt in ("%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y", "%m-%d-%Y", "%d/%m/%Y"):
        for day in dates:
            if fmt != "%d/%m/%Y" or day.day > 12:
                padded = day.strftime(fmt)
                cases |= {padded: fmt, re.sub(r"\b0", "", padded): fmt}
    pseudonyms = rewrite_texts(spark, list(cases))
    for (value, fmt), pseudonym in zip(cases.items(), pseudonyms):
        day = datetime.strptime(pseudonym, fmt)
        assert shape(pseudonym) == shape(value) and (fmt != "%d/%m/%Y" or day.day > 12)
    assert len(set(pseudonyms)) == len(cases)
    assert not any(value == pseudonym for value, pseudonym in zip(cases, pseudonyms))
    assert rewrite_texts(spark, pseudonyms, restore) == list(cases)


@pytest.mark.parametrize("radices", [[7], [10, 10, 10], [17, 43], [2, 26, 3, 10]])
def test_feistel_network_permutes_entire_domain(spark, radices):
    domain = [list(symbols) for symbols in product(*map(range, radices))]
    encrypted = Feistel(KEY).permute(col("symbols"), lit(radices), "test")
    decrypted = Feistel(KEY, inverse=True).permute(encrypted, lit(radices), "test")
    rows = (
        create_df(spark, zip(domain), "symbols array<long>")
        .select("symbols", encrypted, decrypted)
        .collect()
    )
    assert sorted(permuted for _, permuted, _ in rows) == domain
    assert all(symbols == restored for symbols, _, restored in rows)
    assert sum(symbols == permuted for symbols, permuted, _ in rows) <= 7


def test_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = physical_plan(
        pseudonymise(spark.read.parquet(f"{sample_dir}/documents.parquet"), KEY)
    )
    assert not re.search(f"Python|Arrow|Pandas|Exchange|{KEY}", plan)
