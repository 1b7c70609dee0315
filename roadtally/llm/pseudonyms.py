"""Format-preserving pseudonymisation of PII, using only native Spark expressions.

Each value is validated, parsed into symbols, permuted with a key and written back with its original
separators. For a given key, the mapping is one-to-one and deterministic across documents and runs,
so there is no lookup table to store or shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    element_at,
    floor,
    format_string,
    greatest,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from roadtally.llm.batches import with_struct_fields
from roadtally.llm.feistel import Feistel, let

# The years 1900 to 2099 contain exactly 17 * 4297 days.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)

# Every format can represent over a fifth of all dates, so this many steps fail once in 10**21 times.
_MAX_CYCLE_WALK_STEPS = 200

# International calling codes: the listed one- and two-digit codes, otherwise three digits.
_CALLING_CODE = r"^\+([17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """Pseudonymise the PII in `text` and add `n_pseudonyms`, the number of values replaced.

    Supports e-mail addresses, IBANs, payment cards, US social security numbers, phone numbers,
    IPv4 addresses and numeric dates from 1900 to 2099. Each pseudonym is itself valid and has the
    same length as the original. E-mail domains, country codes and a card's first digit are
    preserved. Values that fail checksum or range validation are left unchanged.

    Rows are processed independently and none are dropped. Null text stays null, with a count of 0.
    """
    return with_struct_fields(documents, _replace_pii(col("text"), Feistel(key)))


def pseudonymise_text(text: Column, key: str) -> Column:
    """Pseudonymise any string column as `pseudonymise` does, returning only the text."""
    return _replace_pii(text, Feistel(key))["text"]


def restore(documents: DataFrame, key: str) -> DataFrame:
    """Undo `pseudonymise` with the same key."""
    return with_struct_fields(
        documents, _replace_pii(col("text"), Feistel(key, inverse=True))
    )


def _replace_pii(text: Column, cipher: Feistel) -> Column:
    def build_replacement(value: Column) -> Column:
        candidates = (
            when(value.rlike(f"^(?:{p})$"), handler(value, cipher))
            for p, handler in _FORMATS
        )
        return struct(value.alias("old"), coalesce(*candidates).alias("new"))

    def apply_replacements(changes: Column) -> Column:
        values = transform(
            changes, lambda change: coalesce(change["new"], change["old"])
        )
        count = size(array_compact(changes["new"])).cast("long")
        rewritten = when(
            count > 0, _replace_matches(text, _ANY_VALUE, values)
        ).otherwise(text)
        return struct(rewritten.alias("text"), count.alias("n_pseudonyms"))

    values = when(text.rlike("[0-9@]"), _matches(text, _ANY_VALUE)).otherwise(array())
    return let(transform(values, build_replacement), apply_replacements)


def _pseudonymise_email(value: Column, cipher: Feistel) -> Column:
    """Permute the letters and digits of the local part, independently of case."""
    char_pattern = "[A-Za-z0-9](?=.*@)"

    def rewrite(codes: Column) -> Column:
        bases = transform(codes, lambda code: _floor_to_step(code, *map(ord, "0Aa")))
        radices = transform(
            bases, lambda base: when(base == ord("0"), 10).otherwise(26)
        )
        symbols = zip_with(codes, bases, lambda code, base: code - base)
        permuted = cipher.permute(symbols, radices, "email")
        return _replace_matches(
            value, char_pattern, zip_with(permuted, bases, lambda a, b: F.char(a + b))
        )

    return let(
        transform(_matches(value, char_pattern), lambda char: F.ascii(char)), rewrite
    )


def _pseudonymise_iban(value: Column, cipher: Feistel) -> Column:
    """Permute the account digits and recompute the check digits."""

    def compute_mod97(iban: Column) -> Column:
        rotated = _matches(concat(substr(iban, lit(5)), left(iban, lit(4))), r"\w")
        numbers = transform(rotated, lambda symbol: conv(symbol, 36, 10))
        digits = _extract_digits(array_join(numbers, ""))
        return aggregate(digits, lit(0), lambda acc, digit: (acc * 10 + digit) % 97)

    def build_iban(account: Column) -> Column:
        def with_check_digits(checksum: Column) -> Column:
            return _replace_digits(
                value, array(floor(checksum / 10), checksum % 10), account
            )

        return let(98 - compute_mod97(with_check_digits(lit(0))), with_check_digits)

    is_valid = (compute_mod97(value) == 1) & substring(value, 3, 2).between("02", "98")
    account = _extract_digits(substr(value, lit(5)))
    return when(is_valid, let(_permute_digits(account, cipher, "iban"), build_iban))


def _pseudonymise_card(value: Column, cipher: Feistel) -> Column:
    """Permute the inner digits and recompute the Luhn check digit."""

    def compute_luhn_digit(payload: Column) -> Column:
        def weight_digit(digit: Column, index: Column) -> Column:
            return when((index % 2 == 0) & (digit < 9), digit * 2 % 9).otherwise(digit)

        terms = transform(reverse(payload.cast("array<int>")), weight_digit)
        return pmod(-aggregate(terms, lit(0), lambda acc, x: acc + x), 10)

    def with_check_digit(payload: Column) -> Column:
        return _replace_digits(value, payload, array(compute_luhn_digit(payload)))

    def rewrite(digits: Column) -> Column:
        industry_digit = F.slice(digits, 1, 1)
        inner_digits = F.slice(digits, 2, size(digits) - 2)
        is_valid = compute_luhn_digit(
            concat(industry_digit, inner_digits)
        ) == element_at(digits, -1)
        payload = concat(industry_digit, _permute_digits(inner_digits, cipher, "card"))
        return when(is_valid, let(payload, with_check_digit))

    return let(_extract_digits(value), rewrite)


def _pseudonymise_ssn(value: Column, cipher: Feistel) -> Column:
    """Permute within the valid SSNs: area 001 to 899 except 666, and non-zero group and serial."""

    def format_ssn(symbols: Column) -> Column:
        area = symbols[0] + 1 + (symbols[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, symbols[1] + 1, symbols[2] + 1)

    area, group, serial = (split(value, "-")[part].cast("int") for part in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    symbols = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return when(
        is_valid, let(cipher.permute(symbols, lit([898, 99, 9999]), "ssn"), format_ssn)
    )


def _pseudonymise_phone(value: Column, cipher: Feistel) -> Column:
    """Permute only the national number, so it maps the same way with or without a calling code."""
    calling_code = _extract_digits(regexp_extract(value, _CALLING_CODE, 1))
    national_number = _extract_digits(regexp_replace(value, _CALLING_CODE, ""))
    rewritten = _replace_digits(
        value, calling_code, _permute_digits(national_number, cipher, "phone")
    )
    return when(value.rlike(_CALLING_CODE) | ~value.startswith("+"), rewritten)


def _pseudonymise_ip_address(value: Column, cipher: Feistel) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""

    def rewrite(octets: Column) -> Column:
        lower_bounds = transform(
            octets, lambda octet: _floor_to_step(octet, 0, 10, 100)
        )
        radices = transform(
            lower_bounds, lambda low: _floor_to_step(10 * low, 10, 100, 256) - low
        )
        symbols = zip_with(octets, lower_bounds, lambda octet, low: octet - low)
        permuted = zip_with(
            cipher.permute(symbols, radices, "ip"), lower_bounds, lambda a, b: a + b
        )
        return when(
            array_max(octets) < 256, array_join(permuted.cast("array<string>"), ".")
        )

    return let(split(value, r"\.").cast("array<int>"), rewrite)


def _pseudonymise_date(value: Column, cipher: Feistel) -> Column:
    """Permute the day offset, giving the same pseudonym in all formats that can represent any date.

    Some formats cannot: those with a single-digit field, and those with slashes or hyphens that are
    only recognised as day-first because the day is greater than 12. These use cycle walking, which
    repeats the permutation until the result fits and so permutes the representable dates.
    """
    first_day = lit(_FIRST_DAY).cast("date")
    radix = _DAY_RADICES[1]

    def permute_date(date: Column) -> Column:
        day_offset = datediff(date, first_day)
        symbols = array(floor(day_offset / radix), day_offset % radix)
        symbols = cipher.permute(symbols, lit(list(_DAY_RADICES)), "date")
        return date_add(
            first_day, let(symbols, lambda new: new[0] * radix + new[1]).cast("int")
        )

    def rewrite(fields: Column) -> Column:
        year_first = length(fields[0]) == 4
        has_dots = value.contains(".")
        inferred_day_first = ~year_first & ~has_dots & (fields[0].cast("int") > 12)
        year_index = when(year_first, 0).otherwise(2)
        day_index = (
            when(year_first, 2).when(has_dots | inferred_day_first, 0).otherwise(1)
        )
        year = fields[year_index]
        month = fields[3 - year_index - day_index]
        day = fields[day_index]

        def cycle_walk(date: Column, iteration: Column) -> Column:
            fits_format = (length(month) == 2) | (F.month(date) < 10)
            fits_format &= (length(day) == 2) | (dayofmonth(date) < 10)
            fits_format &= ~inferred_day_first | (dayofmonth(date) > 12)
            return when((iteration > 0) & fits_format, date).otherwise(
                permute_date(date)
            )

        def format_date(date: Column) -> Column:
            def format_field(old: Column, index: Column) -> Column:
                new = when(index == year_index, F.year(date))
                new = new.when(index == day_index, dayofmonth(date)).otherwise(
                    F.month(date)
                )
                return lpad(new.cast("string"), length(old), lit("0"))

            return _replace_matches(value, r"\d+", transform(fields, format_field))

        parsed = concat_ws("-", year, month, day).try_cast("date")
        permuted = aggregate(
            sequence(lit(0), lit(_MAX_CYCLE_WALK_STEPS)), parsed, cycle_walk
        )
        return when(parsed.isNotNull(), let(permuted, format_date))

    return let(_matches(value, r"\d+"), rewrite)


def _matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, values: Column) -> Column:
    """Replace each match of `pattern` in `text` with the corresponding element of `values`."""
    pieces = zip_with(
        split(text, pattern), values, lambda prefix, new: concat_ws("", prefix, new)
    )
    return array_join(pieces, "")


def _extract_digits(value: Column) -> Column:
    return _matches(value, r"\d").cast("array<int>")


def _replace_digits(value: Column, *digits: Column) -> Column:
    return _replace_matches(value, r"\d", concat(*digits).cast("array<string>"))


def _permute_digits(digits: Column, cipher: Feistel, tweak: str) -> Column:
    return cipher.permute(digits, array_repeat(lit(10), size(digits)), tweak)


def _floor_to_step(number: Column, minimum: int, *steps: int) -> Column:
    return greatest(lit(minimum), *(when(number >= step, step) for step in steps))


_YEAR = r"(?:19|20)\d\d"
_DATE = rf"{_YEAR}(?:-\d\d?-|/\d\d?/)\d\d?|\d\d?(?:-\d\d?-|/\d\d?/|\.\d\d?\.){_YEAR}"
_OCTET = r"(?:0|[1-9]\d{0,2})"
_EMAIL = r"[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,63}"
_NORTH_AMERICAN_PHONE = r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"

# PII patterns and their handlers. If two match at the same position, the first takes precedence.
_NUMBER_FORMATS: list[tuple[str, Callable[[Column, Feistel], Column]]] = [
    (
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?(?<=\d))",
        _pseudonymise_iban,
    ),
    (
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymise_card,
    ),
    (r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    (
        rf"{_NORTH_AMERICAN_PHONE}|\+[2-9](?:[ ()-]{{0,2}}\d){{7,14}}",
        _pseudonymise_phone,
    ),
    (rf"{_OCTET}(?:\.{_OCTET}){{3}}", _pseudonymise_ip_address),
    (_DATE, _pseudonymise_date),
]
_FORMATS = [(_EMAIL, _pseudonymise_email), *_NUMBER_FORMATS]

# A number must not be part of a longer word or decimal, but may be followed by a time of day.
_ANY_NUMBER = "|".join(pattern for pattern, _ in _NUMBER_FORMATS)
_ANY_VALUE = (
    rf"(?<!\w)(?:{_EMAIL}"
    rf"|(?=[\dA-Z+(])(?<!\d\.)(?:{_ANY_NUMBER})(?:(?=T\d\d:)|(?!\w|\.\d)))"
)
