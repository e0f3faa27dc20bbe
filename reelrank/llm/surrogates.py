"""Column expressions that generate format-preserving surrogate values for PII.

All randomness derives from a ``seed`` column, so the output is deterministic. Early attempts
preserve the exact format. Later ones, reached only when a format is nearly exhausted, widen it.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.functions.control import evaluate_once
from reelrank.llm.entities import (
    CARD,
    EMAIL,
    IBAN,
    IPV4,
    IPV6,
    NATIONAL_ID,
    PHONE,
    SECRET,
)
from reelrank.llm.names import SURNAME, Script

EXACT_FORMAT_ATTEMPTS = 8

_HEXADECIMAL = r"^(?:[0-9a-f:-]+|[0-9A-F:-]+)\z"


def surrogate(
    entity_type: Column,
    value: Column,
    seed: Column,
    attempt: int,
    scripts: Sequence[Script],
) -> Column:
    """Generate a surrogate with the same entity type, format, script and gender as ``value``.

    Emails keep their top-level domain. Phone and card numbers keep their first digit, which
    identifies the country or card network. Card numbers pass the Luhn check if the original does,
    and IBANs always have valid check digits.
    """
    padding = "0" * max(0, attempt + 1 - EXACT_FORMAT_ATTEMPTS)
    prefix_len = (
        F.when(entity_type.isin(CARD, PHONE), 1)
        .when(entity_type == IBAN, 4)
        .otherwise(0)
    )
    suffix_len = F.when(
        entity_type == EMAIL, F.length(F.substring_index(value, ".", -1)) + 1
    ).otherwise(0)
    middle = F.substr(value, prefix_len + 1, F.length(value) - prefix_len - suffix_len)
    is_hex = entity_type.isin(SECRET, IPV6) & value.rlike(_HEXADECIMAL)
    middle = _randomise_characters(
        F.concat(middle, F.lit(padding)), is_hex, seed, scripts
    )

    def with_check_digits(candidate: Column) -> Column:
        is_valid_card = F.when(entity_type == CARD, value == _with_luhn_digit(value))
        card_case = F.when(is_valid_card, _with_luhn_digit(candidate))
        return card_case.when(
            entity_type == IBAN, _with_iban_check_digits(candidate)
        ).otherwise(candidate)

    candidate = F.concat(F.left(value, prefix_len), middle, F.right(value, suffix_len))
    should_randomise = entity_type.isin(
        EMAIL, SECRET, IBAN, IPV6, CARD, NATIONAL_ID, PHONE
    )
    return (
        F.when(should_randomise, evaluate_once(candidate, with_check_digits))
        .when(
            entity_type == IPV4,
            _generate_ipv4_address(value, seed, keep_lengths=not padding),
        )
        .otherwise(_generate_name(entity_type, value, seed, attempt, scripts))
    )


def _pick_index(
    seed: Column, position: Column | int, num_choices: Column | int
) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(position)), F.lit(num_choices)).cast("int")


def _pick_letter(alphabet: str, seed: Column, position: Column | int) -> Column:
    return F.substr(
        F.lit(alphabet), _pick_index(seed, position, len(alphabet)) + 1, F.lit(1)
    )


def _pick_word(words: str, seed: Column) -> Column:
    return F.split_part(
        F.lit(words), F.lit(" "), _pick_index(seed, -1, len(words.split())) + 1
    )


def _select_by_script(
    text: Column, scripts: Sequence[Script], values: Sequence[Column]
) -> Column:
    """Select the value for the script of the first character, defaulting to the last value."""
    cases = (
        F.when(text.rlike(rf"^\p{{Is{script.unicode_name}}}"), value)
        for script, value in zip(scripts[:-1], values)
    )
    return F.coalesce(*cases, values[-1])


def _randomise_characters(
    text: Column, is_hex: Column, seed: Column, scripts: Sequence[Script]
) -> Column:
    """Randomise digits and letters, preserving script, case and all other characters."""

    def replace_all(is_hex: Column) -> Column:
        def replace_character(character: Column, position: Column) -> Column:
            letters = [
                _pick_letter(script.consonants + script.vowels, seed, position)
                for script in scripts
            ]
            letter = F.when(is_hex, _pick_letter("abcdef", seed, position))
            letter = letter.otherwise(_select_by_script(character, scripts, letters))
            return (
                F.when(
                    character.between("0", "9"),
                    _pick_letter(string.digits, seed, position),
                )
                .when(character.rlike(r"\p{Ll}"), letter)
                .when(character.rlike(r"\p{Lu}"), F.upper(letter))
                .otherwise(character)
            )

        return F.array_join(F.transform(F.split(text, ""), replace_character), "")

    return evaluate_once(is_hex, replace_all)


def _generate_ipv4_address(value: Column, seed: Column, keep_lengths: bool) -> Column:
    def generate_octet(original: Column, position: Column) -> Column:
        if not keep_lengths:
            return _pick_index(seed, position, 256)
        return (
            F.when(F.length(original) == 1, _pick_index(seed, position, 10))
            .when(F.length(original) == 2, 10 + _pick_index(seed, position, 90))
            .otherwise(100 + _pick_index(seed, position, 156))
        )

    return F.array_join(
        F.transform(F.split(value, r"\."), generate_octet).cast("array<string>"), "."
    )


def _with_luhn_digit(digits: Column) -> Column:
    """Replace the last digit with the Luhn check digit."""
    payload = F.left(digits, F.length(digits) - 1)

    def apply_weight(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, string.digits, "0246813579")
        return F.when(position % 2 == 0, doubled).otherwise(digit).try_cast("int")

    total = F.aggregate(
        F.transform(F.split(F.reverse(payload), ""), apply_weight), F.lit(0), F.try_add
    )
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    """Recompute the two mod-97 check digits that follow the IBAN's country code."""
    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).try_cast(
                "int"
            )
            % 97
        )

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_remainder
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_name(
    entity_type: Column,
    value: Column,
    seed: Column,
    attempt: int,
    scripts: Sequence[Script],
) -> Column:
    """Generate a name from random syllables and a suffix that matches the entity type.

    The first attempt uses a predefined name if available. Later attempts use more syllables.
    """

    def generate_for_script(script: Script) -> Column:
        alphabets = [script.consonants, script.vowels] * (2 + attempt // 2)
        stem = F.concat(
            *(_pick_letter(alphabet, seed, i) for i, alphabet in enumerate(alphabets))
        )
        endings = [
            F.when(entity_type == name_type, _pick_word(words, seed))
            for name_type, words in script.endings.items()
        ]
        if script.female_surname:
            is_female = (entity_type == SURNAME) & value.rlike(script.female_surname)
            endings.insert(
                0, F.when(is_female, _pick_word(script.female_surname_endings, seed))
            )
        names_by_type = script.given_names if attempt == 0 else {}
        predefined = (
            F.when(entity_type == name_type, _pick_word(words, seed))
            for name_type, words in names_by_type.items()
        )
        return F.coalesce(*predefined, F.concat(F.initcap(stem), F.coalesce(*endings)))

    return _select_by_script(
        value, scripts, [generate_for_script(script) for script in scripts]
    )
