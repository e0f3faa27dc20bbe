import ipaddress
import re

import pytest
import regex

from reelrank.llm import names
from reelrank.llm.pii import assign_surrogates, replace_personal_data
from reelrank.sources.tables import constant_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_tuples

ENTITIES_SCHEMA = "kind string, value string"

# The key, names, numbers and credentials below are all synthetic test data.
KEY = "test key"
PII_CASES = {
    "email": ("write to ", "jo.doe7@mail.example.com", "."),
    "email in capitals": ("", "JO.DOE7@MAIL.EXAMPLE.COM", "!!"),
    "cyrillic email": ("", "почта@пример.рф", ""),
    "phone": ("call ", "+1 (555) 555-0142", " 17 times"),
    "phone with dashes": ("电话", "+1-555-555-0142", ""),
    "foreign phone": ("", "+49 30 1234567", ""),
    "card": ("| ", "4111111111111111", " |"),
    "spaced card": ("", "4111 1111 1111 1111", ""),
    "iban": ("", "DE89 3704 0044 0532 0130 00", ""),
    "national id": ("", "078-05-1120", ""),
    "ipv4": ("from ", "192.0.2.44", ". Next"),
    "ipv6": ("", "2001:db8::8a2e:370:7334", ""),
    "token": ('token = "', "0123456789abcdef0123456789abcdef01234567", '" and'),
    "access key": ("AKIA", "EXAMPLE0EXAMPLE0", ""),
    "at the end of a long text": ("word " * 200_000, "last@example.org", ""),
}
PERSON_NAME_CASES = {
    "woman": "Mary Quill met Mr. Olaf Brandt. Later Quill thanked Olaf, and Mary left Quillton.",
    "same woman": "Dr. Mary Quill",
    "cyrillic": "Ольга Петрова и Иван Сидоров",
}
PII_FREE_TEXTS = [
    *EDGE_CASE_TEXTS,
    "Apache License, Version 2.0. 1.2.3.4.5 on 2024-01-02 at 12:30:45, pi 3.141",
]
PII_FREE_TEXTS += [
    "Quill and Mary are words here. password: required, a@b, std::dec, 999.1.1.1"
]
PII_FREE_TEXTS += ["ask the Prof. Dr about it"]


def shape(text: str) -> str:
    for pattern, placeholder in (
        (r"\d", "0"),
        (r"\p{Cyrillic}", "я"),
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
    ):
        text = regex.sub(pattern, placeholder, text)
    return text


@pytest.fixture(scope="module")
def docs(spark):
    texts = {
        name: "".join(parts) for name, parts in PII_CASES.items()
    } | PERSON_NAME_CASES
    rows = [(1, text, name) for name, text in texts.items()] + [
        (None, text) for text in PII_FREE_TEXTS
    ]
    return with_conflicting_columns(make_documents_df(spark, rows * 2))


@pytest.fixture(scope="module")
def result(docs):
    return replace_personal_data(docs, KEY, count_as="n_replaced").collect()


@pytest.fixture(scope="module")
def replaced(result) -> dict[str, str]:
    texts = {row.lang: row.text for row in result}
    for name, (prefix, _, suffix) in PII_CASES.items():
        assert texts[name].startswith(prefix) and texts[name].endswith(suffix)
        texts[name] = texts[name].removeprefix(prefix).removesuffix(suffix)
    return texts


def test_preserves_rows_columns_and_pii_free_texts(docs, result):
    assert len(result) == docs.count() and result[0].__fields__ == [
        *docs.columns,
        "n_replaced",
    ]
    unchanged_texts = [row.text for row in result if row.n_replaced == 0]
    assert sorted(unchanged_texts, key=repr) == sorted(PII_FREE_TEXTS * 2, key=repr)
    assert {row.row for row in result} == {"extra"}


@pytest.mark.parametrize("name", PII_CASES)
def test_replaces_value_preserving_format_and_script(replaced, name):
    assert replaced[name] != PII_CASES[name][1] and shape(replaced[name]) == shape(
        PII_CASES[name][1]
    )


def test_surrogates_are_valid_and_consistent_across_formats(replaced):
    assert replaced["email"].upper() == replaced["email in capitals"]
    assert replaced["card"] == replaced["spaced card"].replace(" ", "")
    assert (
        len(
            {
                re.sub(r"\D", "", replaced[name])
                for name in ("phone", "phone with dashes")
            }
        )
        == 1
    )

    ipaddress.ip_address(replaced["ipv4"]), ipaddress.ip_address(replaced["ipv6"])
    digits = [
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(replaced["card"])
    ]
    assert sum(digit // 10 + digit % 10 for digit in digits) % 10 == 0
    iban = replaced["iban"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    pattern = r"(\w+) (\w+) met Mr\. (\w+) (\w+)\. Later \2 thanked \3, and \1 left Quillton\."
    parts = re.fullmatch(pattern, replaced["woman"]).groups()
    assert len({*parts, "Mary", "Quill", "Olaf", "Brandt"}) == 8
    assert replaced["same woman"] == f"Dr. {parts[0]} {parts[1]}"
    female_name, female_surname, _, male_name, male_surname = replaced[
        "cyrillic"
    ].split()
    for script, given_names in (
        (names.LATIN, parts[::2]),
        (names.CYRILLIC, (female_name, male_name)),
    ):
        for gender, name in zip((names.FEMALE, names.MALE), given_names):
            valid_suffixes = f"{script.given_names[gender]} {script.endings[gender]}"
            assert name.endswith(tuple(valid_suffixes.split()))
    assert re.fullmatch(
        "[А-Я][а-я]+а [А-Я][а-я]+[вн]", f"{female_surname} {male_surname}"
    )


def test_surrogates_avoid_collisions_in_small_value_space(spark):
    entities = [("ipv4", ".".join(f"{n:04d}")) for n in range(0, 10_000, 20)]
    entities += [
        (names.FEMALE, name) for name in names.LATIN.given_names[names.FEMALE].split()
    ]
    assignments = collect_tuples(
        assign_surrogates(constant_table(spark, entities, ENTITIES_SCHEMA), KEY)
    )
    assert [row[:2] for row in assignments] == sorted(entities)
    assert len(
        {row[2] for row in assignments} - {value for _, value in entities}
    ) == len(entities)


def test_surrogates_are_deterministic_per_key(spark, replaced):
    entities = constant_table(
        spark, [("email", PII_CASES["email"][1])], ENTITIES_SCHEMA
    )
    with_same_key, with_other_key = (
        assign_surrogates(entities, key).first().surrogate for key in (KEY, "other key")
    )
    assert with_same_key == replaced["email"] != with_other_key
