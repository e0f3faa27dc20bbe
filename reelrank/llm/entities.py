"""Column expressions for detecting personally identifiable information (PII) in text.

Structured values are matched by regex. A person name is a title followed by a name, or a common
given name followed by a surname. Once a name is detected in a document, every occurrence of any of
its parts in that document is treated as a mention.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.functions.control import first_matching_condition
from reelrank.llm.names import FEMALE, GIVEN, MALE, SURNAME, TITLES, Script

EMAIL = "email"
SECRET = "secret"
IBAN = "iban"
IPV4 = "ipv4"
IPV6 = "ipv6"
CARD = "card"
NATIONAL_ID = "national_id"
PHONE = "phone"

# Matches the start of a word. Skips plain lowercase words to avoid most pattern checks on prose.
_START = r"(?<![A-Za-z0-9])(?![a-zß-öø-ÿ]*+(?:[,\n]|\.\s| [^ :=]))"
_END = r"(?![A-Za-z0-9])"
_CASED = r"\p{Ll}\p{Lu}0-9"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = r"[0-9A-Fa-f]{1,4}+"
_NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+){0,2}"

# Text that marks a secret and is preserved on replacement: a config key or a well-known prefix.
_SECRET_SETTING = (
    r"(?i:token|secret|passw(?:or)?d|(?:api|access|secret|private)[_-]?key)"
    r"[\"']? {0,3}[:=] {0,3}[\"']?"
)
_SECRET_PREFIX = r"(?:AKIA|gh[opsu]_|sk-|sk_live_|xox[bp]-|Bearer )"
SECRET_LEAD = f"^(?:{_SECRET_SETTING})?{_SECRET_PREFIX}?"

# Order matters: if several patterns match at the same position, the first takes precedence.
PATTERNS = {
    EMAIL: rf"[{_CASED}][{_CASED}._%+-]{{0,63}}+@"
    rf"(?:[{_CASED}-]{{1,63}}+\.){{1,8}}[\p{{Ll}}\p{{Lu}}]{{2,24}}",
    SECRET: rf"{_SECRET_SETTING}(?:(?<=[\"'])|(?=[A-Za-z_+/-]{{0,64}}+\d))[\w+/-]{{8,}}+"
    rf"|{_SECRET_PREFIX}[\w-]{{16,}}+",
    IBAN: rf"[A-Z]{{2}}\d\d(?: ?[A-Z0-9]{{4}})(?: ?\d{{4}}){{2,6}}(?: ?\d{{1,3}})?{_END}",
    IPV6: rf"{_HEXTET}:(?:(?:{_HEXTET}:){{6}}|(?<=\d:)(?:{_HEXTET}:){{0,5}}:(?:{_HEXTET}:){{0,5}})"
    rf"{_HEXTET}{_END}",
    IPV4: rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    CARD: r"(?=\d)(?<!\d\.)\d{4}"
    rf"(?:\d{{11,12}}|(?:[ -]\d{{4}}){{3}}|[ -]\d{{6}}[ -]\d{{5}}){_END}",
    NATIONAL_ID: r"\d{3}-\d\d-\d{4}(?!-?\d)",
    PHONE: r"(?=[+(\d])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}"
    r"|\+\d{1,3}(?:[ -]?\(\d{1,4}\))?(?:[ -]?\d){7,12})(?!\.?\d)",
}
_STRUCTURED = "|".join(PATTERNS.values())


def contains_pii(text: Column, scripts: Sequence[Script]) -> Column:
    """Return whether the text contains any PII; false for null text."""
    return F.coalesce(
        text.rlike(f"{_START}(?:{_STRUCTURED}|{_person_name_pattern(scripts)})"),
        F.lit(False),
    )


def extract_person_names(text: Column, scripts: Sequence[Script]) -> Column:
    """Extract the distinct person name parts in a text, as an array of (word, kind) structs."""
    titles = [title for group in TITLES.values() for title in group]

    def parse_name(full_name: Column) -> Column:
        words = F.split(full_name, r"\.? ")
        title_kind = first_matching_condition(
            {kind: words[0].isin(group) for kind, group in TITLES.items()}
        )

        def classify_word(word: Column, position: Column) -> Column:
            given_name_checks = {
                kind: word.isin(_given_names(scripts, [kind]))
                for kind in (FEMALE, MALE)
            }
            kind = first_matching_condition(
                {SURNAME: position == F.size(words) - 1} | given_name_checks
            )
            kind = F.coalesce(kind, title_kind, F.lit(GIVEN))
            return F.struct(word.alias("word"), kind.alias("kind"))

        return F.filter(
            F.transform(words, classify_word), lambda part: ~part.word.isin(titles)
        )

    full_names = F.array_distinct(
        F.regexp_extract_all(text, F.lit(_START + _person_name_pattern(scripts)), 0)
    )
    return F.array_distinct(F.flatten(F.transform(full_names, parse_name)))


def mention_pattern(name_parts: Column) -> Column:
    """Build a regex matching every mention to replace: structured PII and the given name parts."""
    name_pattern = F.concat(
        F.lit(r"|(?=\p{Lu})(?<!\p{L})(?:"),
        F.array_join(F.sort_array(name_parts.word, asc=False), "|"),
        F.lit(r")(?!\p{L})"),
    )
    name_pattern = F.when(F.size(name_parts) > 0, name_pattern)
    return F.concat_ws("", F.lit(f"{_START}(?:{_STRUCTURED}"), name_pattern, F.lit(")"))


def classify_mention(mention: Column, name_parts: Column) -> Column:
    """Return the kind of a ``mention_pattern`` match. Names use their first occurrence's kind."""
    pattern_checks = {
        kind: mention.rlike(rf"^(?:{pattern})\z") for kind, pattern in PATTERNS.items()
    }
    position = F.array_position(name_parts.word, mention).cast("int")
    return F.coalesce(
        first_matching_condition(pattern_checks), F.get(name_parts.kind, position - 1)
    )


def _given_names(scripts: Sequence[Script], kinds: Iterable[str]) -> list[str]:
    return [
        name
        for kind in kinds
        for script in scripts
        for name in script.given_names[kind].split()
    ]


def _person_name_pattern(scripts: Sequence[Script]) -> str:
    """Build the person name regex. A lookahead rejects most words before the lists are tried."""
    titles = "|".join(title for group in TITLES.values() for title in group)
    given = "|".join(_given_names(scripts, (FEMALE, MALE)))
    return (
        r"(?=\p{Lu}\p{Ll}++\.? \p{Lu})(?<!\p{L})"
        rf"(?:(?:(?:{titles})\.? ){{1,3}}(?:{_NAME} )?|(?:(?:{given}) ){{1,3}}){_NAME}(?!\p{{L}})"
    )
