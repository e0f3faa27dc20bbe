"""Reference data for personal names: common names to detect and parts for generating surrogates."""

from collections.abc import Mapping
from dataclasses import dataclass

FEMALE = "female_name"
MALE = "male_name"
GIVEN = "given_name"
SURNAME = "surname"

# Honorifics, keyed by the kind of given name that follows them.
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Madame Mme Mlle Señora Señorita Sra Госпожа Κυρία".split(),
    MALE: "Mr Sir Herr Herrn Monsieur Señor Sr Господин Κύριος".split(),
    GIVEN: "Dr Prof".split(),
}


@dataclass(frozen=True)
class Script:
    """The names and letters of one writing system. Word lists are space-separated strings."""

    unicode_name: str
    consonants: str
    vowels: str
    given_names: Mapping[str, str]
    endings: Mapping[str, str]
    # For gendered surnames: a regex matching the female forms, and suffixes for generating them.
    female_surname: str = ""
    female_surname_endings: str = ""


LATIN = Script(
    "Latin",
    consonants="bcdfghjklmnpqrstvwxz",
    vowels="aeiouy",
    given_names={
        FEMALE: "Alice Amanda Anna Barbara Camille Carmen Charlotte Chloé Claire Claudia Elena "
        "Elizabeth Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda "
        "Lisa Lucía Margaret Maria María Marie Mary Monika Olivia Patricia Priya Sabine Sarah "
        "Sofia Sophie Susan",
        MALE: "Ahmed Andrew Antonio Bob Carlos Charles Daniel David Diego François George Hans "
        "Jacques James Javier John José Joseph Juan Jürgen Klaus Louis Luis Manuel Matthew "
        "Michael Miguel Mohammed Nicolas Pablo Paul Pedro Peter Pierre Richard Robert Stefan "
        "Thomas William Wolfgang",
    },
    endings={
        FEMALE: "lina ria nette ssa",
        MALE: "bert nus rik ndro",
        GIVEN: "n s l",
        SURNAME: "son ley mann rez ton ford",
    },
)
CYRILLIC = Script(
    "Cyrillic",
    consonants="бвгджзклмнпрстфхчш",
    vowels="аеиоу",
    given_names={
        FEMALE: "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    },
    endings={
        FEMALE: "мила лана слава",
        MALE: "мир слав дан",
        GIVEN: "ша ня",
        SURNAME: "нов лев кин",
    },
    female_surname="(?:ва|на|ая)$",
    female_surname_endings="нова лева кина",
)
GREEK = Script(
    "Greek",
    consonants="βγδζθκλμνπρστφχ",
    vowels="αεηιο",
    given_names={
        FEMALE: "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
        MALE: "Γεώργιος Γιώργος Δημήτρης Ιωάννης Κώστας Νίκος",
    },
    endings={
        FEMALE: "νία λένη",
        MALE: "νος τρης",
        GIVEN: "ν ς",
        SURNAME: "πουλος δάκης",
    },
    female_surname="[^ς]$",
    female_surname_endings="πούλου δάκη",
)

# The last entry is also the fallback for letters of unlisted scripts.
SCRIPTS = (CYRILLIC, GREEK, LATIN)
