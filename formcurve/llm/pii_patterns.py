"""Java regular expressions, name lists and alphabets for detecting and replacing PII."""

import string
from typing import NamedTuple


class EntityKind(NamedTuple):
    """Regex parts for one kind of entity. Only ``body``, between ``head`` and ``tail``, is replaced."""

    name: str
    head: str
    body: str
    tail: str = ""


# Kana and Chinese characters are written without spaces, so a mention may be adjacent to them.
# WORD_START is evaluated at every character, so it rejects the most common case first.
_WORD_CHARACTER = r"[\p{L}\p{N}&&[^぀-鿿]]"
WORD_START = f"(?<![a-z])(?<!{_WORD_CHARACTER})"
WORD_END = f"(?!{_WORD_CHARACTER})"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_NAME_WORD = r"\p{Lu}\p{Ll}{1,30}+(?:\p{Lu}\p{Ll}{1,30}+)?"
_STREET_TYPE = "(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd)"
_SECRET_LABEL = (
    r"(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|secret[_-]?key)"
)

# Earlier kinds take precedence when several match. Every quantifier is bounded or possessive, except
# that a labelled secret matches greedily and backtracks once, to its last letter or digit.
ENTITY_KINDS = (
    EntityKind(
        "email",
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+){0,8}",
        r"\.\p{L}{2,24}",
    ),
    EntityKind("secret", "A[KS]IA", "[0-9A-Z]{16}"),
    EntityKind("secret", "AIza", r"[\w-]{35}"),
    EntityKind("secret", "eyJ", r"[\w-]{8,4096}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    EntityKind(
        "secret",
        "gh[pousr]_|xox[abp]-|sk[-_](?:live_|test_)?",
        "[0-9A-Za-z][0-9A-Za-z_-]{19,}+",
    ),
    EntityKind(
        "secret",
        rf"{_SECRET_LABEL}[\x22\x27]? {{0,3}}(?:= {{0,3}}[\x22\x27]?|: {{0,3}}[\x22\x27]"
        r"|: {0,3}(?=\S{0,64}\d))|Bearer (?=\S{0,64}\d)",
        r"[\p{L}\p{N}][^\s\x22\x27,;&<>]{4,}[\p{L}\p{N}]",
    ),
    EntityKind(
        "iban",
        "",
        r"[A-Z]{2}\d\d ?[0-9A-Z]{4} ?\d{4}(?: ?[0-9A-Z]{4}){1,5}(?: ?\d{1,3})?",
    ),
    EntityKind("phone", r"(?:\+1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"),
    EntityKind(
        "phone",
        r"\+\d{1,3}[ .-]?",
        r"(?:\(\d{1,4}\)|\d)(?:[ .-]?\d){6}(?:[.-]?\d| \d(?=\d{1,3}\b(?![.-]\d))){0,6}",
    ),
    EntityKind(
        "card", r"(?<!\d\.)", r"\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{4,5}"
    ),
    EntityKind("ssn", "", r"\d{3}-\d\d-\d{4}"),
    EntityKind("ipv4", r"(?<!\d\.)", rf"{_OCTET}(?:\.{_OCTET}){{3}}", r"(?!\.\d)"),
    EntityKind(
        "ipv6",
        "",
        rf"[0-9A-Fa-f]{{4}}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})",
    ),
    EntityKind("mac", "", "[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}"),
    EntityKind(
        "street",
        r"(?=\d)(?<!\b[Ii]n )",
        rf"\d{{1,5}}(?: {_NAME_WORD}){{1,3}}",
        f" {_STREET_TYPE}",
    ),
)

# Titles that precede a name: female, male, and all titles including gender-neutral ones.
FEMALE_TITLES = "Mrs Ms Miss Frau Mme Mlle Madame Sra Srta Señora"
MALE_TITLES = "Mr Herr Monsieur Sr Señor"
TITLES = f"{FEMALE_TITLES} {MALE_TITLES} Dr Prof"

# Final letters that suggest a female given name. Used when name lists and titles are inconclusive.
FEMALE_GIVEN_ENDINGS = "aаяαη"


class ScriptNames(NamedTuple):
    """Common names in one script, and syllables for generating synthetic names."""

    name: str
    female: str
    male: str
    family: str
    syllables: str


SCRIPTS = (
    ScriptNames(
        "Cyrillic",
        female="Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        male="Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        family="Волков Иванов Козлов Кузнецов Лебедев Морозов Новиков Петров Смирнов Соколов",
        syllables="ба ве го да же зи ко ла ми но пе ра си то фе ха",
    ),
    ScriptNames(
        "Greek",
        female="Αγγελική Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία Χριστίνα",
        male="Ανδρέας Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Παναγιώτης Χρήστος",
        family="Αθανασίου Αλεξίου Αντωνίου Βασιλείου Γεωργίου Δημητρίου Ιωάννου Νικολάου Οικονόμου",
        syllables="βα γε δι ζο θα κε λι μο να ξε πι ρο τα φε χι ψα",
    ),
    ScriptNames(
        "Latin",
        female="Alice Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily Emma Hannah"
        " Isabel Jane Jennifer Jessica Julia Karen Katrin Laura Linda Lisa Lucía Maria María Marie"
        " Mary Monika Nathalie Olivia Patricia Sabine Sarah Sofía Sophie Susan Ursula",
        male="Alejandro Antonio Bob Carlos Charles Daniel David Diego François George Hans Jacques"
        " James Javier John José Joseph Juan Jürgen Klaus Louis Lukas Manuel Michael Miguel Nicolas"
        " Pablo Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang",
        family="Becker Bernard Brown Castro Clarke Dubois Fischer Fontaine García Harris Jiménez"
        " Keller Lambert López Meyer Miller Moreau Navarro Richter Romero Smith Taylor Wagner"
        " Wilson",
        syllables="ba ce di fo ga he jo ki la me no pa ri so ta ve",
    ),
)

# Masculine family-name endings, and the suffix appended to make the feminine form.
MALE_ENDINGS = "ов|ев|ёв|ин"
FEMALE_SUFFIX = "а"


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Replacement alphabet for each character class. The first matching class applies.
ALPHABETS = {
    r"\p{N}": string.digits,
    r"[\p{IsLatin}&&\p{Ll}]": string.ascii_lowercase,
    r"[\p{IsCyrillic}&&\p{Lu}]": _char_range("А", "Я"),
    r"[\p{IsGreek}&&\p{Lu}]": _char_range("Α", "Ρ"),
    r"\p{Lu}": string.ascii_uppercase,
    r"\p{IsCyrillic}": _char_range("а", "я"),
    r"\p{IsGreek}": _char_range("α", "ρ"),
    r"\p{IsHebrew}": _char_range("א", "ת"),
    r"\p{IsArabic}": _char_range("ا", "غ"),
    r"\p{IsDevanagari}": _char_range("क", "न"),
    r"\p{IsHiragana}": _char_range("あ", "ん"),
    r"\p{IsKatakana}": _char_range("ア", "ン"),
    r"\p{IsHangul}": _char_range("가", "갿"),
    r"\p{IsHan}": _char_range("一", "亿"),
    r"\p{L}": string.ascii_lowercase,
}


def entity_pattern() -> str:
    """Return a regex matching any of the ``ENTITY_KINDS``."""
    return "|".join(
        f"(?:{kind.head})(?:{kind.body}){kind.tail}" for kind in ENTITY_KINDS
    )


def given_names() -> list[str]:
    return [
        name for script in SCRIPTS for name in f"{script.female} {script.male}".split()
    ]


def female_names() -> list[str]:
    return [name for script in SCRIPTS for name in script.female.split()]


def family_names() -> list[str]:
    return [name for script in SCRIPTS for name in script.family.split()]


def titled_name_pattern(titles: str) -> str:
    """Return a regex matching one of ``titles`` before a full name. Group 1 is the given name."""
    title_prefix = (
        f"{WORD_START}{_title_pattern(titles)}(?:{_title_pattern(TITLES)}){{0,2}}+"
    )
    return rf"{title_prefix}({_NAME_WORD})(?:-{_NAME_WORD})? \p{{Lu}}"


def _title_pattern(titles: str) -> str:
    return rf"(?:{'|'.join(titles.split())})\.? "


def person_pattern() -> str:
    """Return a regex matching a title and a name, or a listed given name and a family name.

    Group 1 captures the name without titles.
    """
    word, title = _NAME_WORD, _title_pattern(TITLES)
    name_start = rf"(?:{title}){{1,3}}+|(?=(?:{'|'.join(given_names())})[ -]{word})"
    capitalized_lookahead = r"(?=\p{Lu}\p{Ll}{1,30}+\.?[ -]\p{Lu})"
    return rf"{capitalized_lookahead}{WORD_START}(?:{name_start})({word}(?:[ -]{word}){{0,2}}){WORD_END}"
