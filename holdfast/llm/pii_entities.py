"""Detect personally identifiable information (PII) and credentials in text."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

# Common given names by script and gender.
GIVEN_NAMES = {
    ("LATIN", "female"): (
        "alice amelia anna barbara camille carmen chloe claire elena elizabeth emily emma hannah "
        "isabel jane jennifer jessica julia karen laura linda lucia maria marie mary monika olivia "
        "patricia petra sarah sofia sophie susan ursula"
    ).split(),
    ("LATIN", "male"): (
        "andreas andrew antonio carlos charles daniel david george hans henry jacques james javier "
        "john jose joseph juan klaus louis luis manuel matthew michael miguel oliver pablo paul "
        "peter pierre richard robert stefan thomas william"
    ).split(),
    (
        "CYRILLIC",
        "female",
    ): "анна екатерина елена ирина мария наталья ольга татьяна".split(),
    (
        "CYRILLIC",
        "male",
    ): "александр алексей андрей дмитрий иван михаил николай сергей".split(),
    ("GREEK", "female"): "αικατερίνη βασιλική γεωργία ελένη μαρία σοφία".split(),
    (
        "GREEK",
        "male",
    ): "γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος παναγιώτης".split(),
}
GENDER_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
# Honorifics mapped to the gender they imply.
TITLES = {
    **dict.fromkeys(("Mr", "Herr", "Monsieur", "Señor", "господин"), "male"),
    **dict.fromkeys(
        ("Mrs", "Ms", "Frau", "Madame", "Mme", "Señora", "госпожа"), "female"
    ),
    **dict.fromkeys(("Dr", "Prof"), "unknown"),
}

# Self-introduction phrases that precede a name.
_INTRODUCTION_PATTERN = "[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]e llamo|[Мм]еня зовут"

# RE2 prefilter that matches every text containing a detectable name.
NAME_HINT_PATTERN = "|".join(
    [*(name.title() for name in GENDER_BY_NAME), *TITLES, _INTRODUCTION_PATTERN]
)

# Street types in English, German, French and Spanish, and the particles that join type and name.
_STREET_EN = "Street|Avenue|Road|Lane|Boulevard"
_STREET_DE = "straße|strasse|gasse|allee"
_STREET_FR = "rue|avenue|boulevard|impasse"
_STREET_ES = "[Cc]alle|[Aa]venida"
_PARTICLES = "de la|des|del|de|du"
# Matches the non-identifying parts of a lowercase address.
STREET_WORDS_PATTERN = re.compile(
    rf"((?:\b(?:{_STREET_EN.lower()}|{_STREET_FR}|{_STREET_ES}|{_PARTICLES})|{_STREET_DE})\b)"
)
_PROPER_NOUN_PATTERN = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{2,24}"
_STREET_NAME_PATTERN = (
    rf"(?:(?:{_PARTICLES}) )?{_PROPER_NOUN_PATTERN}(?: {_PROPER_NOUN_PATTERN}){{0,2}}"
)
_HOUSE_NUMBER_PATTERN = "[1-9][0-9]{0,4}"


class Mention(NamedTuple):
    """An entity mention at character span ``[start, end)``, with its normalised ``value``."""

    start: int
    end: int
    kind: str
    value: str


class Detector(NamedTuple):
    """A regex detector. Group 1 of ``pattern`` is a mention unless ``canonical`` rejects it.

    ``hint`` is a much faster RE2 prefilter that matches every text that ``pattern`` matches.
    """

    kind: str
    hint: str
    pattern: str
    canonical: Callable[[str], str | None]


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 when the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _normalise_card(text: str) -> str | None:
    """Return the digits of a card number, or None if it is invalid.

    Any 16-digit number is accepted, since a mistyped card number is still sensitive.
    """
    digits = _extract_digits(text)
    is_valid = digits[0] in "3456" and luhn_remainder(digits) == 0
    return digits if len(digits) == 16 or is_valid else None


def _normalise_iban(text: str) -> str | None:
    iban = text.replace(" ", "")
    return iban if iban_remainder(iban) == 1 else None


def _normalise_phone(text: str) -> str | None:
    return digits if 7 <= len(digits := _extract_digits(text)) <= 14 else None


def _normalise_mac(text: str) -> str:
    return re.sub("[:-]", "", text).lower()


def _normalise_ipv4(text: str) -> str | None:
    octets = [int(octet) for octet in text.split(".")]
    return ".".join(map(str, octets)) if max(octets) < 256 else None


def _normalise_ipv6(text: str) -> str | None:
    try:
        address = ipaddress.IPv6Address(text)
    except ValueError:
        return None
    return str(address) if _extract_digits(text) else None


# API key prefixes of widely used services.
_API_KEY_PREFIXES = "AKIA|AIza|gh[opsu]_|github_pat_|glpat-|sk-|[rs]k_live_|xox[abp]-"

# In priority order: when two mentions overlap, the earlier detector takes precedence.
DETECTORS = (
    Detector(
        "secret",
        "PRIVATE KEY-----",
        r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]{40,}+)-----END",
        lambda text: "".join(text.split()),
    ),
    Detector(
        "secret",
        "://[^ /]*:[^ /]*@",
        r"(?a)://[\w.%+-]{0,64}:([\w.%+!$*~-]{6,128})@",
        str,
    ),
    Detector(
        "email",
        "@",
        r"(?<!\w)(\w[\w.%+-]{0,63}+@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})",
        str.lower,
    ),
    Detector(
        "secret",
        r"(?i)(key|secret|token|password|passwd)[\"']?\s*[=:]",
        r"(?ai)(?:(?:api|access|secret)[_-]?key|secret|token|password|passwd)[\"']?\s*[=:]\s*[\"']?"
        r"((?=[\w/+-]*[0-9])[\w/+-]{8,}(?:\.[\w-]{8,})*)",
        str,
    ),
    Detector(
        "secret",
        _API_KEY_PREFIXES,
        rf"(?a)\b(?:{_API_KEY_PREFIXES})((?=[\w-]{{0,64}}[0-9A-Z])[\w-]{{16,}})",
        str,
    ),
    Detector(
        "secret",
        "eyJ",
        r"(?a)(?<![\w-])(eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,})",
        str,
    ),
    Detector(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        _normalise_iban,
    ),
    Detector(
        "ipv4",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        r"(?a)\b(?<!\d\.)(\d{1,3}(?:\.\d{1,3}){3})\b(?!\.\d)",
        _normalise_ipv4,
    ),
    Detector(
        "ipv6",
        "[0-9a-fA-F]{4}:[0-9a-fA-F]*:",
        r"(?ai)(?<![\w:])([0-9a-f]{4}(?::[0-9a-f]{0,4}){1,6}:[0-9a-f]{1,4})\b",
        _normalise_ipv6,
    ),
    Detector(
        "mac",
        "(?:[:-][0-9a-fA-F]{2}){5}",
        r"(?ai)\b(?<!\b[0-9a-f]{2}[:-])"
        r"([0-9a-f]{2}([:-])(?:[0-9a-f]{2}\2){4}[0-9a-f]{2})\b(?!\2\w)",
        _normalise_mac,
    ),
    Detector(
        "card",
        "[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{2}",
        r"(?a)\b(?<!\d\.)(\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b",
        _normalise_card,
    ),
    Detector(
        "ssn",
        "[0-9]-[0-9]{2}-[0-9]{4}",
        r"(?a)\b(?<!-)(\d{3}-\d\d-\d{4})\b(?!-)",
        _extract_digits,
    ),
    Detector(
        "phone",
        "[0-9]{3}[ .-][0-9]{4}",
        r"(?a)((?:\(\d{3}\) ?|\b\d{3}[.-])\d{3}[ .-]\d{4})\b",
        _normalise_phone,
    ),
    Detector(
        "phone",
        r"\+[0-9]",
        r"(?a)(?<!\w)\+(?:[17]|\d{3}(?=[ .-])|\d\d)[ .-]?(\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){1,4})\b",
        _normalise_phone,
    ),
    Detector(
        "street",
        _STREET_EN,
        rf"\b({_HOUSE_NUMBER_PATTERN} {_STREET_NAME_PATTERN} (?:{_STREET_EN}))\b",
        str.lower,
    ),
    Detector(
        "street",
        _STREET_DE,
        rf"\b({_PROPER_NOUN_PATTERN}(?:{_STREET_DE}) {_HOUSE_NUMBER_PATTERN})\b",
        str.lower,
    ),
    Detector(
        "street",
        f"[0-9],? (?:{_STREET_FR}) ",
        rf"\b({_HOUSE_NUMBER_PATTERN},? (?:{_STREET_FR}) {_STREET_NAME_PATTERN})\b",
        str.lower,
    ),
    Detector(
        "street",
        _STREET_ES,
        rf"\b((?:{_STREET_ES}) {_STREET_NAME_PATTERN},? {_HOUSE_NUMBER_PATTERN})\b",
        str.lower,
    ),
)

_WORD_PATTERN = re.compile(r"[^\W\d_]+(?:['’-][^\W\d_]{2,})*")
# Matches the one-letter feminine suffix of Russian surnames.
FEMININE_ENDING_PATTERN = re.compile("(?<=ов|ев|ин)а$")


def find_mentions(text: str, detectors: list[Detector], names: bool) -> list[Mention]:
    """Return non-overlapping mentions in text order, including person names if ``names`` is set."""
    candidates = [
        Mention(*match.span(1), detector.kind, value)
        for detector in detectors
        for match in re.finditer(detector.pattern, text)
        if (value := detector.canonical(match[1]))
    ]
    covered, mentions = bytearray(len(text)), []
    for mention in [*candidates, *(_find_person_mentions(text) if names else ())]:
        if covered.find(1, mention.start, mention.end) < 0:
            covered[mention.start : mention.end] = b"\1" * (mention.end - mention.start)
            mentions.append(mention)
    return sorted(mentions)


def _find_person_mentions(text: str) -> Iterator[Mention]:
    """Yield every occurrence of a name identified by a title, known given name or introduction."""
    words = [
        word
        for word in _WORD_PATTERN.finditer(text)
        if word[0][0].isupper() or word[0] in TITLES
    ]
    intro_ends = {
        phrase.end() for phrase in re.finditer(rf"\b(?:{_INTRODUCTION_PATTERN}) ", text)
    }
    entities: dict[str, tuple[str, str]] = {}
    for index, first in enumerate(words):
        if first[0] in TITLES:
            gender = TITLES[first[0]]
            parts = _get_following_names(text, words[index : index + 4])
        elif first[0].istitle() and (
            first[0].lower() in GENDER_BY_NAME or first.start() in intro_ends
        ):
            given_name = first[0].lower()
            following = _get_following_names(text, words[index : index + 3])
            gender = GENDER_BY_NAME.get(given_name, "unknown")
            parts = [given_name, *following] if following else []
            if first.start() in intro_ends:
                entities.setdefault(given_name, (f"given_name_{gender}", given_name))
        else:
            continue
        for name in parts[:-1]:
            entities.setdefault(
                name, (f"given_name_{GENDER_BY_NAME.get(name, gender)}", name)
            )
        for surname in parts[-1:]:
            entities.setdefault(
                surname, ("surname", FEMININE_ENDING_PATTERN.sub("", surname))
            )
    for word in words:
        if entity := entities.get(word[0].lower()):
            yield Mention(*word.span(), *entity)


def _get_following_names(text: str, words: list[re.Match]) -> list[str]:
    """Return the capitalised words that directly follow ``words[0]``, lowercased."""
    names = []
    for previous, word in zip(words, words[1:]):
        separators = (" ", ". ") if previous[0] in TITLES else (" ",)
        is_name = (
            word[0] != previous[0] and word[0] not in TITLES and not word[0].isupper()
        )
        is_street = (
            word[0] in ("Street", "Avenue", "Road") and previous[0] not in TITLES
        )
        if (
            not is_name
            or is_street
            or text[previous.end() : word.start()] not in separators
        ):
            break
        names.append(word[0].lower())
    return names
