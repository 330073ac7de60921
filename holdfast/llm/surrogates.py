"""Generate deterministic surrogate values for PII entities using a secret key.

A surrogate is derived from the entity's keyed fingerprint, its *shape* (format and script, but not
content) and an attempt number that is incremented after a collision. Collisions can therefore be
resolved without shuffling or storing any PII.
"""

import hmac
import ipaddress
import re
import string
import unicodedata
from dataclasses import dataclass, field
from functools import cached_property
from random import Random

from holdfast.llm.pii_entities import (
    FEMININE_ENDING_PATTERN,
    GENDER_BY_NAME,
    GIVEN_NAMES,
    STREET_WORDS_PATTERN,
    iban_remainder,
    luhn_remainder,
)

# From this attempt on, widen formats where possible so their value space cannot be exhausted.
_FIRST_WIDER_ATTEMPT = 3

# Alphabet for each placeholder in a shape; all other characters are literals.
_ALPHABETS = {
    "9": string.digits,
    "x": "0123456789abcdef",
    "X": "0123456789ABCDEF",
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "я": "абвгдежзиклмнопрстуфхцчшэюя",
    "ω": "αβγδεζηθικλμνξοπρτυφχψω",
}
_PLACEHOLDER_BY_SCRIPT = {"CYRILLIC": "я", "GREEK": "ω"}
# Consonants and vowels for generated names. Suffixes per name kind are in _NAME_SUFFIXES.
_CONSONANTS_AND_VOWELS = {
    "LATIN": ("bdfghklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрстф", "аеиоу"),
    "GREEK": ("βγδζθκλμνπρτφχ", "αεηιο"),
}
# Placeholders in a street address shape: consonant, vowel and digit.
_STREET_ALPHABETS = dict(zip("CVD", (*_CONSONANTS_AND_VOWELS["LATIN"], "123456789")))
_NAME_KINDS = ("given_name_female", "given_name_male", "given_name_unknown", "surname")
_NAME_SUFFIXES = {
    "LATIN": ("na", "rt", "n", "r"),
    "CYRILLIC": ("на", "н", "ша", "нов"),
    "GREEK": ("να", "νος", "ς", "κης"),
}
# Networks for surrogate IP addresses, in fallback order: private, reserved, then any.
_IPV4_NETWORKS = ("10.0.0.0/8", "240.0.0.0/4", "0.0.0.0/0")
_IPV6_NETWORK = "2001:db8::/32"
# Locally administered MAC prefix, which is not assigned to any vendor.
_LOCAL_MAC_PREFIX = "02"


def get_entity_shape(kind: str, value: str) -> str:
    """Return the entity's shape: the format that its surrogate must preserve."""
    if kind in _NAME_KINDS:
        script = _detect_script(value[0])
        return f"{script if script in _CONSONANTS_AND_VOWELS else 'LATIN'} {min(max(len(value) // 2, 2), 5)}"
    if kind == "email":
        local, _, domain = value.partition("@")
        return _build_template(f"{local}@{domain.partition('.')[0]}")
    if kind == "street":
        parts = STREET_WORDS_PATTERN.split(value)
        parts[::2] = map(_build_pronounceable_template, parts[::2])
        return "".join(parts)
    if kind == "card":
        return f"{value[0]} {len(value)}"
    if kind == "iban":
        return f"{value[:2]} {_build_template(value[4:])}"
    if kind == "secret":
        for placeholder in "xX":
            if set(value) <= set(_ALPHABETS[placeholder]):
                return placeholder * len(value)
    return "" if kind in ("ipv4", "ipv6", "mac") else _build_template(value)


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Format a surrogate to match the separators and case of the mention it replaces."""
    if kind == "surname" and (
        suffix := FEMININE_ENDING_PATTERN.search(mention.lower())
    ):
        surrogate += suffix[0]
    if kind in _NAME_KINDS:
        return surrogate.upper() if mention.isupper() else surrogate.capitalize()
    if kind in ("email", "ipv4", "ipv6"):
        return surrogate.upper() if mention.isupper() else surrogate
    if kind == "street":
        word_pairs = zip(mention.split(" "), surrogate.split(" "))
        return " ".join(
            new.capitalize() if old[0].isupper() else new for old, new in word_pairs
        )
    surrogate_chars = iter(
        surrogate.upper() if kind == "mac" and mention.isupper() else surrogate
    )
    if kind == "secret":
        return "".join(
            char if char.isspace() else next(surrogate_chars) for char in mention
        )
    return "".join(
        next(surrogate_chars) if char.isalnum() else char for char in mention
    )


@dataclass(frozen=True)
class SurrogateGenerator:
    """Derives deterministic fingerprints and surrogates from a secret key."""

    key: bytes = field(repr=False)

    def fingerprint(self, kind: str, value: str) -> bytes:
        """Return the HMAC that identifies an entity. All name kinds share one namespace."""
        namespace = "name" if kind in _NAME_KINDS else kind
        return hmac.digest(self.key, f"{namespace} {value}".encode(), "sha256")[:16]

    def listed_name(self, kind: str, value: str) -> str | None:
        """Map a common given name one-to-one to another of the same script and gender."""
        return self._next_names.get(value) if kind.startswith("given_name") else None

    def invent(self, fingerprint: bytes, kind: str, shape: str, attempt: int) -> str:
        """Generate a surrogate of this kind and shape, with valid check digits and in a safe range."""
        rng = Random(hmac.digest(self.key, fingerprint + attempt.to_bytes(4), "sha256"))
        extra_length = max(0, attempt - _FIRST_WIDER_ATTEMPT + 1)
        head, _, rest = shape.partition(" ")
        match kind:
            case "email":
                return f"{_fill_template('a' * extra_length + shape, rng)}.example.com"
            case "card":
                digits = head + _fill_template("9" * (int(rest) - 2), rng)
                return f"{digits}{-luhn_remainder(digits + '0') % 10}"
            case "iban":
                account = _fill_template(rest, rng)
                return (
                    f"{head}{98 - iban_remainder(head + '00' + account):02d}{account}"
                )
            case "ipv4":
                return _generate_ip_address(
                    _IPV4_NETWORKS[min(attempt // _FIRST_WIDER_ATTEMPT, 2)], rng
                )
            case "ipv6":
                return _generate_ip_address(_IPV6_NETWORK, rng)
            case "mac":
                return _LOCAL_MAC_PREFIX + _fill_template("x" * 10, rng)
            case "street":
                placeholder, padding = ("C", "CV") if "C" in shape else ("D", "D")
                template = shape.replace(
                    placeholder, padding * extra_length + placeholder, 1
                )
                return _fill_template(template, rng, _STREET_ALPHABETS)
            case "phone" | "ssn" | "secret":
                return _fill_template(shape, rng)
        return _generate_name(
            head,
            int(rest) + extra_length,
            _NAME_SUFFIXES[head][_NAME_KINDS.index(kind)],
            rng,
        )

    @cached_property
    def _next_names(self) -> dict[str, str]:
        """A keyed cyclic permutation of each name list, so that no name maps to itself."""
        replacements = {}
        for names in GIVEN_NAMES.values():
            cycle = sorted(names, key=lambda name: self.fingerprint("circle", name))
            replacements.update(zip(cycle, cycle[1:] + cycle[:1]))
        return replacements


def _detect_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]


def _build_template(value: str) -> str:
    def to_placeholder(char: str) -> str:
        if not char.isalpha():
            return "9" if char.isalnum() else char
        return _PLACEHOLDER_BY_SCRIPT.get(
            _detect_script(char), "A" if char.isupper() else "a"
        )

    return "".join(map(to_placeholder, value))


def _build_pronounceable_template(value: str) -> str:
    """Replace digits with ``D`` and each word with alternating ``C`` (consonant) and ``V`` (vowel)."""
    template = re.sub(
        r"[^\W\d_]+", lambda word: ("CV" * len(word[0]))[: len(word[0])], value
    )
    return re.sub("[0-9]", "D", template)


def _fill_template(
    template: str, rng: Random, alphabets: dict[str, str] = _ALPHABETS
) -> str:
    return "".join(rng.choice(alphabets.get(char, char)) for char in template)


def _generate_ip_address(network: str, rng: Random) -> str:
    addresses = ipaddress.ip_network(network)
    return str(addresses[rng.randrange(addresses.num_addresses)])


def _generate_name(script: str, n_syllables: int, suffix: str, rng: Random) -> str:
    while True:
        name = (
            "".join(
                rng.choice(letters)
                for letters in _CONSONANTS_AND_VOWELS[script] * n_syllables
            )
            + suffix
        )
        if name not in GENDER_BY_NAME:
            return name
