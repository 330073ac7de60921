"""Sentence patterns and matching rules for licence detection.

Patterns match normalised sentences: lowercased, with translations of "license" mapped to that word,
single spaces between words, no punctuation except the dot in a version number, and no "version"
prefix before a number.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence and the regex that detects it in a sequence of space-terminated sentence ids."""

    license: str
    category: str
    sequence: str


# Ordered from most to least restrictive.
CATEGORIES = (
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)
# Fallback for when nothing else is granted, since permissive notices often reserve all rights too.
ALL_RIGHTS_RESERVED_RULE = LicenseRule(
    "All-Rights-Reserved", "proprietary", "rights-reserved "
)

# GNU licence family -> (name pattern, versions).
_GNU_LICENSES = {
    "AGPL": ("(?:gnu )?(?:affero general public license(?: agpl)?|agpl)", ("3",)),
    "LGPL": (
        "(?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl)",
        ("2.1", "2", "3"),
    ),
    "GPL": ("(?:gnu )?(?:general public license(?: gpl)?|gpl)", ("2", "3")),
    "GFDL": ("(?:gnu )?(?:free documentation license|gfdl)", ("1.2", "1.3")),
}
# Creative Commons terms, licences (longest name first) and versions.
_CC_TERMS = {
    "BY": "(?:by|attribution|namensnennung|atribución|reconocimiento)",
    "NC": "(?:nc|non ?commercial|nicht ?kommerziell|pas d utilisation commerciale|no ?comercial)",
    "ND": (
        "(?:nd|no ?deriv(?:s|atives|ative works)|keine ?bearbeitung(?:en)?|pas de modification"
        "|sin ?(?:derivadas|obra ?derivada))"
    ),
    "SA": (
        "(?:sa|share ?alike|weitergabe unter gleichen bedingungen"
        "|partage dans les mêmes conditions|compartir ?igual)"
    ),
}
_CC_NAME_PATTERN = (
    "(?:cc|creative commons|(?:https? )?(?:www )?creativecommons org licenses)"
)
_CC_CATEGORIES = {
    "BY-NC-ND": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC": "non_commercial",
    "BY-ND": "no_derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
# Other licences granted by name, as (identifier, category, name pattern).
_NAMED_LICENSES = (
    ("Apache-2.0", "permissive", r"apache (?:software )?(?:license )?2(?:\.0)?"),
    ("MIT", "permissive", "(?:mit|expat)(?: license)?"),
    (
        "BSD-3-Clause",
        "permissive",
        "(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
    ),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    ("BSD", "permissive", "bsd(?: style)? license"),
    ("ISC", "permissive", "isc(?: license)?"),
    ("Zlib", "permissive", "zlib(?: license)?"),
    ("BSL-1.0", "permissive", r"(?:boost software license|bsl 1\.0)"),
    ("0BSD", "permissive", "(?:0bsd|bsd zero clause|zero clause bsd)"),
    ("Artistic-2.0", "permissive", r"artistic (?:license )?2(?:\.0)?"),
    ("ODC-By-1.0", "permissive", "(?:open data commons attribution license|odc by)"),
    ("MPL-2.0", "copyleft", r"(?:mozilla public license|mpl) 2(?:\.0)?"),
    ("MPL-1.1", "copyleft", r"(?:mozilla public license|mpl) 1\.1"),
    ("EPL-2.0", "copyleft", r"(?:eclipse public license|epl) 2(?:\.0)?"),
    ("EPL-1.0", "copyleft", r"(?:eclipse public license|epl) 1(?:\.0)?"),
    (
        "CDDL-1.0",
        "copyleft",
        r"(?:common development and distribution license|cddl) 1\.0",
    ),
    ("EUPL-1.2", "copyleft", r"(?:european union public license|eupl) 1\.2"),
    ("OFL-1.1", "copyleft", r"(?:sil open font license|ofl) 1\.1"),
    ("SSPL-1.0", "copyleft", "(?:server side public license|sspl)"),
    ("ODbL-1.0", "copyleft", "(?:open database license|odbl)"),
    ("PolyForm-Noncommercial-1.0.0", "non_commercial", "polyform noncommercial"),
    ("PDDL-1.0", "public_domain", "(?:public domain dedication and license|pddl)"),
    ("CC0-1.0", "public_domain", "(?:creative commons )?(?:cc0|cc zero)"),
    ("Unlicense", "public_domain", "unlicense"),
)

# Grant phrases that precede a licence name, in English, German, French and Spanish.
_GRANT_PHRASES = (
    "(?:(?:licensed|released|distributed|published|available|provided|offered|shared|modify it)"
    "(?: to you)? under|subject to|governed by|covered by|spdx license identifier|^license)"
    "(?: the terms(?: and conditions)? of)?(?: either)?(?: the| an?)?",
    "(?:lizenziert|veröffentlicht|steht|stehen|ist) unter(?: der| einer)?(?: license)?",
    "(?:(?:(?:publié|distribué|placé|disponible)e?s?|mise? à disposition) )?"
    "(?:sous|selon)(?: les termes de)?(?: la| une)? license",
    "(?:(?:está|(?:publicad|distribuid)[oa]s?|disponible) )?bajo(?: la| una)? license",
)
_GRANT_PATTERN = f"(?:{'|'.join(_GRANT_PHRASES)})"
_DENIAL_PATTERN = (
    rf"(?:not|cannot|\w+n t|never|no longer|pas|no)(?: be| been)? {_GRANT_PATTERN}"
)

# Identifier -> regex for each known sentence or clause.
# If two patterns match at the same position, the earlier entry takes precedence.
SENTENCE_PATTERNS = {
    "denial": _DENIAL_PATTERN,
    "grant": _GRANT_PATTERN,
    **{name.lower(): pattern for name, _, pattern in _NAMED_LICENSES},
    **{name.lower(): pattern for name, (pattern, _) in _GNU_LICENSES.items()},
    **{
        f"cc-{name.lower()}": " ".join(
            [_CC_NAME_PATTERN, *(_CC_TERMS[term] for term in name.split("-"))]
        )
        for name in _CC_CATEGORIES
    },
    **{
        f"v{number}": number.replace(".", r"\.")
        for number in ("1.2", "1.3", "2.1", "2.5")
    },
    **{f"v{number}.0": rf"{number}(?:\.0)?" for number in "234"},
    "fsf": "as published by the free software foundation(?: either)?",
    "or-later": "(?:of the license )?or (?:at your option )?(?:any )?later",
    "or": "(?:license |only )?(?:or|and)(?: the| an?)?",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "this permission notice shall be included in all copies",
    "isc-permission": "permission to use copy modify and(?: or)? distribute this software for any",
    "isc-notice": "this permission notice appear in all copies",
    "bsd-permission": "redistribution and use in source and binary forms",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-advertising": "all advertising materials mentioning features",
    "bsd-endorsement": "be used to endorse or promote products",
    "zlib-permission": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "apache-terms": "terms and conditions for use reproduction and distribution",
    "gnu-verbatim": "everyone is permitted to copy and distribute verbatim copies",
    "unencumbered": "free and unencumbered software released into the public domain",
    "dedication": "(?<!not )(?:released into|dedicated to|placed in|work is in) the public domain",
    "rights-reserved": (
        "(?:all rights reserved|alle rechte vorbehalten|tous droits réservés"
        "|todos los derechos reservados)"
    ),
}

# Lowercase prefilter keywords. Any text that a rule can match contains at least one.
KEYWORDS = (
    "licens",
    "licenc",
    "gpl",
    "gfdl",
    "lizenz",
    "under",
    "unter",
    "subject",
    "governed",
    "covered",
    "permission",
    "redistribution",
    "reproduction",
    "domain",
    "reserv",
    "droits",
    "vorbehalten",
)
# Sentence-level prefilter keywords. Any sentence that a rule requires contains at least one.
SENTENCE_KEYWORDS = (
    *KEYWORDS,
    "advertising",
    "apache",
    "endorse",
    "misrepresented",
    "verbatim",
)


def _normalise_version(number: str) -> str:
    return number if "." in number else f"{number}.0"


def _build_named_license_rules() -> list[LicenseRule]:
    """Build a rule for each licence name variant, most specific first."""
    rules = [
        LicenseRule(name, category, f"{name.lower()} ")
        for name, category, _ in _NAMED_LICENSES
    ]
    for name, (_, versions) in _GNU_LICENSES.items():
        for version in map(_normalise_version, versions):
            sequence = f"{name.lower()} (?:fsf )?v{version} "
            rules.append(
                LicenseRule(
                    f"{name}-{version}-or-later", "copyleft", f"{sequence}or-later "
                )
            )
            rules.append(LicenseRule(f"{name}-{version}-only", "copyleft", sequence))
        rules.append(LicenseRule(name, "copyleft", f"{name.lower()} "))
    for name, category in _CC_CATEGORIES.items():
        sequence = f"cc-{name.lower()} "
        rules += [
            LicenseRule(f"CC-{name}-{v}", category, f"{sequence}v{v} ")
            for v in _CC_VERSIONS
        ]
        rules.append(LicenseRule(f"CC-{name}", category, sequence))
    return rules


# These rules apply only directly after a grant phrase, or after another granted licence and "or".
GRANTED_RULES = tuple(_build_named_license_rules())

# The gap allowed between two sentences of the same licence text.
_GAP_PATTERN = r"(?:\S+ ){0,24}?"
_BSD_PATTERN = _GAP_PATTERN.join(["bsd-permission ", "bsd-source ", "bsd-binary "])

# Rules that match the licence text itself, with longer sequences first.
TEXT_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_PATTERN}{_GAP_PATTERN}bsd-advertising {_GAP_PATTERN}bsd-endorsement ",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", f"{_BSD_PATTERN}{_GAP_PATTERN}bsd-endorsement "
    ),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_PATTERN),
    LicenseRule("MIT", "permissive", f"mit-permission {_GAP_PATTERN}mit-notice "),
    LicenseRule("ISC", "permissive", f"isc-permission {_GAP_PATTERN}isc-notice "),
    LicenseRule("Zlib", "permissive", f"zlib-permission {_GAP_PATTERN}zlib-origin "),
    LicenseRule("Apache-2.0", "permissive", f"apache-2.0 {_GAP_PATTERN}apache-terms "),
    *(
        LicenseRule(
            f"{name}-{number}-only",
            "copyleft",
            f"{name.lower()} v{number} {_GAP_PATTERN}gnu-verbatim ",
        )
        for name, (_, versions) in _GNU_LICENSES.items()
        for number in map(_normalise_version, versions)
    ),
    LicenseRule("Unlicense", "public_domain", "unencumbered "),
    LicenseRule("Public-Domain", "public_domain", "dedication "),
    ALL_RIGHTS_RESERVED_RULE,
)
