"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Patterns match normalised sentences: lowercased, using the spelling "license", and with all punctuation replaced by
single spaces except dots within version numbers. Wording comes from the licence texts, and names are SPDX identifiers.
"""

_LICENSED_UNDER_PATTERN = (
    "(?:licensed|released|distributed|available|provided|published|covered|governed|modify it)(?: to you)? (?:under|by)"
    "(?: the terms(?: and conditions)? of)?(?: the| an?)?"
)
_VERSION_PREFIX_PATTERN = "(?:version |v ?)?"
_OR_LATER_PATTERN = "(?: of the license)? or (?:at your option )?(?:any )?later"
_PUBLISHED_BY_PATTERN = "(?: as published by the free software foundation)?(?: either)?"

# Name pattern and versions for each GNU licence family.
_GNU_LICENSES = {
    "GPL": ("(?:general public license|gpl)", ("2.0", "3.0")),
    "LGPL": (
        "(?:(?:lesser|library) general public license|lgpl)",
        ("2.0", "2.1", "3.0"),
    ),
    "AGPL": ("(?:affero general public license|agpl)", ("3.0",)),
}

# Creative Commons licence conditions and versions.
_CC_CONDITIONS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "3.0", "4.0")


def _build_version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return (
        _VERSION_PREFIX_PATTERN
        + (rf"{major}(?:\.0)?" if minor == "0" else rf"{major}\.{minor}")
        + r"(?![.\d])"
    )


def _build_name_patterns() -> dict[str, str]:
    """Map each SPDX identifier to a regex for the licence name. If two names share a prefix, the longer comes first."""
    patterns = {
        "Apache-2.0": f"apache (?:software )?(?:license )?{_build_version_pattern('2.0')}",
        "MIT": "mit(?: style)? license",
        "ISC": "isc license",
        "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|new bsd)",
        "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
        "MPL-2.0": f"(?:mozilla public license|mpl) {_build_version_pattern('2.0')}",
        "EPL-2.0": f"(?:eclipse public license|epl) {_build_version_pattern('2.0')}",
        "BSL-1.0": f"boost software license {_build_version_pattern('1.0')}",
        "CC0-1.0": "(?:cc0|creative commons (?:cc0|zero))",
    }
    for family, (name_pattern, versions) in _GNU_LICENSES.items():
        for version in versions:
            pattern = f"(?:gnu )?{name_pattern}{_PUBLISHED_BY_PATTERN} ?{_build_version_pattern(version)}"
            patterns |= {
                f"{family}-{version}-or-later": pattern + _OR_LATER_PATTERN,
                f"{family}-{version}-only": pattern,
            }
    for conditions in _CC_LICENSES:
        conditions_pattern = " ".join(
            _CC_CONDITIONS[condition] for condition in conditions.split("-")
        )
        for version in _CC_VERSIONS:
            patterns[f"CC-{conditions}-{version}"] = (
                f"(?:cc|creative commons) {conditions_pattern} {_build_version_pattern(version)}"
            )
    return patterns


SENTENCE_PATTERNS = {
    "copyright": r"(?:copyright|©)(?: c| ©)? (?:19|20)\d\d",
    "rights_reserved": "all rights reserved",
    "confidential": "proprietary and confidential|unauthori[sz]ed copying of this",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": "the above copyright notice and this permission notice (?:[a-z ]{0,40} )?shall be included in all",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "isc_notice": "provided that the above copyright notice and this permission notice appear in all copies",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "unlicense_release": "this is free and unencumbered software released into the public domain",
    "public_domain": "(?:released into|dedicated to|placed in|work is in) the public domain",
    "mpl_form": r"this source code form is subject to the terms of the mozilla public license v 2\.0",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_as_is": "software distributed under the license is distributed on an as is basis",
    "apache_see": "see the license for the specific language governing permissions",
    "gnu_free": "is free software",
    "gnu_no_warranty": "is distributed in the hope that it will be useful but without any warranty",
    "gnu_see": "see the gnu (?:[a-z]+ )?general public license for more details",
    "gnu_copy": "you should have received a copy of the gnu (?:[a-z]+ )?general public license",
    "as_is": "software is provided (?:by [a-z ]{1,80} )?as is",
    "denial": "(?:not|never|no longer) (?:licensed|released|distributed|available) under",
} | {
    f"under:{license_id}": f"{_LICENSED_UNDER_PATTERN} {name}"
    for license_id, name in _build_name_patterns().items()
}

# Prefilter: sentences without any of these keywords are skipped, so every pattern above needs one to match.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "permission",
    "redistribution",
    "software",
    "warranty",
    "domain",
    "proprietary",
    "unauthori",
    "apache",
    "bsd",
    "gpl",
    "under",
    "governed",
    "covered",
)

# A sentence that contains one of these words but matches no pattern is classified as unknown legal text.
LEGAL_WORDS_PATTERN = "license[ds]?|redistributions?|warranty"

# Rules are applied in order. Each consumes the consecutive sentences it matches, so later rules cannot match them.
# A trailing question mark makes an identifier optional.
RULES = (
    ("BSD-4-Clause", "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement"),
    ("BSD-3-Clause", "bsd_grant bsd_source bsd_binary bsd_endorsement"),
    ("BSD-2-Clause", "bsd_grant bsd_source bsd_binary as_is"),
    ("MIT", "mit_grant mit_notice as_is?"),
    ("ISC", "isc_grant isc_notice"),
    ("0BSD", "isc_grant as_is"),
    ("Zlib", "zlib_grant zlib_origin"),
    ("Unlicense", "unlicense_release"),
    ("MPL-2.0", "mpl_form"),
    *((license_id, f"under:{license_id}") for license_id in _build_name_patterns()),
    ("LicenseRef-Public-Domain", "public_domain"),
    ("LicenseRef-Proprietary", "confidential"),
)

# Fallback for "all rights reserved", used only if no rule matches because open licences often begin with that phrase.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Licence identifier pattern for each category, from most to least restrictive.
CATEGORY_PATTERNS = {
    "proprietary": "^LicenseRef-(Proprietary|All-Rights-Reserved)$",
    "restricted": "^CC-BY-N[CD]",
    "copyleft": "^([AL]?GPL|[ME]PL|CC-BY-SA)-",
    "permissive": r"^(Apache-|MIT|ISC|0?BSD|BSL-|Zlib|CC-BY-\d)",
    "public_domain": "^(CC0-|Unlicense|LicenseRef-Public-Domain)",
}
