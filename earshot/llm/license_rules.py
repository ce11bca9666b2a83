"""Sentence patterns for the licence scanner, and rules that map sentence sequences to licences."""

from typing import NamedTuple

# A text or unrecognised sentence is ignored unless one of these matches at the start of a word.
KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "public domain",
    "creative commons",
    "cc by",
    "cc0",
    "gpl",
    "agpl",
    "lgpl",
    "acknowledgement",
    "misrepresented",
)
KEYWORD_PATTERN = rf"\b(?:{'|'.join(KEYWORDS)})"

# Phrases that precede a licence name and state that the licence applies to the work.
_LOOSE_LICENSE_PREFIX = (
    r"(?:\bunder|^license|spdx license identifier|subject to|governed by)\b.{0,120}?\b"
)
# Names that also occur in ordinary prose must follow directly, unless the sentence has a keyword.
_DIRECT_LICENSE_PREFIX = (
    r"\b(?:under|subject to|governed by) (?:the terms of |.{1,40}? or )?(?:the )?"
)
_STRICT_LICENSE_PREFIX = (
    rf"(?:{_DIRECT_LICENSE_PREFIX}|^(?=.*{KEYWORD_PATTERN}).*?{_LOOSE_LICENSE_PREFIX})"
)
_VERSION = r"(?: license)?(?: as published by the free software foundation)? ?(?:version |v ?)?"
_GPL = r"(?<!lesser )(?<!library )(?<!affero )(?:general public license|gpl)"
_ATTRIBUTION = r"(?:cc by|creative commons attribution)"
_NON_COMMERCIAL = r" (?:nc|non ?commercial)\b"
_SHARE_ALIKE = r" (?:sa|share ?alike)\b"
_NO_DERIVATIVES = r" (?:nd|no ?deriv\w*)\b"

# Matches sentences stating that a licence does not apply. Takes precedence over other patterns.
NEGATION_PATTERN = (
    r"\b(?:not|never|no longer|n t) (?:\w+ ){0,2}(?:under|in the public domain)\b"
)

# Maps each sentence id to a regex over the normalised sentence: lowercase words separated by
# single spaces.
SENTENCE_PATTERNS = {
    "copyright": r"^copyright (?:c )?\d{4}\b",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "copyright notice and this permission notice shall be included in all copies",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "altered source versions must be plainly marked as such",
    "unencumbered": "free and unencumbered software released into the public domain",
    "names_mit": rf"{_STRICT_LICENSE_PREFIX}mit\b",
    "names_isc": rf"{_STRICT_LICENSE_PREFIX}isc\b",
    "names_bsd2": rf"{_LOOSE_LICENSE_PREFIX}(?:bsd 2 clause|2 clause bsd|simplified bsd)\b",
    "names_bsd3": rf"{_LOOSE_LICENSE_PREFIX}(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)\b",
    "names_apache2": rf"{_LOOSE_LICENSE_PREFIX}apache{_VERSION}2\b",
    "names_mpl2": rf"{_LOOSE_LICENSE_PREFIX}(?:mozilla public|mpl){_VERSION}2\b",
    "names_agpl": rf"{_LOOSE_LICENSE_PREFIX}(?:affero general public license|agpl)",
    "names_lgpl": rf"{_LOOSE_LICENSE_PREFIX}(?:(?:lesser|library) general public license|lgpl)",
    "names_gpl": rf"{_LOOSE_LICENSE_PREFIX}{_GPL}",
    "gnu_v2": rf"(?:general public license|gpl){_VERSION}2\b|^either version 2\b",
    "gnu_v3": rf"(?:general public license|gpl){_VERSION}3\b|^either version 3\b",
    "or_later": r"\bany later version\b|\d or later\b",
    "names_cc_by": rf"{_LOOSE_LICENSE_PREFIX}{_ATTRIBUTION}\b",
    "cc_nc": rf"{_ATTRIBUTION}{_NON_COMMERCIAL}",
    "cc_sa": rf"{_ATTRIBUTION}(?:{_NON_COMMERCIAL})?{_SHARE_ALIKE}",
    "cc_nd": rf"{_ATTRIBUTION}(?:{_NON_COMMERCIAL})?{_NO_DERIVATIVES}",
    "names_cc0": rf"{_LOOSE_LICENSE_PREFIX}(?:cc0|creative commons zero)\b",
    "public_domain": r"\b(?:is in|placed in|released into|dedicated to) the public domain\b",
    "reserved": r"\ball rights reserved\b",
    "disclaimer": r"\bas is\b.{0,80}\bwarrant|\bwithout any warranty\b|^in no event\b",
    "pointer": r"\bcopy of the .{0,40}license\b|^see the .{0,40}license\b|with the license$",
}


class LicenseRule(NamedTuple):
    """A licence rule. ``sequence`` is a regex over sentence ids, each written as ``<id>``."""

    license: str
    category: str
    sequence: str


# Licence categories, ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

# Applied in order. A rule consumes the sentences it matches, so longer sequences come first.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "<bsd_grant><bsd_source><bsd_binary><bsd_advertising>",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "<bsd_grant><bsd_source><bsd_binary><bsd_endorsement>",
    ),
    LicenseRule("BSD-3-Clause", "permissive", "<names_bsd3>"),
    LicenseRule(
        "BSD-2-Clause", "permissive", "<bsd_grant><bsd_source><bsd_binary>|<names_bsd2>"
    ),
    LicenseRule("MIT", "permissive", "<mit_grant><mit_notice>|<names_mit>"),
    LicenseRule("MIT-0", "permissive", "<mit_grant><disclaimer>"),
    LicenseRule("ISC", "permissive", "<isc_grant><disclaimer>|<names_isc>"),
    LicenseRule("Zlib", "permissive", "<zlib_grant><zlib_origin><zlib_altered>"),
    LicenseRule("Apache-2.0", "permissive", "<names_apache2>"),
    LicenseRule("MPL-2.0", "weak_copyleft", "<names_mpl2>"),
    LicenseRule("AGPL-3.0-or-later", "copyleft", "<names_agpl><gnu_v3><or_later>"),
    LicenseRule("AGPL-3.0-only", "copyleft", "<names_agpl>"),
    LicenseRule("LGPL-3.0-or-later", "weak_copyleft", "<names_lgpl><gnu_v3><or_later>"),
    LicenseRule("LGPL-3.0-only", "weak_copyleft", "<names_lgpl><gnu_v3>"),
    LicenseRule("LGPL-2.1-or-later", "weak_copyleft", "<names_lgpl><gnu_v2><or_later>"),
    LicenseRule("LGPL-2.1-only", "weak_copyleft", "<names_lgpl><gnu_v2>"),
    LicenseRule("LGPL", "weak_copyleft", "<names_lgpl>"),
    LicenseRule("GPL-3.0-or-later", "copyleft", "<names_gpl><gnu_v3><or_later>"),
    LicenseRule("GPL-3.0-only", "copyleft", "<names_gpl><gnu_v3>"),
    LicenseRule("GPL-2.0-or-later", "copyleft", "<names_gpl><gnu_v2><or_later>"),
    LicenseRule("GPL-2.0-only", "copyleft", "<names_gpl><gnu_v2>"),
    LicenseRule("GPL", "copyleft", "<names_gpl>"),
    LicenseRule("CC-BY-NC-SA", "non_commercial", "<names_cc_by><cc_nc><cc_sa>"),
    LicenseRule("CC-BY-NC-ND", "non_commercial", "<names_cc_by><cc_nc><cc_nd>"),
    LicenseRule("CC-BY-NC", "non_commercial", "<names_cc_by><cc_nc>"),
    LicenseRule("CC-BY-SA", "copyleft", "<names_cc_by><cc_sa>"),
    LicenseRule("CC-BY-ND", "no_derivatives", "<names_cc_by><cc_nd>"),
    LicenseRule("CC-BY", "permissive", "<names_cc_by>"),
    LicenseRule("CC0-1.0", "public_domain", "<names_cc0>(?:<public_domain>)?"),
    LicenseRule("Unlicense", "public_domain", "<unencumbered><public_domain>"),
    LicenseRule("Public-Domain", "public_domain", "<public_domain>"),
    # Open-source licences often start with this sentence too, so skip it when <used> follows.
    LicenseRule(
        "All-Rights-Reserved",
        "proprietary",
        "(?:<reserved>)++(?!<copyright><reserved>|<used>)",
    ),
)
