"""Default license statement patterns and matching rules for the license scanner."""

from __future__ import annotations

import re
from typing import NamedTuple

# License categories, ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)

# A sentence that matches this pattern but no known statement is counted as unknown.
LEGAL_TEXT_PATTERN = r"\b(?:licensed?|copyright|redistribut\w+|warrant(?:y|ies)|any later version|^or later)\b"

# These statements also occur in ordinary text: "not available under Windows", "Python 3.8 or later".
# They only count in a sentence that also contains legal text or another statement.
QUALIFIER_IDS = ("DENIAL", "OR_LATER")

# A license name alone may refer to a product, a score or another work's license. It only counts as
# a declaration if the sentence matches GRANT_PATTERN or consists solely of a license label.
LICENSE_NAME_IDS = (
    *"MIT_NAME ISC_NAME BSD_2_NAME BSD_3_NAME APACHE_2 MPL_2 EPL_2 GPL GPL_2 GPL_3".split(),
    *"LGPL_2 LGPL_3 AGPL_3 CC_ZERO CC_BY CC_NC CC_ND CC_SA".split(),
)
_GRANT_VERB = "(?:licensed|released|(?:re)?distributed|available|shared|published|provided|offered)"
_GOVERNED_BY = f"(?:{_GRANT_VERB} under|(?:covered|governed) by|subject to)"
GRANT_PATTERN = (
    rf"\b(?:{_GOVERNED_BY}|licensed|^under|under the terms|license identifier)\b"
)
LABEL_WORDS = (
    "the gnu mit isc bsd license licensing terms only and or international unported generic "
    "text code data content images documentation software"
).split()

_NEGATION = "(?:not|cannot|no longer|never|nor|neither|[a-z]+n t)(?: (?:to|be|been|yet|currently))*+"
_DEDICATED = "(?:released|placed|dedicated) (?:in|into|to)"
_BEFORE_VERSION = (
    "(?: license)?(?: [al]?gpl)?(?: as published by(?: [a-z]+){1,8}?)?(?: either)?"
)
_CREATIVE_COMMONS = (
    "(?:cc by|creative commons attribution|creativecommons org licenses by)"
)
_CC_VERSION = r"(?: [1-4]\.[05](?: international| unported| generic)?)?"
_NON_COMMERCIAL = f"{_CC_VERSION} (?:nc|non ?commercial)"
_SHARE_ALIKE = f"{_CC_VERSION} (?:sa|share ?alike)"
_NO_DERIVATIVES = f"{_CC_VERSION} (?:nd|no ?deriv(?:s|atives?))"
_GPL = "(?<!lesser |library |affero )(?:general public license|gpl)"
_LGPL = "(?:(?:lesser|library) (?:general public license|gpl)|lgpl)"
_AGPL = "(?:affero (?:general public license|gpl)|agpl)"


def _versioned_pattern(name: str, version: str) -> str:
    return f"{name}{_BEFORE_VERSION} {version}|{version} of the (?:gnu )?{name}"


# Maps statement IDs to regexes. The regexes run on normalised sentences: lowercased, with
# punctuation replaced by single spaces and the word "version" removed before a number.
STATEMENT_PATTERNS = {
    "ALL_RIGHTS": "all rights reserved",
    "DENIAL": f"{_NEGATION} (?:{_GOVERNED_BY}|(?:used |copied )?under|{_DEDICATED})",
    "PUBLIC_DOMAIN": f"(?:is in|{_DEDICATED}) the public domain",
    "UNLICENSE": "free and unencumbered software|the unlicense|identifier unlicense",
    "MIT_NAME": "mit license|license (?:identifier )?mit|licensed under (?:the )?mit",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": "copyright notice and this permission notice shall be included in all copies",
    "ISC_NAME": "isc license|license (?:identifier )?isc",
    "ISC_GRANT": "permission to use copy modify and(?: or)? distribute this software for any "
    "purpose with or without fee",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification",
    "BSD_SOURCE": "redistributions of source code must retain",
    "BSD_BINARY": "redistributions in binary form must reproduce",
    "BSD_ENDORSE": "be used to endorse or promote products derived from this software",
    "BSD_2_NAME": "bsd 2 clause|(?:2 clause|simplified) bsd",
    "BSD_3_NAME": "bsd 3 clause|(?:3 clause|new|revised|modified) bsd",
    "APACHE_2": r"apache (?:software )?(?:license )?2(?:\.0)?",
    "MPL_2": r"(?:mozilla public license|mpl) 2(?:\.0)?",
    "EPL_2": r"(?:eclipse public license|epl) 2(?:\.0)?",
    "GPL": rf"under (?:the terms of )?(?:the )?(?:gnu )?{_GPL}(?!{_BEFORE_VERSION} [23]\b)",
    "GPL_2": _versioned_pattern(_GPL, r"2(?:\.0)?"),
    "GPL_3": _versioned_pattern(_GPL, r"3(?:\.0)?"),
    "LGPL_2": _versioned_pattern(_LGPL, r"2\.1"),
    "LGPL_3": _versioned_pattern(_LGPL, r"3(?:\.0)?"),
    "AGPL_3": _versioned_pattern(_AGPL, r"3(?:\.0)?"),
    "OR_LATER": "any later version|or later",
    "CC_ZERO": "cc0|creative commons zero",
    "CC_BY": _CREATIVE_COMMONS,
    "CC_NC": f"{_CREATIVE_COMMONS}{_NON_COMMERCIAL}",
    "CC_ND": f"{_CREATIVE_COMMONS}(?:{_NON_COMMERCIAL})?{_NO_DERIVATIVES}",
    "CC_SA": f"{_CREATIVE_COMMONS}(?:{_NON_COMMERCIAL})?{_SHARE_ALIKE}",
}

# Prefilter: every match of LEGAL_TEXT_PATTERN or STATEMENT_PATTERNS has one of these at the start
# of a word, so other sentences can be skipped. Changing a pattern above may require a new keyword.
KEYWORDS = (
    *"licens unlicense copyright redistribut warrant unencumbered permission endorse".split(),
    *"under later apache bsd gpl lgpl agpl mpl epl cc0 creative".split(),
    *(
        "cc by",
        "rights reserved",
        "public domain",
        "covered by",
        "governed by",
        "subject to",
    ),
    *"released placed dedicated".split(),
)


class LicenseRule(NamedTuple):
    """A license, its category (``terms``), and the consecutive statements that declare it.

    ``sequence`` contains statement IDs and supports the regex operators ``?``, ``|`` and ``()``.
    """

    license: str
    terms: str
    sequence: str

    def pattern(self) -> str:
        """Return the rule as a regex over strings of the form ``<ID><ID>...``."""
        return re.sub(r"\w+", r"(?:<\g<0>>)", self.sequence).replace(" ", "")


def _grant_rule(license: str, category: str, sequence: str) -> LicenseRule:
    """Build a rule for a grant that overrides adjacent "All rights reserved" boilerplate."""
    return LicenseRule(license, category, f"ALL_RIGHTS? ({sequence}) ALL_RIGHTS?")


# Order matters: a rule must precede any rule whose sequence is contained in its own.
LICENSE_RULES = (
    _grant_rule("AGPL-3.0-or-later", "copyleft", "AGPL_3 OR_LATER"),
    _grant_rule("AGPL-3.0-only", "copyleft", "AGPL_3"),
    _grant_rule("LGPL-3.0-or-later", "copyleft", "LGPL_3 OR_LATER"),
    _grant_rule("LGPL-3.0-only", "copyleft", "LGPL_3"),
    _grant_rule("LGPL-2.1-or-later", "copyleft", "LGPL_2 OR_LATER"),
    _grant_rule("LGPL-2.1-only", "copyleft", "LGPL_2"),
    _grant_rule("GPL-3.0-or-later", "copyleft", "GPL_3 OR_LATER"),
    _grant_rule("GPL-2.0-or-later", "copyleft", "GPL_2 OR_LATER"),
    _grant_rule("GPL-3.0-only", "copyleft", "GPL_3"),
    _grant_rule("GPL-2.0-only", "copyleft", "GPL_2"),
    _grant_rule("GPL", "copyleft", "GPL"),
    _grant_rule("MPL-2.0", "copyleft", "MPL_2"),
    _grant_rule("EPL-2.0", "copyleft", "EPL_2"),
    _grant_rule("Apache-2.0", "permissive", "APACHE_2"),
    _grant_rule(
        "BSD-3-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSE"
    ),
    _grant_rule("BSD-3-Clause", "permissive", "BSD_3_NAME"),
    _grant_rule(
        "BSD-2-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY | BSD_2_NAME"
    ),
    _grant_rule("MIT", "permissive", "MIT_GRANT MIT_NOTICE | MIT_NAME"),
    _grant_rule("ISC", "permissive", "ISC_GRANT | ISC_NAME"),
    _grant_rule("CC-BY-NC-ND", "restricted", "CC_BY CC_NC CC_ND"),
    _grant_rule("CC-BY-NC-SA", "restricted", "CC_BY CC_NC CC_SA"),
    _grant_rule("CC-BY-NC", "restricted", "CC_BY CC_NC"),
    _grant_rule("CC-BY-ND", "restricted", "CC_BY CC_ND"),
    _grant_rule("CC-BY-SA", "copyleft", "CC_BY CC_SA"),
    _grant_rule("CC-BY", "permissive", "CC_BY"),
    _grant_rule("CC0-1.0", "public_domain", "CC_ZERO"),
    _grant_rule("Unlicense", "public_domain", "UNLICENSE PUBLIC_DOMAIN?"),
    LicenseRule("Public-Domain", "public_domain", "PUBLIC_DOMAIN"),
    LicenseRule("All-Rights-Reserved", "proprietary", "ALL_RIGHTS"),
)
