"""Default license text and notice templates for the license scanner, labelled with their SPDX identifiers."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a license. All fields except ``license`` and ``text`` are comma-separated phrase lists.

    Attributes:
        marks: Required phrases that distinguish the text from similar licenses, such as a name or version. A match
            must contain each one verbatim, with no insertions. The search is anchored on the first word of the first
            phrase, which should be rare. Leave empty if the text as a whole identifies the license.
        unless: Exclusion phrases that reject a match when found in or near it, as they indicate a different license.
        unless_then: Exclusion phrases that apply only in or after a match, as earlier ones belong to another notice.
    """

    license: str
    marks: str
    text: str
    unless: str = ""
    unless_then: str = ""


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF
ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations
under the License."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at"""

_NOTICE_PREFIXES = ("under", "under the", "under the terms of the")

_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the"
)
_GNU_PUBLISHER = "as published by the Free Software Foundation"
_OR_LATER_PHRASES = "or later, any later, or newer, or higher, or above"
# GNU licenses end with a sample header that follows this placeholder and is not an actual license grant.
_SAMPLE_HEADER = "name of author"

# Identifier, name, version and the date in the license's title.
_GNU_LICENSES = (
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.0", "GNU Lesser General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
)

# The conditions that a Creative Commons license can add to attribution, with their common spellings.
_CC_CONDITIONS = {
    "NC": ("NonCommercial", "Non-Commercial"),
    "ND": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
    "SA": ("ShareAlike", "Share Alike"),
}
_CC_COMBINATIONS = ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND"))
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
# Avoids false positives where another license mentions a Creative Commons license in its definitions.
_CC_DEFINITION_PHRASE = "means the Creative Commons"

# Adding any of these restrictions to a permissive license makes it a different license.
_LIMITED_USES = product(
    ("personal", "private", "research", "academic", "educational"),
    ("use only", "purposes only"),
)
_EXTRA_RESTRICTIONS = ", ".join(
    [
        "Commons Clause",
        "no commercial",
        "not for commercial",
        *map(" ".join, _LIMITED_USES),
    ]
)
_RESTRICTION_PHRASES = ", ".join([*_CC_CONDITIONS["NC"], _EXTRA_RESTRICTIONS])

# Short license names used in one-line notices.
_SHORT_NAMES = {
    "MIT": ("MIT",),
    "ISC": ("ISC",),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "Modified BSD"),
    "Apache-2.0": ("Apache 2.0",),
    "MPL-2.0": ("MPL 2.0",),
}


def _exact_match_template(
    spdx_id: str, phrase: str, unless: str = "", unless_then: str = ""
) -> Template:
    return Template(spdx_id, phrase, phrase, unless, unless_then)


def _gnu_templates() -> Iterator[Template]:
    for spdx_id, name, number, date in _GNU_LICENSES:
        only_id = f"{spdx_id}-only"
        or_later_id = f"{spdx_id}-or-later"
        version = f"version {number}"
        header = f"{_GNU_GRANT} {name} {_GNU_PUBLISHER}"
        required_phrases = f"{name}, {version}"
        acronym = spdx_id.split("-")[0]
        or_later_clause = "or (at your option) any later version"
        or_later_header = (
            f"{header}, either {version} of the License, {or_later_clause}."
        )
        yield Template(
            or_later_id, f"{required_phrases}, later", or_later_header, _SAMPLE_HEADER
        )
        yield Template(
            only_id,
            required_phrases,
            f"{header}, {version} of the License.",
            unless_then=_OR_LATER_PHRASES,
        )
        yield Template(
            only_id,
            required_phrases,
            f"{_GNU_GRANT} {name} {version} {_GNU_PUBLISHER}.",
            unless_then=_OR_LATER_PHRASES,
        )
        yield _exact_match_template(only_id, f"{name} {version} {date}")
        yield _exact_match_template(
            only_id,
            f"SPDX-License-Identifier: {spdx_id}",
            unless_then=_OR_LATER_PHRASES,
        )
        yield from (
            _exact_match_template(only_id, only_id),
            _exact_match_template(or_later_id, or_later_id),
        )
        titles = (
            f"{name} {version}",
            f"{name} v{number}",
            f"{acronym}v{number}",
            f"{acronym} v{number}",
            spdx_id,
        )
        for prefix, title in product(_NOTICE_PREFIXES, titles):
            yield Template(
                only_id,
                f"{title}, under",
                f"{prefix} {title}.",
                unless_then=_OR_LATER_PHRASES,
            )
            for suffix in ("or later", "or any later version", or_later_clause):
                yield Template(
                    or_later_id,
                    f"{title}, under, or, later",
                    f"{prefix} {title} {suffix}.",
                )


def _creative_commons_templates() -> Iterator[Template]:
    for conditions, version in product(_CC_COMBINATIONS, _CC_VERSIONS):
        spdx_id = "-".join(["CC", "BY", *conditions, version])
        other_conditions = ", ".join(
            phrase
            for code in _CC_CONDITIONS
            if code not in conditions
            for phrase in _CC_CONDITIONS[code]
        )
        exclusions = ", ".join(
            [
                other_conditions,
                _CC_DEFINITION_PHRASE,
                "" if "NC" in conditions else _EXTRA_RESTRICTIONS,
            ]
        )
        yield _exact_match_template(spdx_id, spdx_id, exclusions)
        for spellings in product(*map(_CC_CONDITIONS.get, conditions)):
            yield _exact_match_template(
                spdx_id,
                " ".join(["Creative Commons Attribution", *spellings, version]),
                exclusions,
            )


def _short_notice_templates() -> Iterator[Template]:
    for spdx_id, names in _SHORT_NAMES.items():
        for name, prefix, suffix in product(
            names, _NOTICE_PREFIXES, ("License", "Licence")
        ):
            yield Template(
                spdx_id,
                f"{name} {suffix}, under",
                f"{prefix} {name} {suffix}.",
                _RESTRICTION_PHRASES,
            )


_BASE_TEMPLATES = (
    Template("MIT", "", _MIT, _RESTRICTION_PHRASES),
    Template(
        "MIT", "MIT License", "Released under the MIT License.", _RESTRICTION_PHRASES
    ),
    Template(
        "MIT", "MIT License", "Licensed under the MIT License.", _RESTRICTION_PHRASES
    ),
    Template(
        "JSON",
        "Good not Evil",
        f"{_MIT} The Software shall be used for Good, not Evil.",
    ),
    Template("ISC", "", _ISC, _RESTRICTION_PHRASES),
    Template(
        "BSD-2-Clause", "", _BSD, f"{_RESTRICTION_PHRASES}, advertising materials"
    ),
    Template(
        "BSD-3-Clause",
        "",
        f"{_BSD} {_BSD_ENDORSEMENT}",
        f"{_RESTRICTION_PHRASES}, advertising materials",
    ),
    Template(
        "BSD-4-Clause",
        "advertising materials",
        f"{_BSD} {_BSD_ADVERTISING} {_BSD_ENDORSEMENT}",
        _RESTRICTION_PHRASES,
    ),
    Template("Apache-2.0", "Apache License, 2.0", _APACHE, _RESTRICTION_PHRASES),
    Template(
        "Apache-2.0",
        "Apache License, 2.0",
        "Licensed under the Apache License, Version 2.0.",
        _RESTRICTION_PHRASES,
    ),
    _exact_match_template("Apache-2.0", "Apache License Version 2.0 January 2004"),
    Template("MPL-2.0", "Mozilla Public License, 2.0", _MPL),
    _exact_match_template("MPL-2.0", "Mozilla Public License Version 2.0"),
    _exact_match_template("MPL-1.1", "Mozilla Public License Version 1.1"),
    _exact_match_template(
        "GFDL-1.2-only", "GNU Free Documentation License Version 1.2 November 2002"
    ),
    _exact_match_template(
        "GFDL-1.3-only", "GNU Free Documentation License Version 1.3 3 November 2008"
    ),
    Template(
        "Unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("CC0-1.0", "CC0", "CC0 1.0 Universal"),
    Template("LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved."),
    *_gnu_templates(),
    *_creative_commons_templates(),
    *_short_notice_templates(),
)

TEMPLATES = (
    *_BASE_TEMPLATES,
    *(
        _exact_match_template(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in sorted({template.license for template in _BASE_TEMPLATES})
    ),
)
