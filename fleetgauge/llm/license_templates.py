"""Text templates for detecting common licenses: titles, SPDX identifier lines and grant clauses.

A license's name alone is not used as a template if other license texts mention it.
"""

# Together with numbers, these words distinguish between related licenses, and a license grant from a mere mention.
DISCRIMINATIVE_WORDS = (
    "under",
    "gnu",
    "affero",
    "lesser",
    "library",
    "attribution",
    "noncommercial",
    "identifier",
)

# Release date of each GNU license version, keyed by license family and full name.
_GNU_LICENSES = {
    ("AGPL", "GNU Affero General Public License"): {"3": "19 November 2007"},
    ("GFDL", "GNU Free Documentation License"): {
        "1.1": "March 2000",
        "1.2": "November 2002",
        "1.3": "3 November 2008",
    },
    ("GPL", "GNU General Public License"): {
        "1": "February 1989",
        "2": "June 1991",
        "3": "29 June 2007",
    },
    ("LGPL", "GNU Library General Public License"): {"2": "June 1991"},
    ("LGPL", "GNU Lesser General Public License"): {
        "2.1": "February 1999",
        "3": "29 June 2007",
    },
}
# Creative Commons license titles keyed by code, followed by the supported versions.
_CC_LICENSES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _build_gnu_templates(name: str, version: str, date: str) -> tuple[str, ...]:
    return (
        f"{name}, Version {version}, {date}",
        f"under the {name}, version {version}",
        f"under the terms of the {name}, version {version}",
        f"{name} as published by the Free Software Foundation; either version {version}",
    )


def _build_cc_templates(code: str, version: str) -> tuple[str, ...]:
    title = (
        _CC_LICENSES[code]
        if version == "4.0"
        else _CC_LICENSES[code].replace("NoDerivatives", "NoDerivs")
    )
    return f"CC {code} {version}", f"Creative Commons {title} {version}"


_BASE_TEMPLATES = {
    **{
        f"{family}-{float(version)}": _build_gnu_templates(name, version, date)
        for (family, name), versions in _GNU_LICENSES.items()
        for version, date in versions.items()
    },
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    "Artistic-1.0": (
        "The intent of this document is to state the conditions under which a Package may be copied, such that the "
        "Copyright Holder maintains some semblance of artistic control over the development of the package",
    ),
    "Artistic-2.0": ("Artistic License 2.0", "Artistic License, version 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "ISC": (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "MIT": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "MPL-1.1": ("Mozilla Public License, version 1.1",),
    "MPL-2.0": (
        "Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

# Keys are SPDX identifiers, except for "all-rights-reserved", which marks text that grants no license.
TEMPLATES: dict[str, tuple[str, ...]] = {
    **{
        name: (*templates, f"SPDX-License-Identifier: {name}")
        for name, templates in _BASE_TEMPLATES.items()
    },
    **{
        f"CC-{code}-{version}": _build_cc_templates(code, version)
        for code in _CC_LICENSES
        for version in _CC_VERSIONS
    },
    "all-rights-reserved": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
    ),
}
