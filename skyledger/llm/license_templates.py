"""Templates for common licence notices, using each licence's standard wording."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence notice and its SPDX identifier.

    Notices in the same ``family`` differ by only a few words, so only the best match per family is
    reported.
    """

    license: str
    family: str
    text: str


def _gnu_notices(title: str, short_name: str, version: str) -> list[str]:
    return [
        f"{title}, version {version}",
        f"{title} as published by the Free Software Foundation, either version {version} of the "
        "License, or (at your option) any later version",
        f"under the GNU {short_name} version {version}",
        f"under the {short_name}v{version}",
    ]


def _commons_notices(title: str, short_name: str, version: str) -> list[str]:
    return [f"Creative Commons {title} {version}", f"CC {short_name} {version}"]


_GNU = [
    ("GNU General Public License", "GPL", "2"),
    ("GNU General Public License", "GPL", "3"),
    ("GNU Lesser General Public License", "LGPL", "2.1"),
    ("GNU Lesser General Public License", "LGPL", "3"),
    ("GNU Affero General Public License", "AGPL", "3"),
]

_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_NOTICES = {
    "Apache": {
        "Apache-2.0": [
            "under the Apache License, Version 2.0",
            "under the Apache 2.0 license",
        ],
    },
    "BSD": {
        "LicenseRef-BSD-Style": [
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"
        ],
        "BSD-2-Clause": ["BSD 2-Clause License"],
        "BSD-3-Clause": ["BSD 3-Clause License"],
    },
    "Creative Commons": {
        f"CC-{short_name}-{version}": _commons_notices(title, short_name, version)
        for short_name, title in _COMMONS.items()
        for version in ("3.0", "4.0")
    },
    "GNU": {
        f"{short_name}-{float(version)}": _gnu_notices(title, short_name, version)
        for title, short_name, version in _GNU
    },
    "ISC": {
        "ISC": [
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted"
        ],
    },
    "MIT": {
        "MIT": [
            "under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction",
        ],
    },
    "Mozilla": {
        "MPL-2.0": [
            "subject to the terms of the Mozilla Public License, v. 2.0",
            "Mozilla Public License Version 2.0",
        ],
    },
    "Public domain": {
        "CC0-1.0": ["CC0 1.0 Universal"],
        "Unlicense": [
            "This is free and unencumbered software released into the public domain"
        ],
    },
    "Reserved": {"LicenseRef-All-Rights-Reserved": ["All rights reserved"]},
}

TEMPLATES = tuple(
    LicenseTemplate(spdx_id, family, text)
    for family, licenses in _NOTICES.items()
    for spdx_id, notices in licenses.items()
    for text in [*notices, f"SPDX-License-Identifier: {spdx_id}"]
)
