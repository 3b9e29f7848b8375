"""Default templates for the license scanner."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text that identifies a license. One license may have several templates."""

    license: str
    text: str


# Common one-line notices and the standard passages of public licenses, by SPDX identifier.
_NOTICE_TEMPLATES = (
    LicenseTemplate("MIT", "released under the MIT License"),
    LicenseTemplate("MIT", "licensed under the MIT License"),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate(
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    LicenseTemplate(
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
    ),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "GPL-1.0-only", "licensed under the GNU General Public License, version 1"
    ),
    LicenseTemplate(
        "GPL-2.0-only", "licensed under the GNU General Public License, version 2"
    ),
    LicenseTemplate(
        "GPL-3.0-only", "licensed under the GNU General Public License, version 3"
    ),
    LicenseTemplate(
        "GPL-2.0-or-later",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License, or (at your option) any later version",
    ),
    LicenseTemplate(
        "GPL-3.0-or-later",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License, or (at your option) any later version",
    ),
    LicenseTemplate(
        "LGPL-3.0-or-later",
        "under the terms of the GNU Lesser General Public License as published by the Free "
        "Software Foundation, either version 3 of the License, or (at your option) any later "
        "version",
    ),
    LicenseTemplate(
        "AGPL-3.0-or-later",
        "under the terms of the GNU Affero General Public License as published by the Free "
        "Software Foundation, either version 3 of the License, or (at your option) any later "
        "version",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal"),
)

# Creative Commons license elements with their full names, and the published combinations.
_CC_ELEMENTS = {
    "BY": ["Attribution"],
    "NC": ["NonCommercial"],
    "ND": ["NoDerivatives", "NoDerivs"],
    "SA": ["ShareAlike"],
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# GNU license versions. Each has an "-only" and an "-or-later" variant.
_GNU_VERSIONS = (
    "GPL-1.0",
    "GPL-2.0",
    "GPL-3.0",
    "LGPL-2.0",
    "LGPL-2.1",
    "LGPL-3.0",
    "AGPL-3.0",
)


def _generate_cc_templates() -> Iterator[LicenseTemplate]:
    for kind, version in product(_CC_KINDS, _CC_VERSIONS):
        yield LicenseTemplate(f"CC-{kind}-{version}", f"CC {kind} {version}")
        for names in product(*(_CC_ELEMENTS[element] for element in kind.split("-"))):
            yield LicenseTemplate(
                f"CC-{kind}-{version}", f"Creative Commons {'-'.join(names)} {version}"
            )


def _generate_spdx_templates(
    templates: Sequence[LicenseTemplate],
) -> Iterator[LicenseTemplate]:
    yield from templates
    gnu_ids = (
        f"{name}-{scope}"
        for name, scope in product(_GNU_VERSIONS, ("only", "or-later"))
    )
    for name in dict.fromkeys(
        [*(template.license for template in templates), *gnu_ids]
    ):
        yield LicenseTemplate(name, f"SPDX-License-Identifier: {name}")


LICENSE_TEMPLATES = (
    *_generate_spdx_templates([*_NOTICE_TEMPLATES, *_generate_cc_templates()]),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)
