"""Templates for common licenses and notices: excerpts of the official texts, and customary short forms."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license. ``key_words`` distinguish it from similar licenses, so all of them must align.

    Matching runs around each occurrence of the first keyword, which should be the rarest.
    """

    license: str
    key_words: str
    text: str


_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""

# GNU licenses as (identifier, variant name, version).
_GNU_LICENSES = (
    ("GPL", "", "2.0"),
    ("GPL", "", "3.0"),
    ("LGPL", "Lesser", "2.1"),
    ("LGPL", "Lesser", "3.0"),
    ("AGPL", "Affero", "3.0"),
)

# Creative Commons license titles, keyed by license code.
_CC_LICENSE_TITLES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu_templates(family: str, variant: str, version: str) -> list[LicenseTemplate]:
    name = f"{family}-{version}"
    key_words = f"GNU {variant} {version}"
    return [
        LicenseTemplate(name, key_words, _GNU_HEADER.format(variant, version)),
        LicenseTemplate(
            name,
            key_words,
            f"licensed under the GNU {variant} General Public License, version {version}",
        ),
        LicenseTemplate(
            name,
            f"{family} {version}",
            f"licensed under the {family} version {version}",
        ),
    ]


def _creative_commons_templates(
    code: str, title: str, version: str
) -> list[LicenseTemplate]:
    name = f"CC-{code}-{version}"
    return [
        LicenseTemplate(
            name, f"CC {code} {version}", f"licensed under CC {code} {version}"
        ),
        LicenseTemplate(
            name,
            f"Commons {title} {version}",
            f"licensed under a Creative Commons {title} {version} License",
        ),
    ]


_NOTICE_TEMPLATES = (
    LicenseTemplate("MIT", "sublicense permission", _MIT_GRANT),
    LicenseTemplate("MIT", "MIT license", "released under the MIT License"),
    LicenseTemplate("MIT", "MIT license", "licensed under the MIT License"),
    LicenseTemplate("Apache-2.0", "Apache 2.0", _APACHE_HEADER),
    LicenseTemplate(
        "Apache-2.0", "Apache 2.0", "licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate("BSD-2-Clause", "redistribution binary", _BSD_CONDITIONS),
    LicenseTemplate("BSD-2-Clause", "BSD 2", "licensed under the BSD 2-Clause License"),
    LicenseTemplate(
        "BSD-3-Clause",
        "redistribution binary endorse",
        _BSD_CONDITIONS + _BSD_THIRD_CLAUSE,
    ),
    LicenseTemplate("BSD-3-Clause", "BSD 3", "licensed under the BSD 3-Clause License"),
    LicenseTemplate("ISC", "hereby fee", _ISC_GRANT),
    LicenseTemplate("MPL-2.0", "Mozilla 2.0", _MPL_HEADER),
    LicenseTemplate(
        "MPL-2.0",
        "Mozilla 2.0",
        "licensed under the Mozilla Public License, version 2.0",
    ),
    LicenseTemplate(
        "Unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("CC0-1.0", "CC0", "dedicated to the public domain under CC0 1.0"),
    *(template for entry in _GNU_LICENSES for template in _gnu_templates(*entry)),
    *(
        template
        for entry in _CC_LICENSE_TITLES.items()
        for version in ("3.0", "4.0")
        for template in _creative_commons_templates(*entry, version)
    ),
)
_SPDX_IDENTIFIERS = sorted({template.license for template in _NOTICE_TEMPLATES})

TEMPLATES = (
    *_NOTICE_TEMPLATES,
    *(
        LicenseTemplate(name, f"SPDX {name}", f"SPDX-License-Identifier: {name}")
        for name in _SPDX_IDENTIFIERS
    ),
    LicenseTemplate("all-rights-reserved", "reserved rights", "All rights reserved."),
)
