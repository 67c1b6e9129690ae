"""Text templates for common licenses and license notices, labelled by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies a license. Words in braces disambiguate similar ones and must match."""

    license: str
    category: str
    text: str


# The published texts and standard headers of short, widely used licenses.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to {endorse or promote} products derived from this software without specific prior
written permission."""

_APACHE_HEADER = """Licensed under the {Apache} License, Version {2.0} (the "License"); you may not
use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the {Mozilla} Public License,
v. {2.0}. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE = (
    "This is free and {unencumbered} software released into the {public domain}."
)

_GNU_NAMES = {
    "GPL-2.0": ("{GNU} General Public License", "2"),
    "GPL-3.0": ("{GNU} General Public License", "3"),
    "LGPL-2.1": ("{GNU Lesser} General Public License", "2.1"),
    "LGPL-3.0": ("{GNU Lesser} General Public License", "3"),
    "AGPL-3.0": ("{GNU Affero} General Public License", "3"),
}

_SHORT_NAMES = (
    ("MIT", "permissive", "the {MIT} License"),
    ("ISC", "permissive", "the {ISC} License"),
    ("Apache-2.0", "permissive", "the {Apache} License, Version {2.0}"),
    ("BSD-2-Clause", "permissive", "the {BSD 2-Clause} License"),
    ("BSD-3-Clause", "permissive", "the {BSD 3-Clause} License"),
    ("MPL-2.0", "copyleft", "the {Mozilla} Public License, version {2.0}"),
    ("CC0-1.0", "public-domain", "{CC0} 1.0"),
)

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CREATIVE_COMMONS_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no-derivatives",
    "BY-NC": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC-ND": "non-commercial",
}


def _iter_license_names() -> Iterator[tuple[str, str, str]]:
    yield from _SHORT_NAMES
    for spdx_id, (name, version) in _GNU_NAMES.items():
        yield spdx_id, "copyleft", f"the {name}, version {{{version}}}"
    for terms, category in _CREATIVE_COMMONS_CATEGORIES.items():
        expanded_terms = "-".join(map(_CREATIVE_COMMONS_TERMS.get, terms.split("-")))
        for version in ("3.0", "4.0"):
            spdx_id = f"CC-{terms}-{version}"
            yield spdx_id, category, f"{{CC {terms} {version}}}"
            yield spdx_id, category, f"a Creative Commons {{{expanded_terms} {version}}} License"


def _templates() -> Iterator[Template]:
    yield Template("MIT", "permissive", _MIT)
    yield Template("ISC", "permissive", _ISC)
    yield Template("BSD-2-Clause", "permissive", _BSD_CONDITIONS)
    yield Template(
        "BSD-3-Clause", "permissive", f"{_BSD_CONDITIONS} {_BSD_THIRD_CLAUSE}"
    )
    yield Template("Apache-2.0", "permissive", _APACHE_HEADER)
    yield Template("MPL-2.0", "copyleft", _MOZILLA_HEADER)
    yield Template("Unlicense", "public-domain", _UNLICENSE)
    yield Template(
        "LicenseRef-All-Rights-Reserved", "proprietary", "{All rights reserved}."
    )
    for spdx_id, (name, version) in _GNU_NAMES.items():
        yield Template(
            spdx_id,
            "copyleft",
            "This program is free software: you can redistribute it and/or modify it under the terms"
            f" of the {name} as published by the Free Software Foundation, either version"
            f" {{{version}}} of the License, or (at your option) any later version.",
        )
    for spdx_id, category, name in _iter_license_names():
        for prefix in ("Licensed", "Released", "Distributed", "This work is licensed"):
            yield Template(spdx_id, category, f"{prefix} under {name}.")
        yield Template(spdx_id, category, f"{{SPDX}}-License-Identifier: {{{spdx_id}}}")


TEMPLATES = tuple(dict.fromkeys(_templates()))
