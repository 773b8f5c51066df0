"""Templates for public licence texts and short licence notices, labelled with SPDX identifiers."""

from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"


class LicenseTemplate(NamedTuple):
    """A text variant of ``license``. Matches must contain all ``key_words``, which distinguish similar licences."""

    license: str
    terms: str
    text: str
    key_words: str = ""


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the GNU {variant} General
Public License as published by the Free Software Foundation, either version {version} of the License"""

_GNU_LICENSES = {
    "GPL-2.0": ("", "2"),
    "GPL-3.0": ("", "3"),
    "LGPL-2.1": ("Lesser", "2.1"),
    "LGPL-3.0": ("Lesser", "3"),
    "AGPL-3.0": ("Affero", "3"),
}

_CREATIVE_COMMONS = {
    "BY": ("Attribution", PERMISSIVE),
    "BY-SA": ("Attribution-ShareAlike", COPYLEFT),
    "BY-ND": ("Attribution-NoDerivatives", RESTRICTED),
    "BY-NC": ("Attribution-NonCommercial", RESTRICTED),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", RESTRICTED),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", RESTRICTED),
}

TEMPLATES = (
    LicenseTemplate("MIT", PERMISSIVE, _MIT),
    LicenseTemplate("MIT", PERMISSIVE, "Released under the MIT License", "MIT"),
    LicenseTemplate("MIT", PERMISSIVE, "Licensed under the MIT License", "MIT"),
    LicenseTemplate("Apache-2.0", PERMISSIVE, _APACHE, "Apache"),
    LicenseTemplate(
        "Apache-2.0",
        PERMISSIVE,
        "Licensed under the Apache License, Version 2.0",
        "Apache 2",
    ),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, _BSD_TWO_CLAUSES),
    LicenseTemplate(
        "BSD-3-Clause", PERMISSIVE, f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}", "endorse"
    ),
    LicenseTemplate("ISC", PERMISSIVE, _ISC),
    LicenseTemplate("Unlicense", PERMISSIVE, _UNLICENSE, "unencumbered"),
    LicenseTemplate(
        "CC0-1.0", PERMISSIVE, "CC0 1.0 Universal Public Domain Dedication", "CC0"
    ),
    LicenseTemplate("MPL-2.0", COPYLEFT, _MPL, "Mozilla"),
    *(
        LicenseTemplate(
            name,
            COPYLEFT,
            pattern.format(variant=variant, version=version),
            f"GNU {variant} {version}",
        )
        for name, (variant, version) in _GNU_LICENSES.items()
        for pattern in (
            _GNU_HEADER,
            "licensed under the GNU {variant} General Public License, version {version}",
        )
    ),
    *(
        LicenseTemplate(f"CC-{code}-4.0", terms, notice, key_words)
        for code, (title, terms) in _CREATIVE_COMMONS.items()
        for notice, key_words in (
            (f"Licensed under CC {code} 4.0", f"CC {code} 4"),
            (
                f"licensed under a Creative Commons {title} 4.0 International License",
                f"{title} 4",
            ),
        )
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved",
        RESTRICTED,
        "All rights reserved",
        "All rights reserved",
    ),
)
