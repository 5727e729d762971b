"""Text templates for common public licenses and their notices, keyed by SPDX identifier.

Long license texts are stored verbatim in the ``licenses`` directory. Add a file there to support another license.
"""

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
"""
_MIT_CONDITIONS = """
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""
_BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
"""
_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_BSD_CLAUSES = """
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at
"""
_GNU_HEADER = """
This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} License
as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.
"""
_GFDL_HEADER = """
Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation
License, Version {} or any later version published by the Free Software Foundation; with no Invariant Sections, no
Front-Cover Texts, and no Back-Cover Texts.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# Name, version and publication date of each GNU license.
_GNU = {
    "AGPL-3.0": ("Affero General Public", "3", "19 November 2007"),
    "GFDL-1.1": ("Free Documentation", "1.1", "March 2000"),
    "GFDL-1.2": ("Free Documentation", "1.2", "November 2002"),
    "GFDL-1.3": ("Free Documentation", "1.3", "3 November 2008"),
    "GPL-1.0": ("General Public", "1", "February 1989"),
    "GPL-2.0": ("General Public", "2", "June 1991"),
    "GPL-3.0": ("General Public", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General Public", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General Public", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public", "3", "29 June 2007"),
}
# Creative Commons licenses are the cross product of these conditions and versions.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_VERSIONS = {
    "1.0": "Generic",
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# A one-line notice is one of these prefixes followed by a license name.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)
_LICENSE_NAMES = {
    "Apache-1.1": "the Apache License, Version 1.1",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "CC0-1.0": "CC0 1.0",
    "ISC": "the ISC License",
    "MIT": "the MIT License",
    "MPL-1.1": "the Mozilla Public License 1.1",
    "MPL-2.0": "the Mozilla Public License 2.0",
    "Unlicense": "the Unlicense",
    **{
        key: f"the GNU {name} License, version {version}"
        for key, (name, version, _) in _GNU.items()
    },
    **{
        f"CC-{code}-{version}": f"CC {code} {version}"
        for code in _CC_CONDITIONS
        for version in _CC_VERSIONS
    },
}


def _full_license_texts() -> Iterator[tuple[str, str]]:
    for file in sorted(
        files(__package__).joinpath("licenses").iterdir(), key=lambda file: file.name
    ):
        yield file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
    yield "BSD-2-Clause", _BSD_GRANT + _BSD_CLAUSES + _BSD_DISCLAIMER
    yield "BSD-3-Clause", f"{_BSD_GRANT}{_BSD_CLAUSES}3.{_BSD_THIRD_CLAUSE}{_BSD_DISCLAIMER}"
    yield "MIT", _MIT_GRANT + _MIT_CONDITIONS


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for identifier, (name, version, date) in _GNU.items():
        header = _GNU_HEADER.format(
            "library" if identifier.startswith("LGPL") else "program", name, version
        )
        yield identifier, (
            _GFDL_HEADER.format(version) if identifier.startswith("GFDL") else header
        )
        yield identifier, f"GNU {name} License Version {version}, {date}"
        yield from (
            (identifier, f"SPDX-License-Identifier: {identifier}-{suffix}")
            for suffix in ("only", "or-later")
        )


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    for (code, conditions), (version, scope) in product(
        _CC_CONDITIONS.items(), _CC_VERSIONS.items()
    ):
        name = f"{conditions if version == '4.0' else conditions.replace('Derivatives', 'Derivs')} {version} {scope}"
        yield f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {name} License"


TEMPLATES = (
    ("Apache-2.0", _APACHE_HEADER),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    ("BSD-2-Clause", _BSD_GRANT),
    ("BSD-3-Clause", _BSD_THIRD_CLAUSE),
    ("ISC", _ISC_GRANT),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", _MIT_GRANT),
    ("MPL-2.0", _MPL_HEADER),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *_full_license_texts(),
    *_gnu_notices(),
    *_creative_commons_notices(),
    *(
        (identifier, f"SPDX-License-Identifier: {identifier}")
        for identifier in _LICENSE_NAMES
    ),
    *(
        (identifier, f"{prefix} {name}")
        for identifier, name in _LICENSE_NAMES.items()
        for prefix in _NOTICE_PREFIXES
    ),
)
