"""Text templates for detecting well-known public licenses, labelled by SPDX identifier."""

from dataclasses import dataclass

# Ordered from most to least restrictive.
CATEGORIES = ("proprietary", "restricted", "copyleft", "permissive", "public-domain")


@dataclass(frozen=True)
class Template:
    """One text variant of a license: a short notice, a file header or the full terms."""

    license: str
    category: str
    text: str


_MIT_TERMS = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""

_ISC_TERMS = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""

_BSD_TERMS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_APACHE_NOTICES = (
    "Apache License, Version 2.0",
    "Apache License 2.0",
    "Apache 2.0 License",
)

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

_MOZILLA_NOTICES = (
    "Mozilla Public License, Version 2.0",
    "Mozilla Public License 2.0",
    "MPL-2.0",
)

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_UNLICENSE_TERMS = """
This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as
a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

_GNU_HEADER = """
is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.
"""

# Short name, full name and version.
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", "2"),
    ("GPL", "GNU General Public License", "3"),
    ("LGPL", "GNU Lesser General Public License", "2.1"),
    ("LGPL", "GNU Lesser General Public License", "3"),
    ("AGPL", "GNU Affero General Public License", "3"),
)

# Short name, full name and category.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

# SPDX identifier, category and text variants.
_LICENSES = (
    ("MIT", "permissive", ["MIT License", "MIT Licence", "MIT-licensed", _MIT_TERMS]),
    ("ISC", "permissive", ["ISC License", _ISC_TERMS]),
    ("BSD-2-Clause", "permissive", ["BSD 2-Clause License", _BSD_TERMS]),
    (
        "BSD-3-Clause",
        "permissive",
        ["BSD 3-Clause License", _BSD_TERMS + _BSD_THIRD_CLAUSE],
    ),
    ("Apache-2.0", "permissive", [*_APACHE_NOTICES, _APACHE_HEADER]),
    ("MPL-2.0", "copyleft", [*_MOZILLA_NOTICES, _MOZILLA_HEADER]),
    ("Unlicense", "public-domain", [_UNLICENSE_TERMS]),
    ("CC0-1.0", "public-domain", ["CC0 1.0"]),
    *(
        (
            f"{short_name}-{float(version)}",
            "copyleft",
            [
                f"{full_name}, version {version}",
                f"{full_name} v{version}",
                f"{short_name}-{float(version)}",
                f"{short_name} v{version}",
                f"{short_name}v{version}",
                _GNU_HEADER.format(name=full_name, version=version),
            ],
        )
        for short_name, full_name, version in _GNU_LICENSES
    ),
    *(
        (
            f"CC-{short_name}-{version}",
            category,
            [f"CC {short_name} {version}", f"Creative Commons {full_name} {version}"],
        )
        for short_name, full_name, category in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
    ),
)

TEMPLATES = (
    Template("LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved"),
    *(
        Template(spdx_id, category, text)
        for spdx_id, category, variants in _LICENSES
        for text in (*variants, f"SPDX-License-Identifier: {spdx_id}")
    ),
)
