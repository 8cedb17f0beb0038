"""Default notice templates for ``license_scan``. Braces mark the key phrases that distinguish similar notices."""

PROPRIETARY = "LicenseRef-Proprietary"

# GNU licences as (SPDX identifier, name, version).
_GNU_LICENSES = (
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
)
# GNU one-line notice and standard header, with placeholders for the name and version.
_GNU_NOTICES = (
    "{%s, version %s}",
    """is free software: you can redistribute it and/or modify it under the terms of the {%s} as published by
    the Free Software Foundation, {either version %s of} the License, or (at your option) any later version.""",
)

# Creative Commons licence names by code, and the supported versions.
_CC_LICENSES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_VERSIONS = ("3.0", "4.0")

# BSD licence clauses.
_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form
    must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
    {endorse or promote} products derived from this software without specific prior written permission."""

# Common one-line notices and standard headers of the remaining licences, as (SPDX identifier, notice).
_OTHER_NOTICES = (
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0}."),
    (
        "Apache-2.0",
        """Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in
        compliance with the License. Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF
        ANY KIND, either express or implied. See the License for the specific language governing permissions
        and limitations under the License.""",
    ),
    ("BSD-2-Clause", "Licensed under the {BSD 2-Clause} License."),
    ("BSD-2-Clause", _BSD_TWO_CLAUSES),
    ("BSD-3-Clause", "Licensed under the {BSD 3-Clause} License."),
    ("BSD-3-Clause", f"{_BSD_TWO_CLAUSES} 3. {_BSD_THIRD_CLAUSE}"),
    ("BSD-3-Clause", _BSD_THIRD_CLAUSE),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("MIT", "under the MIT License"),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.""",
    ),
    ("MIT-0", "MIT No Attribution"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

_LICENSE_NOTICES = (
    *(
        (spdx_id, notice % (name, version))
        for spdx_id, name, version in _GNU_LICENSES
        for notice in _GNU_NOTICES
    ),
    *(
        (f"CC-{code}-{version}", f"{{{wording} {version}}}")
        for code, name in _CC_LICENSES.items()
        for version in _CC_VERSIONS
        for wording in (f"CC {code}", f"Creative Commons {name}")
    ),
    *_OTHER_NOTICES,
)

TEMPLATES = (
    *_LICENSE_NOTICES,
    *(
        (spdx_id, f"{{SPDX-License-Identifier: {spdx_id}}}")
        for spdx_id in sorted(dict(_LICENSE_NOTICES))
    ),
    (PROPRIETARY, "All rights reserved."),
)
