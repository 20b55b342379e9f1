"""Templates for detecting common licences, as (SPDX identifier, text) pairs.

Each licence has one-line declarations and, where applicable, a title, a standard header and a grant paragraph.
Full texts are loaded from the files in `license_texts`, which are named by SPDX identifier.
"""

from importlib.resources import files

# Condition names for the six Creative Commons licences, and the title suffix for each version.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}


def _creative_commons_title(kind: str, version: str) -> str:
    conditions = "-".join(_CC_CONDITIONS[code] for code in kind.split("-"))
    if version == "3.0":
        conditions = conditions.replace("NoDerivatives", "NoDerivs")
    return f"{conditions} {version} {_CC_VERSIONS[version]}"


def _creative_commons_names(kind: str, version: str) -> list[str]:
    return [
        f"CC {kind} {version}",
        f"a Creative Commons {_creative_commons_title(kind, version)} License",
    ]


# Licence names used in one-line declarations.
_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "Artistic-2.0": ["the Artistic License, version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "BUSL-1.1": ["the Business Source License 1.1"],
    **{
        f"CC-{kind}-{version}": _creative_commons_names(kind, version)
        for kind in _CC_KINDS
        for version in _CC_VERSIONS
    },
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CDDL-1.0": ["the Common Development and Distribution License, Version 1.0"],
    "EPL-1.0": ["the Eclipse Public License, version 1.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0"],
    "EUPL-1.2": ["the European Union Public Licence, version 1.2"],
    "GFDL-1.3": ["the GNU Free Documentation License, version 1.3"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-1.1": ["the Mozilla Public License, version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "SSPL-1.0": ["the Server Side Public License, version 1"],
    "Unlicense": ["the Unlicense"],
    "Zlib": ["the zlib License"],
}
_DECLARATIONS = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "This work is licensed under {}.",
    "This project is licensed under {}.",
    "This file is distributed under the terms of {}.",
    "This source code is licensed under {}.",
)

# The standard GNU notice and title, formatted with each licence's type, version and date.
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""
_GNU_TITLE = "GNU {} Public License Version {}, {}"
_GNU = {
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
    "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
}

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_GRANTS = [
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    ("BSD-2-Clause", _BSD_GRANT),
    ("BSD-3-Clause", f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}"),
    ("BSD-3-Clause", _BSD_THIRD_CLAUSE),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    ("LicenseRef-Proprietary", "All rights reserved."),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]

_TITLES = [
    *(
        (f"CC-{kind}-{v}", _creative_commons_title(kind, v))
        for kind in _CC_KINDS
        for v in _CC_VERSIONS
    ),
    ("BUSL-1.1", "Business Source License 1.1"),
    ("EUPL-1.2", "European Union Public Licence v. 1.2"),
    ("SSPL-1.0", "Server Side Public License Version 1, October 16, 2018"),
]

_ECLIPSE_HEADER = """This program and the accompanying materials are made available under the terms of the Eclipse
Public License {}"""
_HEADERS = [
    (
        "Apache-2.0",
        'The ASF licenses this file to you under the Apache License, Version 2.0 (the "License")',
    ),
    (
        "CC0-1.0",
        """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring
        rights to this software to the public domain worldwide.""",
    ),
    (
        "CDDL-1.0",
        """The contents of this file are subject to the terms of the Common Development and Distribution License,
        Version 1.0 only (the "License"). You may not use this file except in compliance with the License.""",
    ),
    ("EPL-1.0", _ECLIPSE_HEADER.format("v1.0")),
    ("EPL-2.0", _ECLIPSE_HEADER.format("v. 2.0")),
    (
        "GFDL-1.3",
        """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free
        Documentation License, Version 1.3 or any later version published by the Free Software Foundation""",
    ),
    (
        "MPL-1.1",
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not
        use this file except in compliance with the License.""",
    ),
]

FULL_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
    for file in sorted((files(__package__) / "license_texts").iterdir(), key=str)
}

# Licences with near-duplicate full texts that can only be distinguished by title.
VARIANTS = {
    "GPL-3.0": {"AGPL-3.0", "SSPL-1.0"},
    **{
        spdx: {
            other
            for other in _NAMES
            if other.startswith("CC-") and other.endswith(spdx[-3:])
        }
        - {spdx}
        for spdx in FULL_TEXTS
        if spdx.startswith("CC-")
    },
}

# Maps a licence to the one that extends it with an additional clause.
EXTENSIONS = {"BSD-2-Clause": "BSD-3-Clause"}

TEMPLATES = (
    *(
        (spdx, fmt.format(name))
        for spdx, names in _NAMES.items()
        for name in names
        for fmt in _DECLARATIONS
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _NAMES),
    *(
        (spdx, fmt.format(*details))
        for spdx, details in _GNU.items()
        for fmt in (_GNU_NOTICE, _GNU_TITLE)
    ),
    *_GRANTS,
    *_TITLES,
    *_HEADERS,
    *FULL_TEXTS.items(),
)
