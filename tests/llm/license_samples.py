"""Common license headers that differ from the templates, and negative samples that grant no listed license."""

HEADERS = [
    (
        "MIT",
        "This source code is licensed under the MIT license found in the\n"
        "LICENSE file in the root directory of this source tree.",
    ),
    (
        "MIT",
        "This project is licensed under the MIT License - see the LICENSE.md file for details",
    ),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "The MIT License (MIT)"),
    (
        "Apache-2.0",
        "This source code is licensed under the Apache 2.0 license found in the\n"
        "LICENSE file in the root directory of this source tree.",
    ),
    ("BSD-3-Clause", "Distributed under the terms of the BSD 3-Clause License."),
    (
        "BSL-1.0",
        "Distributed under the Boost Software License, Version 1.0. (See accompanying\nfile LICENSE_1_0.txt)",
    ),
    (
        "CDDL-1.0",
        "The contents of this file are subject to the terms of the\n"
        'Common Development and Distribution License (the "License").\n'
        "You may not use this file except in compliance with the License.",
    ),
    (
        "EPL-1.0",
        "All rights reserved. This program and the accompanying materials\n"
        "are made available under the terms of the Eclipse Public License v1.0\n"
        "which accompanies this distribution, and is available at\nhttp://www.eclipse.org/legal/epl-v10.html",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the\n"
        "terms of the Eclipse Public License 2.0 which is available at\nhttp://www.eclipse.org/legal/epl-2.0.",
    ),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify\n"
        "it under the terms of the GNU General Public License version 2 as\npublished by the Free Software Foundation.",
    ),
    (
        "MPL-1.1",
        "The contents of this file are subject to the Mozilla Public License Version\n"
        '1.1 (the "License"); you may not use this file except in compliance with\n'
        "the License. You may obtain a copy of the License at\nhttp://www.mozilla.org/MPL/",
    ),
]

# Synthetic negative samples written for these tests.
NON_LICENSE_TEXTS = [
    "She lost her driving license and the permission to park.",
    "This project is under review.",
    "This source code is hard to read.",
    "This file is distributed with the installer.",
    "The contents of this file are subject to change.",
    "See the LICENSE file in the root directory of this source tree.",
    "Food was distributed under the bridge.",
    "He was released under the terms of the treaty.",
    "This project is licensed under the Frobnitz License.",
    "This source code is licensed under the Frobnitz license found in the LICENSE file.",
]
