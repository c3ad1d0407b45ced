"""Training text for the license classifier: public license names and their standard notices."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseFamily:
    """Name variants of a license family and excerpts from its standard notices."""

    names: tuple[str, ...]
    passages: tuple[str, ...] = ()


FAMILIES = {
    "Apache": LicenseFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache-2.0",
            "Apache Software License",
        ),
        (
            "You may not use this file except in compliance with the License. You may obtain a copy of the License",
            "Unless required by applicable law or agreed to in writing, software distributed under the License",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "BSD License",
            "BSD-2-Clause",
            "BSD-3-Clause",
            "BSD-style license",
            "3-clause BSD license",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Redistributions of source code must retain the above copyright notice, this list of conditions",
        ),
    ),
    "MIT": LicenseFamily(
        ("MIT License", "Expat License", "MIT/X11 license"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "The above copyright notice and this permission notice shall be included in all copies",
            "SPDX-License-Identifier: MIT",
            "MIT licensed",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one",
        ),
    ),
    "GPL": LicenseFamily(
        (
            "GNU General Public License",
            "GNU General Public License, version 2",
            "GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
        ),
        (
            "You should have received a copy of the GNU General Public License along with this program",
        ),
    ),
    "LGPL": LicenseFamily(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPL-2.1",
            "LGPL-3.0",
        ),
        (
            "You should have received a copy of the GNU Lesser General Public License along with this library",
        ),
    ),
    "AGPL": LicenseFamily(
        ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"),
        (
            "You should have received a copy of the GNU Affero General Public License along with this program",
        ),
    ),
    "CC-BY": LicenseFamily(
        (
            "Creative Commons Attribution License",
            "Creative Commons Attribution 4.0",
            "CC BY 3.0",
            "CC BY 4.0",
        ),
    ),
    "CC-BY-SA": LicenseFamily(
        (
            "Creative Commons Attribution-ShareAlike",
            "CC BY-SA",
            "CC BY-SA 3.0",
            "CC BY-SA 4.0",
        ),
    ),
    "CC-BY-ND": LicenseFamily(
        (
            "Creative Commons Attribution-NoDerivatives",
            "CC BY-ND",
            "CC BY-ND 3.0",
            "CC BY-ND 4.0",
        ),
    ),
    "CC-BY-NC": LicenseFamily(
        (
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
            "Creative Commons Attribution-NonCommercial-NoDerivatives",
            "CC BY-NC",
            "CC BY-NC 3.0",
            "CC BY-NC 4.0",
            "CC BY-NC-SA 4.0",
            "CC BY-NC-ND 4.0",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0", "Creative Commons Zero", "CC0 Public Domain Dedication"),
        (
            "This is free and unencumbered software released into the public domain",
            "This work is in the public domain",
            "Dedicated to the public domain",
        ),
    ),
    "proprietary": LicenseFamily(
        ("proprietary license", "End User License Agreement"),
        (
            "All rights reserved",
            "Copyright the publisher. All rights reserved",
            "Proprietary and confidential",
            "Unauthorized copying of this file is strictly prohibited",
            "No part of this publication may be reproduced without prior written permission",
        ),
    ),
}

# Notice templates; the placeholder takes a license name.
NOTICE_TEMPLATES = (
    "{}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under a {}",
    "Text is available under the {}; additional terms may apply",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}",
    "Use of this source code is governed by the {}, see the LICENSE file",
    "Copyright the authors. All rights reserved. Licensed under the {}",
    "SPDX-License-Identifier: {}",
)

# Licenses not covered by FAMILIES. Notices that name them are training examples for the "unknown" class.
OTHER_LICENSES = (
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Eclipse Public License",
    "European Union Public License",
    "GNU Free Documentation License",
    "Open Database License",
    "Open Government License 3.0",
    "SIL Open Font License",
    "zlib License",
)

# Synthetic negative examples that share vocabulary with license notices.
HARD_NEGATIVES = (
    "She renewed her driving license last week",
    "The pub is licensed to sell wine to the general public",
    "He was released under police supervision",
    "Researchers at MIT published a new version of the program",
    "The Apache web server reads this file",
    "A gnu stood under the tree",
    "All seats are reserved, and all passengers have the same rights",
    "The library is open to the public free of charge",
    "Send a copy of the file and put me in CC",
    "Under the terms of the treaty, additional conditions may apply",
    "The House of Commons debated creative work and copyright law",
    "You can obtain the source code of this software in binary form",
    "Version 2.0 was released, and 3.0 and 4.0 will follow",
    "Er kommt mit dem Zug",
    "Elle a pris sa valise",
)
