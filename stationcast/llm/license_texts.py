"""License families with their names and notices, and labelled training paragraphs generated from them."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

UNKNOWN = "unknown"


class LicenseFamily(NamedTuple):
    """A group of related licenses with their usage terms, names and text excerpts."""

    terms: str
    names: tuple[str, ...]
    passages: tuple[str, ...] = ()


# Ordered from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)

# Names, SPDX identifiers and URLs of public licenses, plus excerpts from their texts and notices.
FAMILIES = {
    "MIT": LicenseFamily(
        "permissive",
        (
            "MIT License",
            "Expat License",
            "License: MIT",
            "SPDX-License-Identifier: MIT",
        ),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction",
            "The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software.",
            "Licensed under MIT",
            "MIT licensed",
        ),
    ),
    "Apache": LicenseFamily(
        "permissive",
        (
            "Apache License, Version 2.0",
            "Apache License",
            "Apache-2.0",
            "Apache Software License",
        ),
        (
            "You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0",
            "Unless required by applicable law or agreed to in writing, software distributed under the "
            'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
        ),
    ),
    "BSD": LicenseFamily(
        "permissive",
        (
            "BSD License",
            "BSD-3-Clause",
            "BSD-2-Clause",
            "BSD-style license",
            "Simplified BSD License",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer.",
        ),
    ),
    "ISC": LicenseFamily(
        "permissive",
        ("ISC License", "License: ISC", "SPDX-License-Identifier: ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted",
        ),
    ),
    "GPL": LicenseFamily(
        "copyleft",
        (
            "GNU General Public License",
            "GNU GPL",
            "GPL-3.0",
            "GPL-2.0",
            "GPLv3",
            "GPLv2",
            "GPL license",
        ),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of "
            "the GNU General Public License as published by the Free Software Foundation",
        ),
    ),
    "LGPL": LicenseFamily(
        "copyleft",
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "LGPL-2.1",
            "GNU LGPL",
        ),
        (
            "This library is free software; you can redistribute it and/or modify it under the terms of "
            "the GNU Lesser General Public License as published by the Free Software Foundation",
        ),
    ),
    "AGPL": LicenseFamily(
        "copyleft",
        ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of "
            "the GNU Affero General Public License as published by the Free Software Foundation",
        ),
    ),
    "MPL": LicenseFamily(
        "copyleft",
        ("Mozilla Public License", "MPL-2.0", "MPL 1.1"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
            "copy of the MPL was not distributed with this file, You can obtain one at mozilla.org/MPL/2.0/",
        ),
    ),
    "CC-BY": LicenseFamily(
        "permissive",
        (
            "CC BY",
            "CC BY 4.0",
            "Creative Commons Attribution",
            "creativecommons.org/licenses/by",
        ),
    ),
    "CC-BY-SA": LicenseFamily(
        "copyleft",
        (
            "CC BY-SA",
            "Creative Commons Attribution-ShareAlike",
            "creativecommons.org/licenses/by-sa",
        ),
    ),
    "CC-BY-ND": LicenseFamily(
        "no-derivatives",
        (
            "CC BY-ND",
            "Creative Commons Attribution-NoDerivatives",
            "creativecommons.org/licenses/by-nd",
        ),
    ),
    "CC-BY-NC": LicenseFamily(
        "non-commercial",
        (
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
            "Creative Commons Attribution-NonCommercial-NoDerivatives",
            "creativecommons.org/licenses/by-nc",
        ),
    ),
    "Public-Domain": LicenseFamily(
        "public-domain",
        (
            "CC0",
            "CC0 1.0 Universal",
            "Creative Commons Zero",
            "Unlicense",
            "Public Domain Dedication",
        ),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
            "This work is in the public domain.",
        ),
    ),
    "Proprietary": LicenseFamily(
        "proprietary",
        (),
        (
            "All rights reserved.",
            "No part of this publication may be reproduced without the prior written permission",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "Proprietary and confidential.",
        ),
    ),
}

# Synthetic training phrases: variations on license mentions, and hard negatives that only resemble them.
_GRANT_TEMPLATES = (
    "{}",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}; see the file for details.",
    "Text and images are available under a {}, unless otherwise noted.",
    "Copyright 2019 the authors. All rights reserved. Use of this source code is governed by the {}.",
)
_VERSIONS = ("", ", version 3", " 2.0", " 4.0 International")
_CONTEXT_TEMPLATES = (
    "{}",
    "Copyright 2021 Example Inc. {}",
    "(c) 2008 by the owners. {}",
    "{} Contact us for details.",
    "Notice: {}",
    "Home, privacy, terms of use. {}",
)
_NEGATIVE_NAMES = (
    "same conditions",
    "house rules",
    "fishing license",
    "Broadcasting Act",
    "Example License",
)
_NEGATIVE_SUBJECTS = (
    "A student at MIT",
    "The Apache helicopter",
    "A gnu in the zoo",
    "The general public",
    "My driving license",
    "A creative teacher from the House of Commons",
    "The free software on this computer",
    "The source of the river",
    "Er kommt mit dem Zug und",
    "The public library",
    "A campaign for human rights",
    "The domain of the function",
)
_NEGATIVE_PREDICATES = (
    "",
    " was released on Monday.",
    " reserved all the tables without permission.",
    " is in version 2 of the program.",
    " may copy the following list from the notice.",
    " will work under any conditions.",
)


def templates() -> Iterator[tuple[str, str]]:
    """Yield the ``(family, text)`` templates used to confirm predictions."""
    for family, definition in FAMILIES.items():
        yield from (
            (family, text) for text in (*definition.names, *definition.passages)
        )


def generate_labelled_paragraphs() -> Iterator[tuple[str, str]]:
    """Yield ``(family, paragraph)`` examples: variations of each name and passage, plus hard negatives."""
    for family, definition in (
        FAMILIES | {UNKNOWN: LicenseFamily(UNKNOWN, _NEGATIVE_NAMES, ("",))}
    ).items():
        for name, version, grant_template in product(
            definition.names, _VERSIONS, _GRANT_TEMPLATES
        ):
            yield family, grant_template.format(name + version)
        for passage, context_template in product(
            definition.passages, _CONTEXT_TEMPLATES
        ):
            yield family, context_template.format(passage)
    for subject, predicate in product(_NEGATIVE_SUBJECTS, _NEGATIVE_PREDICATES):
        yield UNKNOWN, subject + predicate
