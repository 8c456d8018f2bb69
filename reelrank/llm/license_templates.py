"""Templates for matching common licence notices."""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence notice template with required phrases in square brackets.

    A match must contain every required phrase and at least ``min_coverage`` of the template's
    words, each at its expected position.
    """

    label: str
    text: str
    min_coverage: float = 0.6

    def __post_init__(self):
        if not 0 < self.min_coverage <= 1:
            raise ValueError("min_coverage must be above 0 and at most 1.")

    def parts(self) -> list[str]:
        """Split the template into alternating optional text and required phrases."""
        return re.split(r"[\[\]]", self.text)


# Phrases that identify a licence family regardless of context.
FAMILY_PHRASES = (
    Template("cc-by", "[CC BY]", 1.0),
    Template("gpl", "[General Public License]", 1.0),
    Template("reserved", "[All rights reserved]", 1.0),
)

# Standard notices and opening sentences of public licences, labelled by lowercase SPDX identifier.
NOTICES = (
    Template("agpl", "under the terms of the [GNU Affero General Public License]", 0.5),
    Template("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    Template("apache-2.0", "Licensed under the [Apache License 2.0]", 0.5),
    Template("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    Template(
        "bsd",
        "[Redistribution and use] in source and [binary forms], with or without modification, "
        "are permitted provided that the following conditions are met",
    ),
    Template("bsd-2-clause", "Licensed under the [BSD 2-Clause] License", 0.4),
    Template("bsd-3-clause", "Licensed under the [BSD 3-Clause] License", 0.4),
    Template("bsl-1.0", "Distributed under the [Boost Software License], Version 1.0"),
    Template("cc-by", "licensed under a [Creative Commons Attribution]", 0.5),
    Template("cc-by-nc", "Licensed under [CC BY-NC]"),
    Template(
        "cc-by-nc", "licensed under a [Creative Commons Attribution-NonCommercial]", 0.5
    ),
    Template("cc-by-nd", "Licensed under [CC BY-ND]"),
    Template(
        "cc-by-nd", "licensed under a [Creative Commons Attribution-NoDerivatives]", 0.5
    ),
    Template("cc-by-sa", "Licensed under [CC BY-SA]"),
    Template(
        "cc-by-sa", "licensed under a [Creative Commons Attribution-ShareAlike]", 0.5
    ),
    Template("cc0-1.0", "[CC0 1.0] Universal"),
    Template(
        "epl-2.0",
        "made available under the terms of the [Eclipse Public License 2.0]",
        0.4,
    ),
    Template("gfdl", "under the terms of the [GNU Free Documentation License]", 0.5),
    Template("gpl-2.0", "licensed under the [GNU General Public License, version 2]"),
    Template("gpl-2.0", "[SPDX-License-Identifier: GPL-2.0]"),
    Template(
        "gpl-2.0",
        "the [GNU General Public License] as published by the Free Software Foundation; "
        "either [version 2] of the License",
    ),
    Template("gpl-3.0", "licensed under the [GNU General Public License, version 3]"),
    Template("gpl-3.0", "[SPDX-License-Identifier: GPL-3.0]"),
    Template(
        "gpl-3.0",
        "the [GNU General Public License] as published by the Free Software Foundation, "
        "either [version 3] of the License",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Template("lgpl", "under the terms of the [GNU Lesser General Public License]", 0.5),
    Template("mit", "Released under the [MIT License]"),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy "
        "[of this software] and associated documentation files",
    ),
    Template(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]", 0.5
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)

TEMPLATES = FAMILY_PHRASES + NOTICES
