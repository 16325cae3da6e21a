"""Phrases and templates for license detection. A version number here matches any version."""

UNKNOWN = "unknown"

# Common license names and aliases, by family.
NAMES = {
    "AGPL": ("GNU Affero General Public License", "Affero GPL", "GNU AGPL", "AGPL"),
    "Apache": (
        "Apache License 2.0",
        "Apache 2.0 License",
        "Apache Software License",
        "Apache",
    ),
    "BSD": (
        "BSD 3-Clause",
        "3-Clause BSD",
        "BSD-style license",
        "New BSD License",
        "BSD",
    ),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY license",
        "Creative Commons Attribution 4.0",
        "Creative Commons Attribution License",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-ND",
        "CC BY-NC-SA",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-Non-Commercial",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        "Creative Commons Attribution-NonCommercial-NoDerivs",
        "Creative Commons Attribution-Noncommercial-No Derivative Works",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-Noncommercial-Share Alike",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
        "Creative Commons Attribution-No Derivative Works",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-Share Alike",
    ),
    "EPL": ("Eclipse Public License", "EPL"),
    "GFDL": ("GNU Free Documentation License", "GNU FDL", "GFDL"),
    "GPL": ("GNU General Public License", "GNU GPL", "GPL"),
    "ISC": ("ISC",),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "Lesser GPL",
        "GNU LGPL",
        "LGPL",
    ),
    "MIT": ("MIT", "Expat"),
    "MPL": ("Mozilla Public License", "MPL"),
    "proprietary": ("proprietary license",),
    "public-domain": ("CC0", "Creative Commons Zero", "Unlicense"),
}

# Notices that identify a family without naming it, mostly taken from the license text.
NOTICES = {
    "Apache": (
        "you may obtain a copy of the License at http://www.apache.org/licenses",
    ),
    "BSD": (
        "redistribution and use in source and binary forms, with or without modification",
    ),
    "ISC": (
        "permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "MIT": (
        "permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    "proprietary": (
        "all rights reserved",
        "proprietary and confidential",
        "no part of this publication may be reproduced",
        "unauthorized copying of this file is strictly prohibited",
        "commercial use is prohibited without prior written permission",
    ),
    "public-domain": (
        "dedicated to the public domain",
        "Universal Public Domain Dedication",
        "released into the public domain",
        "is in the public domain",
    ),
}

# Common license declarations, with a placeholder for the license name.
SENTENCE_TEMPLATES = (
    "licensed under the {}",
    "this work is licensed under a {} 4.0 International License",
    "released under the {} license",
    "made available under {} 3.0",
    "you can redistribute it under the terms of the {}",
    "License: {}",
    "SPDX-License-Identifier: {}-2.0",
    "published under the conditions of the {} license",
    "this source code is governed by a {}",
    "this file is subject to the terms of the {}, version 2",
    "{} License",
    "all content is covered by the {} 1.0 license",
    "distributed under {} 3.0",
    "licensed: {}-2.0",
    "this project is {} licensed",
)

# A single-word license name only matches in one of these contexts.
CONTEXT_TEMPLATES = (
    "{} license",
    "{} licensed",
    "license {}",
    "licensed {}",
    "identifier {}",
    "under {}",
    "terms of {}",
    "or {}",
)

# Modifiers that indicate a stricter or different license when adjacent to a license name.
RESTRICTIONS = (
    "Affero",
    "Lesser",
    "commercial",
    "noncommercial",
    "NC",
    "ND",
    "no derivative",
    "no derivatives",
    "NoDerivatives",
    "NoDerivs",
    "SA",
    "share alike",
    "ShareAlike",
    "Commons Clause",
)

# Terms that negate a license mention when they directly precede it.
NEGATIONS = ("not", "never", "no longer", "formerly")

# Synthetic license names that belong to no known family.
UNKNOWN_LICENSE_NAMES = (
    "Example",
    "Example Public License",
    "Example Source License",
    "GNU Example License",
)

# Synthetic sentences that use license vocabulary but do not declare a license.
HARD_NEGATIVES = (
    "the driver had no license and was released under supervision",
    "the park is open to the general public",
    "she studied source code analysis at MIT",
    "the Apache web server was released under pressure",
    "all seats are reserved and human rights matter",
    "a creative writing class meets in the commons",
    "the premises are licensed under the local by-laws",
    "permission to use the pool is granted to any person",
    "delivery is free of charge under the terms of the offer",
    "the GNU compiler and the Mozilla browser are free software",
    "version 2.0 was released in binary form",
    "the domain is public and its name is reserved",
    "the public library shows the eclipse and its documentation",
    "we moved from Apache 2.2 to BSD 4.4",
)

# Too common to be informative. N-grams of only stop words and numbers are not used as features.
STOP_WORDS = frozenset(
    "and any are as at be by for had in into is it its may no of or this to was with you".split()
)
