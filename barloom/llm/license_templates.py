"""Templates for the names and grant text of common licenses, by SPDX identifier.

Brackets mark the phrases that distinguish a template from similar ones. The first marked phrase is the seed: it must
match exactly and aligns the template with a text. All terms of the other marked phrases are required; the rest may vary.
"""

PROPRIETARY = "LicenseRef-Proprietary"
UNRECOGNISED = "NOASSERTION"

# Maps each SPDX identifier prefix to its space-separated versions, followed by its names.
_VERSIONED_LICENSES = {
    "AFL": ("2.1 3.0", "Academic Free License"),
    "AGPL": (
        "1.0 3.0",
        "GNU AGPL",
        "Affero GPL",
        "Affero General Public License",
        "GNU Affero General Public License",
    ),
    "Apache": ("1.0 1.1 2.0", "Apache License", "Apache Software License"),
    "Artistic": ("1.0 2.0", "Artistic License"),
    "BSL": ("1.0", "Boost Software License"),
    "BUSL": ("1.1", "Business Source License"),
    "CC0": ("1.0", "Creative Commons Zero", "Creative Commons CC0"),
    "CDDL": ("1.0 1.1", "Common Development and Distribution License"),
    "Elastic": ("2.0", "Elastic License"),
    "EPL": ("1.0 2.0", "Eclipse Public License"),
    "EUPL": ("1.1 1.2", "European Union Public License"),
    "GFDL": ("1.1 1.2 1.3", "GNU Free Documentation License"),
    "GPL": (
        "1.0 2.0 3.0",
        "GNU GPL",
        "General Public License",
        "GNU General Public License",
    ),
    "LGPL": (
        *("2.0 2.1 3.0", "GNU LGPL", "Lesser GPL", "Lesser General Public License"),
        *(
            "GNU Lesser General Public License",
            "Library General Public License",
            "GNU Library General Public License",
        ),
    ),
    "MPL": ("1.0 1.1 2.0", "Mozilla Public License"),
    "ODbL": ("1.0", "Open Database License"),
    "OFL": ("1.0 1.1", "Open Font License", "SIL Open Font License"),
    "OSL": ("2.1 3.0", "Open Software License"),
    "PSF": ("2.0", "Python Software Foundation License"),
    "SSPL": ("1.0", "Server Side Public License"),
    "UPL": ("1.0", "Universal Permissive License"),
    "ZPL": ("2.0 2.1", "Zope Public License"),
}
# The Creative Commons licenses combine these conditions.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_VERSIONED_LICENSES |= {
    f"CC-{variant}": (
        "1.0 2.0 2.5 3.0 4.0",
        f"Creative Commons {'-'.join(map(_CC_CONDITIONS.get, variant.split('-')))}",
    )
    for variant in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
}
# Aliases for each SPDX identifier.
_LICENSE_NAMES = {
    "0BSD": ("Zero-Clause BSD",),
    "ISC": ("ISC License",),
    "MIT": ("MIT License", "Expat License"),
    "MIT-0": ("MIT No Attribution",),
    "MS-PL": ("Microsoft Public License",),
    "MS-RL": ("Microsoft Reciprocal License",),
    "NCSA": ("NCSA Open Source License",),
    "PostgreSQL": ("PostgreSQL License",),
    "Unlicense": (),
    "WTFPL": (),
    "Zlib": ("zlib License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD", "Simplified BSD License"),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        "3-Clause BSD",
        "New BSD License",
        "Modified BSD License",
    ),
    "BSD-4-Clause": ("BSD 4-Clause License", "4-Clause BSD", "Original BSD License"),
} | {
    f"{prefix}-{version}": tuple(f"{name} {version}" for name in names)
    for prefix, (versions, *names) in _VERSIONED_LICENSES.items()
    for version in versions.split()
}

# Distinctive excerpts from the standard license headers and texts.
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the [GNU {}General
    Public License as published by] the Free Software Foundation, either version [{}] of the License, or (at your
    option) any later version."""
_BSD_TEXT = """[Redistribution and use in source and binary forms], with or without modification, are permitted provided that
    the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. Redistributions in binary form [must reproduce] the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. {} This software is provided by the copyright holders and contributors "as is" and any
    express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness
    for a particular purpose are disclaimed."""
_NO_ENDORSEMENT_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to [endorse
    or promote] products derived from this software without specific prior written permission."""
_ADVERTISING_CLAUSE = """All [advertising materials] mentioning features or use of this software must display the following
    acknowledgement: This product includes software developed by the copyright holder."""
_ISC_TEXT = """[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] is
    hereby granted{}"""
_GRANTS = {
    "MIT": """[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to [deal in the Software without restriction], including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so.""",
    "ISC": _ISC_TEXT.format(
        ", provided that the above copyright notice and this permission notice [appear] in all copies."
    ),
    "0BSD": _ISC_TEXT.format(
        '. The [software is provided] "as is" and the author disclaims all warranties.'
    ),
    "Apache-2.0": """Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except
        in [compliance] with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_TEXT.format(""),
    "BSD-3-Clause": _BSD_TEXT.format(_NO_ENDORSEMENT_CLAUSE),
    "BSD-4-Clause": _BSD_TEXT.format(f"{_ADVERTISING_CLAUSE} {_NO_ENDORSEMENT_CLAUSE}"),
    "BSL-1.0": """[Permission is hereby granted, free of charge], to any [person or organization] obtaining a copy of
        the software and accompanying documentation [covered by this license] (the "Software") to use, reproduce,
        display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of
        the [MPL] was not distributed with this file, You can obtain one at""",
    "GPL-1.0": _GNU_NOTICE.format("", 1),
    "GPL-2.0": _GNU_NOTICE.format("", 2),
    "GPL-3.0": _GNU_NOTICE.format("", 3),
    "LGPL-2.0": _GNU_NOTICE.format("Library ", 2),
    "LGPL-2.1": _GNU_NOTICE.format("Lesser ", 2.1),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser ", 3),
    "AGPL-3.0": _GNU_NOTICE.format("Affero ", 3),
    "JSON": "The Software shall be used [for Good, not Evil].",
    "Unlicense": "This is [free and unencumbered software] released into the [public domain].",
    "Zlib": """[Permission is granted to anyone to use this software] for any purpose, including commercial
        applications, and to alter it and redistribute it freely, subject to the following restrictions: The origin of
        this software must not be [misrepresented]; you must not claim that you wrote the original software.""",
    "LicenseRef-Commons-Clause": "The License does not grant to you, the [right to Sell the Software].",
    PROPRIETARY: "[All rights] [reserved].",
}
# Sentences in which a license's text names other licenses without granting them.
_INCIDENTAL_MENTIONS = {
    "GPL-3.0": """You have permission to [link or combine any covered work] with a work licensed under version 3 of the
        [GNU Affero] General Public License into a single combined work.""",
    "MPL-2.0": """["Secondary License" means either] the GNU General Public License, Version 2.0, the GNU Lesser General
        Public License, Version 2.1, the GNU [Affero] General Public License, Version 3.0, or any later versions.""",
}
# Phrases that start a license declaration. If no known license follows, it is reported as UNRECOGNISED.
_DECLARATION_PREFIXES = (
    *("SPDX-License-Identifier", "License"),
    *(
        "licensed under",
        "released under",
        "distributed under",
        "available under",
        "under the terms of",
    ),
)

TEMPLATES = (
    *_GRANTS.items(),
    *_INCIDENTAL_MENTIONS.items(),
    *(
        (spdx, f"[{name}]")
        for spdx, names in _LICENSE_NAMES.items()
        for name in (spdx, *names)
    ),
    *((UNRECOGNISED, f"[{prefix}]") for prefix in _DECLARATION_PREFIXES),
)
