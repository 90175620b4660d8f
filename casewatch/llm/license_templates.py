"""Templates for license detection: license names and the standard notices prescribed by their publishers."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license label and one text variant to match. For a key phrase, every exact occurrence is also reported.

    `required` lists phrases in the text, such as the name and version, that must match exactly.
    A cross-reference is a license clause that mentions other licenses. Neither it nor the names in it count as detections.
    """

    label: str
    text: str
    is_key_phrase: bool = False
    required: tuple[str, ...] = ()
    is_cross_reference: bool = False


KEY_PHRASES = [
    Template("mit", "under the MIT License", True),
    Template("apache-2", "Apache License, Version 2", True),
    Template("cc-by-nc", "CC BY-NC", True),
]

# Short license statements and identifiers, keyed by label.
_LICENSE_NAMES = {
    "mit": [
        "SPDX-License-Identifier: MIT",
        "The MIT License (MIT)",
        "under the terms of the MIT License",
    ],
    "apache-1.1": [
        "SPDX-License-Identifier: Apache-1.1",
        "Apache Software License, Version 1.1",
    ],
    "apache-2": [
        "SPDX-License-Identifier: Apache-2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "bsd-2-clause": ["SPDX-License-Identifier: BSD-2-Clause", "BSD 2-Clause License"],
    "bsd-3-clause": ["SPDX-License-Identifier: BSD-3-Clause", "BSD 3-Clause License"],
    "isc": ["SPDX-License-Identifier: ISC", "under the ISC License"],
    "gpl-1": [
        "SPDX-License-Identifier: GPL-1.0",
        "GNU General Public License, version 1",
    ],
    "gpl-2": [
        "SPDX-License-Identifier: GPL-2.0",
        "GNU General Public License, version 2",
        "GNU GPL v2",
    ],
    "gpl-3": [
        "SPDX-License-Identifier: GPL-3.0",
        "GNU General Public License, version 3",
        "GNU GPL v3",
    ],
    "lgpl-2": [
        "SPDX-License-Identifier: LGPL-2.0",
        "GNU Library General Public License, version 2",
    ],
    "lgpl-2.1": [
        "SPDX-License-Identifier: LGPL-2.1",
        "GNU Lesser General Public License, version 2.1",
    ],
    "lgpl-3": [
        "SPDX-License-Identifier: LGPL-3.0",
        "GNU Lesser General Public License, version 3",
    ],
    "agpl-3": [
        "SPDX-License-Identifier: AGPL-3.0",
        "GNU Affero General Public License, version 3",
    ],
    "gfdl-1.2": [
        "SPDX-License-Identifier: GFDL-1.2",
        "GNU Free Documentation License, Version 1.2",
    ],
    "gfdl-1.3": [
        "SPDX-License-Identifier: GFDL-1.3",
        "GNU Free Documentation License, Version 1.3",
    ],
    "mpl-1.1": [
        "SPDX-License-Identifier: MPL-1.1",
        "Mozilla Public License Version 1.1",
    ],
    "mpl-2": ["SPDX-License-Identifier: MPL-2.0", "Mozilla Public License Version 2.0"],
    "cc-by": [
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0",
        "Creative Commons Attribution 3.0",
    ],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial"],
    "cc-by-nc-sa": [
        "CC BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ],
    "cc-by-nc-nd": [
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ],
    "cc0": ["CC0 1.0", "CC0 Public Domain Dedication"],
    "all-rights-reserved": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ],
}

# The GNU licenses share a standard notice, with "or later" and single-version variants.
_GNU_LICENSES = [
    ("gpl-1", "GNU General Public License", "version 1"),
    ("gpl-2", "GNU General Public License", "version 2"),
    ("gpl-3", "GNU General Public License", "version 3"),
    ("lgpl-2", "GNU Library General Public License", "version 2"),
    ("lgpl-2", "GNU Lesser General Public License", "version 2"),
    ("lgpl-2.1", "GNU Library General Public License", "version 2.1"),
    ("lgpl-2.1", "GNU Lesser General Public License", "version 2.1"),
    ("lgpl-3", "GNU Lesser General Public License", "version 3"),
    ("agpl-3", "GNU Affero General Public License", "version 3"),
]
_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the {} as published by
    the Free Software Foundation, {}."""
_GNU_VERSIONS = [
    "either {} of the License, or (at your option) any later version",
    "{}",
]
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

# The grant clause or standard header of each license.
_NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "apache-2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "bsd-2-clause": _BSD_CONDITIONS,
    "bsd-3-clause": f"""{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior written
        permission.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mpl-1.1": """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you
        may not use this file except in compliance with the License. You may obtain a copy of the License at""",
    "mpl-2": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
}

# Phrases that distinguish these notices from similarly worded notices of other licenses.
_REQUIRED_PHRASES = {
    "apache-2": ("Apache License", "Version 2.0"),
    "bsd-3-clause": ("endorse or promote",),
    "mpl-1.1": ("Mozilla Public License", "Version 1.1"),
    "mpl-2": ("Mozilla Public License", "2.0"),
}

# Clauses that mention other licenses without licensing anything under them.
_CROSS_REFERENCES = {
    "lgpl-2": [
        """you must alter all the notices that refer to this License, so that they refer to the ordinary GNU General
        Public License, version 2, instead of to this License."""
    ],
    "mpl-2": [
        """"Secondary License" means either the GNU General Public License, Version 2.0, the GNU Lesser General Public
        License, Version 2.1, the GNU Affero General Public License, Version 3.0, or any later versions of those
        licenses."""
    ],
    "gfdl-1.3": [
        '"CC-BY-SA" means the Creative Commons Attribution-Share Alike 3.0 license',
        "may republish an MMC contained in the site under CC-BY-SA",
    ],
}
# Phrases that distinguish the longer cross-references from actual multi-licensing statements.
_CROSS_REFERENCE_PHRASES = {
    "lgpl-2": ("refer to the ordinary",),
    "mpl-2": ("Secondary License means",),
}

TEMPLATES = (
    *KEY_PHRASES,
    *(
        Template(label, name)
        for label, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        Template(label, notice, required=_REQUIRED_PHRASES.get(label, ()))
        for label, notice in _NOTICES.items()
    ),
    *(
        Template(
            label,
            _GNU_NOTICE.format(name, version_clause.format(version)),
            required=(name, version),
        )
        for label, name, version in _GNU_LICENSES
        for version_clause in _GNU_VERSIONS
    ),
    *(
        Template(
            label,
            clause,
            required=_CROSS_REFERENCE_PHRASES.get(label, ()),
            is_cross_reference=True,
        )
        for label, clauses in _CROSS_REFERENCES.items()
        for clause in clauses
    ),
)
