"""Text templates for detecting common licences, keyed by SPDX identifier."""

# Identifier for text that reserves all rights and grants no licence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Common names for each licence, in addition to its identifier.
_LICENSE_NAMES = {
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License, Version 2.0, January 2004",
    ),
    "Artistic-1.0": ("Artistic License",),
    "Artistic-2.0": ("Artistic License, Version 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "CC0-1.0": (
        "Creative Commons CC0 1.0 Universal",
        "CC0 1.0 Universal Public Domain Dedication",
    ),
    "EPL-2.0": ("Eclipse Public License, Version 2.0",),
    "GFDL-1.2": ("GNU Free Documentation License, Version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "ISC": ("ISC License",),
    "MIT": ("MIT License",),
    "MPL-1.1": ("Mozilla Public License, Version 1.1",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    ALL_RIGHTS_RESERVED: ("All rights reserved.",),
}

# Name, version and date of each GNU licence, as given in its title.
_GNU_LICENSES = {
    "GPL-1.0": ("General Public License", "1", "February 1989"),
    "GPL-2.0": ("General Public License", "2", "June 1991"),
    "GPL-3.0": ("General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General Public License", "3", "19 November 2007"),
}
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""

# Creative Commons variants and the full name of each condition code.
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution. {} This software is provided by the copyright holders and contributors "as is" and any
express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness
for a particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any
direct, indirect, incidental, special, exemplary, or consequential damages"""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

# Standard licence headers, and the grant clauses of short licences.
_LICENSE_TEXTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_TEXT.format(""),
    "BSD-3-Clause": _BSD_TEXT.format(_BSD_THIRD_CLAUSE),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
}


def standard_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as ``(license_id, text)`` pairs, with several per licence."""
    templates = [
        (license_id, name)
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
    ]
    for license_id, (name, version, date) in _GNU_LICENSES.items():
        title = f"GNU {name}, Version {version}"
        templates += [
            (license_id, text)
            for text in (title, f"{title}, {date}", _GNU_HEADER.format(name, version))
        ]
    for variant in _CC_VARIANTS:
        conditions = " ".join(_CC_CONDITIONS[code] for code in variant.split("-"))
        templates.append(
            (
                f"CC-{variant}-4.0",
                f"Creative Commons {conditions} 4.0 International License",
            )
        )
    id_templates = [(license_id, license_id) for license_id in dict(templates)]
    return templates + list(_LICENSE_TEXTS.items()) + id_templates
