"""Default licence notice templates for the scanner, as (SPDX identifier, text) pairs."""

PROPRIETARY = "LicenseRef-All-Rights-Reserved"

# Creative Commons licence conditions (abbreviation to full name) and versions.
CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = ("2.0", "3.0", "4.0")

# Aliases used for each licence in one-line notices.
LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "BSD-2-Clause": [
        "the BSD 2-Clause License",
        "the 2-Clause BSD License",
        "the Simplified BSD License",
    ],
    "BSD-3-Clause": [
        "the BSD 3-Clause License",
        "the 3-Clause BSD License",
        "the New BSD License",
    ],
    "ISC": ["the ISC License"],
    "Zlib": ["the zlib License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "PSF-2.0": ["the Python Software Foundation License"],
    "Artistic-2.0": ["the Artistic License 2.0"],
    "EPL-1.0": ["the Eclipse Public License v1.0", "the Eclipse Public License 1.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0", "the Eclipse Public License v2.0"],
    "MPL-1.1": ["the Mozilla Public License, version 1.1"],
    "MPL-2.0": [
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License 2.0",
    ],
    "GPL-1.0": ["the GNU General Public License, version 1"],
    "GPL-2.0": [
        "the GNU General Public License, version 2",
        "the GNU GPL v2",
        "the GPLv2",
    ],
    "GPL-3.0": [
        "the GNU General Public License, version 3",
        "the GNU GPL v3",
        "the GPLv3",
    ],
    "LGPL-2.0": ["the GNU Library General Public License, version 2"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "GFDL-1.2": ["the GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["the GNU Free Documentation License, Version 1.3"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0", "the Creative Commons Zero 1.0"],
    **{
        f"CC-{abbreviation}-{version}": [
            f"CC {abbreviation} {version}",
            f"a Creative Commons {full_name} {version}",
        ]
        for abbreviation, full_name in CC_CONDITIONS.items()
        for version in CC_VERSIONS
    },
}

# Standard licence headers and the opening grant clauses of licence texts.
GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
    License as published by the Free Software Foundation, either version {} of the License"""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
    "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
    MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies"""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
ZLIB_GRANT = """Permission is granted to anyone to use this software for any purpose, including commercial applications,
    and to alter it and redistribute it freely, subject to the following restrictions"""
LICENSE_TEXTS = [
    ("MIT", MIT_GRANT),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", BSD_GRANT.format("")),
    ("BSD-3-Clause", BSD_GRANT.format(BSD_THIRD_CLAUSE)),
    ("ISC", ISC_GRANT),
    ("Zlib", ZLIB_GRANT),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("PSF-2.0", "PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2"),
    (
        "Artistic-1.0",
        "The Artistic License Preamble The intent of this document is to state the conditions",
    ),
    (
        "Artistic-2.0",
        "The Artistic License 2.0 Copyright (c) 2000-2006, The Perl Foundation.",
    ),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    (
        "MPL-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
    ),
    ("MPL-1.1", "Mozilla Public License Version 1.1 1. Definitions"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("GPL-1.0", GNU_HEADER.format("General", "1")),
    ("GPL-1.0", "GNU GENERAL PUBLIC LICENSE Version 1, February 1989"),
    ("GPL-2.0", GNU_HEADER.format("General", "2")),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", GNU_HEADER.format("General", "3")),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.0", GNU_HEADER.format("Library General", "2")),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-2.1", GNU_HEADER.format("Lesser General", "2.1")),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", GNU_HEADER.format("Lesser General", "3")),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", GNU_HEADER.format("Affero General", "3")),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    (PROPRIETARY, "All rights reserved."),
]

TEMPLATES = (
    *LICENSE_TEXTS,
    *(
        (spdx_id, f"under {name}")
        for spdx_id, names in LICENSE_NAMES.items()
        for name in names
    ),
    *(
        (spdx_id, f"under the terms of {names[0]}")
        for spdx_id, names in LICENSE_NAMES.items()
    ),
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in LICENSE_NAMES),
)
