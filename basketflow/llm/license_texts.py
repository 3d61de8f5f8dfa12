"""License notices as they stand in texts and source files, by SPDX identifier.

Short licenses stand here in full, long ones by the notice that their authors
ask for and by the lines with which their full text opens.
"""

from __future__ import annotations

CREATIVE_COMMONS = {
    "BY": ("Attribution",),
    "BY-SA": ("Attribution-ShareAlike", "Attribution-Share Alike"),
    "BY-ND": ("Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"),
    "BY-NC": ("Attribution-NonCommercial",),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-Share Alike"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs", "Attribution-NonCommercial-No Derivative Works"),
}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ANY_PURPOSE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
IF_NOTICE = ", provided that the above copyright notice and this permission notice appear in all copies"
NO_WARRANTY = """. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
BSD_CONDITIONS = """: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. """
BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission. """
BSD_ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder. """
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES"""


def _gnu() -> list[tuple[str, str]]:
    found = []
    for name, kind, thing, versions in (
        ("GPL", "", "program", ("1", "2", "3")),
        ("LGPL", "Lesser ", "library", ("2.1", "3")),
        ("LGPL", "Library ", "library", ("2",)),
        ("AGPL", "Affero ", "program", ("3",)),
    ):
        free = f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License"
        found.append((name, f"{free} as published by the Free Software Foundation"))
        for v in versions:
            full = v if "." in v else f"{v}.0"
            found += [
                (f"{name}-{full}-or-later", f"{free} as published by the Free Software Foundation, either version {v} of the License, or (at your option) any later version."),
                (f"{name}-{full}-only", f"{free} as published by the Free Software Foundation, version {v}."),
                (f"{name}-{full}-only", f"{free} version {v} as published by the Free Software Foundation."),
                (f"{name}-{full}", f"licensed under the GNU {kind}General Public License, version {v}."),
                (f"{name}-{full}", f"licensed under the GNU {kind}General Public License v{full}"),
            ]
    opening = (("GPL-1.0", "", "1, February 1989"), ("GPL-2.0", "", "2, June 1991"), ("GPL-3.0", "", "3, 29 June 2007"), ("LGPL-2.0", "LIBRARY ", "2, June 1991"),
               ("LGPL-2.1", "LESSER ", "2.1, February 1999"), ("LGPL-3.0", "LESSER ", "3, 29 June 2007"), ("AGPL-3.0", "AFFERO ", "3, 19 November 2007"))
    return found + [(name, f"GNU {kind}GENERAL PUBLIC LICENSE Version {version}") for name, kind, version in opening]


def _creative_commons() -> list[tuple[str, str]]:
    found = []
    for kind, spelt in CREATIVE_COMMONS.items():
        for v in CC_VERSIONS:
            short = [f"{start} CC {kind} {v}" for start in ("Licensed under", "under a", "under the")]
            short.append(f"creativecommons.org/licenses/{kind.lower()}/{v}")
            found += [(f"CC-{kind}-{v}", text) for text in [*short, *(f"Creative Commons {name} {v}" for name in spelt)]]
        found += [(f"CC-{kind}", f"{start} Creative Commons {name} License") for name in spelt for start in ("a", "the")]
    return found


NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MIT", MIT),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", ANY_PURPOSE + IF_NOTICE),
    ("ISC", ANY_PURPOSE + IF_NOTICE + NO_WARRANTY),
    ("0BSD", ANY_PURPOSE + NO_WARRANTY),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD", BSD),
    ("BSD-2-Clause", BSD + BSD_CONDITIONS + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD + BSD_CONDITIONS + "3. " + BSD_NAMES + BSD_DISCLAIMER),
    ("BSD-4-Clause", BSD + BSD_CONDITIONS + BSD_ADVERTISING + "4. " + BSD_NAMES + BSD_DISCLAIMER),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v. 2.0"),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    *((f"GFDL-{v}", f"under the terms of the GNU Free Documentation License, Version {v}") for v in ("1.1", "1.2", "1.3")),
    *((f"GFDL-{v}", f"GNU Free Documentation License Version {v}") for v in ("1.1", "1.2", "1.3")),
    ("Artistic-2.0", "The Artistic License 2.0"),
    ("PSF-2.0", "Python Software Foundation License Version 2"),
    *_gnu(),
    *_creative_commons(),
)
