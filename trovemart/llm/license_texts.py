"""Reference data for licence detection: the texts of common licences and notices, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# Names used for each licence in one-line notices, in addition to its identifier.
LICENSE_NAMES = {
    "0BSD": ["Zero-Clause BSD License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["3-Clause BSD License", "New BSD License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPLv2",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPLv3",
    ],
    "ISC": [],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": [],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "Unlicense": [],
}
# Phrases that start a one-line notice.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

FULL_TEXTS = {
    "0BSD": f"{_ISC_GRANT}.\n\n{_ISC_DISCLAIMER}",
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_NO_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
    "ISC": f"{_ISC_GRANT}{_ISC_CONDITION}.\n\n{_ISC_DISCLAIMER}",
    "MIT": MIT,
}

# The paragraph that names the licence in each standard file header.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    **{
        f"GPL-{version}.0-or-later": f"""This program is free software: you can redistribute it and/or modify it under
            the terms of the GNU General Public License as published by the Free Software Foundation, either
            version {version} of the License, or (at your option) any later version."""
        for version in (2, 3)
    },
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}

# Precomputed catalogue rows for published long licences: identifier, then the normalized text's prefix, length and
# digest. A licence's second row stops at "END OF TERMS AND CONDITIONS", since the appendix is often filled in.
LONG_LICENSE_FINGERPRINTS = [
    (
        "Apache-2.0",
        "apachelice",
        8273,
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
    ),
    (
        "Apache-2.0",
        "apachelice",
        7428,
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
    ),
    (
        "CC0-1.0",
        "creativeco",
        5583,
        "adb25dc8d6e34f9bcaa2b17100b978782d6f5df74fee9c6f0c335bb8d43c4fdf",
    ),
    (
        "GFDL-1.3",
        "gnufreedoc",
        18252,
        "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103",
    ),
    (
        "GPL-2.0",
        "gnugeneral",
        14120,
        "7583c68eb560fa9587035565eac8cd71aa855411f4756dc012b9b0c791b5ec68",
    ),
    (
        "GPL-2.0",
        "gnugeneral",
        11957,
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
    ),
    (
        "GPL-3.0",
        "gnugeneral",
        27622,
        "62c79c38d454663973768d30c9d744b232248356b9a27e41f1ac334f6d7f2d82",
    ),
    (
        "GPL-3.0",
        "gnugeneral",
        25627,
        "738df34e2c8313007e67a213ce17c5f623a2c4da84f673c2cc306f21c5bfd593",
    ),
    (
        "LGPL-2.1",
        "gnulesserg",
        20782,
        "d38a79c70db69398e128c1a15500d58eff24b661688f94307f29c8b6d614d59c",
    ),
    (
        "LGPL-2.1",
        "gnulesserg",
        19266,
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
    ),
    (
        "LGPL-3.0",
        "gnulesserg",
        5854,
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    (
        "MPL-1.1",
        "mozillapub",
        18628,
        "cd0828ca197df301a180b07166d24f5f1589f29b3cdcbb064547da36b3897141",
    ),
    (
        "MPL-2.0",
        "mozillapub",
        11895,
        "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d",
    ),
]


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(identifier, text)`` for each variant of the built-in licence texts, headers and notices."""
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    yield from HEADERS.items()
    for identifier, text in FULL_TEXTS.items():
        titles = (
            "",
            f"{identifier} License",
            f"The {identifier} License",
            f"The {identifier} License ({identifier})",
        )
        yield from ((identifier, f"{title}\n\n{text}") for title in titles)
    for identifier, names in LICENSE_NAMES.items():
        for suffix in ("", "-only", "-or-later") if "GPL" in identifier else ("",):
            yield identifier + suffix, f"SPDX-License-Identifier: {identifier}{suffix}"
        for name in (identifier, f"{identifier} License", *names):
            for prefix in NOTICE_PREFIXES:
                yield from (
                    (identifier, f"{prefix} {article}{name}.")
                    for article in ("", "the ", "a ")
                )
