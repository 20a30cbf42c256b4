"""Built-in reference data for licence scanning, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator

# Published texts of short licences and standard headers of long ones.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""
_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not,
see <https://www.gnu.org/licenses/>.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

LICENSE_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "Apache-2.0": _APACHE_HEADER,
    "GPL-3.0-or-later": _GPL_HEADER,
    "MPL-2.0": _MPL_HEADER,
}

# Canonical digests of the published texts of long licences, from ``compute_license_digests``.
# A licence's second entry is the digest of its text without the "how to apply" appendix.
FULL_TEXT_DIGESTS = (
    ("Apache-2.0", "4a712624b3705569a8558d99b4839b4a0edc6061a3bcbe7b028bebfdc917c54c"),
    ("Apache-2.0", "6fddf50c27abd1cb98fdccfcd9640e9f9e1f234d436731d4f4de5cbd5ca85065"),
    (
        "Artistic-1.0-Perl",
        "b5efe3c027861de6f55be43adafd8d3d361ccfc9eed96a3a493f8194b3e76183",
    ),
    ("CC0-1.0", "d9bede14bc6733252a6af0f8346469b64bd8b813a3c2c22eef6459a3ab2ecf51"),
    (
        "GFDL-1.2-only",
        "36d8a9ba6ebde75829eeb68479cee60fc31508accc3ffca1e1f6f641ded41bb8",
    ),
    (
        "GFDL-1.3-only",
        "e47d235df6dc06143105300749e675db64aa2420fc9e0a6ca601f9ca5f48bd4c",
    ),
    (
        "GPL-1.0-only",
        "415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8",
    ),
    (
        "GPL-1.0-only",
        "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b",
    ),
    (
        "GPL-2.0-only",
        "407decb22ba94fbbc37da9481860da349a53d60beb6b90f48ff75499eb72e828",
    ),
    (
        "GPL-2.0-only",
        "a1ad96afc027ea82dfd0000b872f603f198851e0033e9bc6a8aec36a1c64e3bf",
    ),
    (
        "GPL-3.0-only",
        "bf4f77f0445559a9552c2b282f25ffba2eae5feb83d584d3f60eaf6ff4f9f760",
    ),
    (
        "GPL-3.0-only",
        "e49d1a26a7e2b597fc41294cf98527ab50e5e88c55161cb479532142670e1526",
    ),
    (
        "LGPL-2.0-only",
        "b780298611310bbb4ba38346cec960bfa86e127e4577cab0a1660ad36cad552b",
    ),
    (
        "LGPL-2.0-only",
        "eff24922f55be1faa58a98afdfa9b7c91ab2215e4aaad3578c50d39d2173f0bf",
    ),
    (
        "LGPL-2.1-only",
        "a6d981c18f082a695785c8293aac543589f520ad2eaca421d20ee13e6f2351cc",
    ),
    (
        "LGPL-2.1-only",
        "9ac52e88bf050dcaca58525d9a4baebfef7fbff141ff30c4e22ebba19951f3cf",
    ),
    (
        "LGPL-3.0-only",
        "bfdad35e57a565fe81e4acf8b50dfd9379877ecce3394adbda9d9fa0f7754ed8",
    ),
    ("MPL-1.1", "91e09df310e3fff550628ba6a7e7e8499ead804dd962ab4751bfdce889d80412"),
    ("MPL-2.0", "536d3a2612f67ea67200d12b8e8e31d02b8bc5007168fb6bce02f9de8f1f823c"),
)

# Licence names used in titles and notices, in addition to the SPDX identifiers.
LICENSE_NAMES = {
    "MIT": ["MIT License", "MIT License (MIT)"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPLv3"],
    "GPL-3.0-or-later": ["GNU General Public License, version 3 or later"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
}

# Prefixes of one-line licence notices.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
)

ALL_RIGHTS_RESERVED = "All rights reserved."


def iter_known_license_texts() -> Iterator[tuple[str, str]]:
    """Yield (SPDX ID, text) for each known licence, with and without its title, and each notice."""
    yield "LicenseRef-All-Rights-Reserved", ALL_RIGHTS_RESERVED
    for spdx_id, text in LICENSE_TEXTS.items():
        yield spdx_id, text
        for name in LICENSE_NAMES[spdx_id]:
            yield spdx_id, f"{name}\n{text}"
            yield spdx_id, f"The {name}\n{text}"
        yield spdx_id, f"{ALL_RIGHTS_RESERVED}\n{text}"
        yield spdx_id, f"{LICENSE_NAMES[spdx_id][0]}\n{ALL_RIGHTS_RESERVED}\n{text}"
    for spdx_id, names in LICENSE_NAMES.items():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        for name in (spdx_id, *names):
            for prefix in NOTICE_PREFIXES:
                for article in ("", "the ", "a "):
                    yield spdx_id, f"{prefix} {article}{name}."
