"""Known licence texts and licence notices, by SPDX identifier.

The longer licences are files in ``licenses``, each named for its identifier.
"""

import re
from importlib.resources import files

_MIT_TERMS = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_TERMS = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.

3. This notice may not be removed or altered from any source distribution."""

LICENSE_TEXTS = {
    "0BSD": [
        "BSD Zero Clause License\n\nPermission to use, copy, modify, and/or distribute this software for any purpose "
        "with or without fee is hereby granted.\n\n" + _ISC_DISCLAIMER,
    ],
    "Apache-2.0": [
        _APACHE_NOTICE,
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD-2-Clause": [
        "\n\n".join([_BSD_TERMS, _BSD_DISCLAIMER]),
        "BSD 2-Clause License\n\n" + "\n\n".join([_BSD_TERMS, _BSD_DISCLAIMER]),
        "SPDX-License-Identifier: BSD-2-Clause",
    ],
    "BSD-3-Clause": [
        "\n\n".join([_BSD_TERMS, _BSD_NO_ENDORSEMENT, _BSD_DISCLAIMER]),
        "BSD 3-Clause License\n\n" + "\n\n".join([_BSD_TERMS, _BSD_NO_ENDORSEMENT, _BSD_DISCLAIMER]),
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
    ],
    "ISC": [
        "\n\n".join([_ISC_TERMS, _ISC_DISCLAIMER]),
        "ISC License\n\n" + "\n\n".join([_ISC_TERMS, _ISC_DISCLAIMER]),
        "SPDX-License-Identifier: ISC",
    ],
    "MIT": [
        _MIT_TERMS,
        "MIT License\n\n" + _MIT_TERMS,
        "The MIT License (MIT)\n\n" + _MIT_TERMS,
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
    ],
    "Zlib": [_ZLIB, "zlib License\n\n" + _ZLIB, "SPDX-License-Identifier: Zlib"],
}

_NOTICES = {
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC0-1.0": ["Licensed under CC0 1.0."],
    "GPL-2.0": ["Licensed under the GNU General Public License, version 2."],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1."],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
}


def _unwrapped(text: str) -> str:
    """The text with each paragraph on one line; copyright lines stay apart."""
    return re.sub(r"(?m)^(?![ \t]*Copyright \(C\))(.*\S)[ \t]*\n(?=[ \t]*\S)(?![ \t]*Copyright \(C\))", r"\1 ", text)


def _usual_forms(text: str) -> list[str]:
    """The whole text and its terms alone, wrapped or not, with either kind of link."""
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    forms = [text, terms, terms + end] if end else [text]
    forms += [_unwrapped(form) for form in forms]
    return [form.replace(f"{old}://", f"{new}://") for form in forms for old, new in (("https", "http"), ("http", "https"))]


for _name, _texts in _NOTICES.items():
    LICENSE_TEXTS.setdefault(_name, []).extend([*_texts, *(form.replace("http://", "https://") for form in _texts if "http://" in form)])
for _file in sorted(files(__package__).joinpath("licenses").iterdir(), key=lambda f: f.name):
    LICENSE_TEXTS.setdefault(_file.name.removesuffix(".txt"), []).extend(_usual_forms(_file.read_text("utf-8")))
for _name in ("AGPL-3.0", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "GFDL-1.2", "GFDL-1.3"):
    LICENSE_TEXTS[_name] = LICENSE_TEXTS.get(_name, []) + [f"SPDX-License-Identifier: {_name}{end}" for end in ("", "-only", "-or-later", "+")]
for _name in ("Artistic-1.0-Perl", "CC-BY-SA-4.0", "CC0-1.0", "MPL-1.1", "MPL-2.0"):
    LICENSE_TEXTS[_name].append(f"SPDX-License-Identifier: {_name}")
