"""The built-in licence templates: common one-line notices, standard file headers and the short permissive licences."""

# Maps SPDX-style licence identifiers to the names used in notices.
_LICENCE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "AGPL-3.0"),
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
        "Apache-2.0",
    ),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the New BSD License"),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"),
    "GPL-2.0": (
        "the GNU General Public License, version 2",
        "the GNU GPL v2",
        "GPL-2.0",
    ),
    "GPL-3.0": (
        "the GNU General Public License, version 3",
        "the GNU GPL v3",
        "GPL-3.0",
    ),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "LGPL-3.0"),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "MPL-2.0"),
}

# Common opening phrases of licence notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

# Standard source file headers recommended by the licences.
_APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
    the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
    an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License."""
_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published
    by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
    This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
    warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
    You should have received a copy of the {name} along with this program."""
_MOZILLA_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
    distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

# Full text of the short licences.
_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
    Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
    WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
    OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
    OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CONDITION = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
    WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
    OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_GNU_LICENCES = {
    "AGPL-3.0": ("GNU Affero General Public License", 3),
    "GPL-2.0": ("GNU General Public License", 2),
    "GPL-3.0": ("GNU General Public License", 3),
    "LGPL-2.1": ("GNU Lesser General Public License", 2.1),
    "LGPL-3.0": ("GNU Lesser General Public License", 3),
}

# Each template is (identifier, text, *required_phrases). A match must contain the phrases to count as that licence.
TEMPLATES: tuple[tuple[str, ...], ...] = (
    ("All-Rights-Reserved", "All rights reserved."),
    *(
        (licence, f"{prefix} {name}", name.removeprefix("the ").removeprefix("a "))
        for licence, names in _LICENCE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        (licence, f"SPDX-License-Identifier: {licence}", f"Identifier: {licence}")
        for licence in _LICENCE_NAMES
    ),
    *(
        (
            licence,
            _GNU_HEADER.format(name=name, version=version),
            name,
            f"version {version} of",
        )
        for licence, (name, version) in _GNU_LICENCES.items()
    ),
    ("Apache-2.0", _APACHE_HEADER, "Apache License, Version 2.0"),
    ("MPL-2.0", _MOZILLA_HEADER, "Mozilla Public License, v. 2.0"),
    ("MIT", _MIT),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    (
        "BSD-3-Clause",
        _BSD_CONDITIONS + _BSD_THIRD_CONDITION + _BSD_DISCLAIMER,
        "endorse or promote",
    ),
)
