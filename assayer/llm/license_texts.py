"""Whole licence notices, each with the phrases that it can't be without."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    text: str
    mandatory: tuple[str, ...]


_MIT_GRANT = "Permission is hereby granted, free of charge, to any person"
_NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND"""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_CREDIT = """All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder."""
_BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_MANDATORY = ("redistribution and use in source and binary forms", "redistributions in binary form must reproduce")
_BSD_NAMES_MANDATORY = "endorse or promote products derived from this software without specific prior written permission"
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_END = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""


def _gnu(name: str, version: str) -> Notice:
    text = f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
    as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
    version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
    implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""
    return Notice(text, (f"gnu {name.lower()}", f"version {version.replace('.', ' ')} of the license"))


NOTICES = {
    "mit": Notice(
        f"""{_MIT_GRANT} obtaining a copy of this software and associated documentation files (the "Software"), to deal in
        the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
        to do so, subject to the following conditions: The above copyright notice and this permission notice shall be
        included in all copies or substantial portions of the Software. {_NO_WARRANTY} NONINFRINGEMENT. IN NO EVENT SHALL THE
        AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
        TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
        SOFTWARE.""",
        ("permission is hereby granted free of charge", "this permission notice shall be included in all copies"),
    ),
    "bsl-1.0": Notice(
        f"""{_MIT_GRANT} or organization obtaining a copy of the software and accompanying documentation covered by this license
        (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative
        works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the
        following: The copyright notices in the Software and this entire statement, including the above license grant, this
        restriction and the following disclaimer, must be included in all copies of the Software, in whole or in part, and all
        derivative works of the Software, unless such copies or derivative works are solely in the form of machine-executable
        object code generated by a source language processor. {_NO_WARRANTY} TITLE AND NON-INFRINGEMENT. IN NO EVENT SHALL THE
        COPYRIGHT HOLDERS OR ANYONE DISTRIBUTING THE SOFTWARE BE LIABLE FOR ANY DAMAGES OR OTHER LIABILITY, WHETHER IN CONTRACT,
        TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
        SOFTWARE.""",
        ("permission is hereby granted free of charge", "machine executable object code generated by a source language processor"),
    ),
    "bsd-2-clause": Notice(f"{_BSD} {_BSD_END}", _BSD_MANDATORY),
    "bsd-3-clause": Notice(f"{_BSD} 3. {_BSD_NAMES} {_BSD_END}", (*_BSD_MANDATORY, _BSD_NAMES_MANDATORY)),
    "bsd-4-clause": Notice(
        f"{_BSD} 3. {_BSD_CREDIT} 4. {_BSD_NAMES} {_BSD_END}",
        (*_BSD_MANDATORY, _BSD_NAMES_MANDATORY, "all advertising materials mentioning features or use of this software"),
    ),
    "isc": Notice(
        f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies. {_ISC_END}",
        ("for any purpose with or without fee is hereby granted", "copyright notice and this permission notice appear in all copies"),
    ),
    "0bsd": Notice(f"{_ISC}. {_ISC_END}", ("for any purpose with or without fee is hereby granted the software is provided as is",)),
    "zlib": Notice(
        """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
        for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
        purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
        restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
        software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but
        is not required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
        original software. 3. This notice may not be removed or altered from any source distribution.""",
        ("the origin of this software must not be misrepresented", "altered source versions must be plainly marked as such"),
    ),
    "apache-2.0": Notice(
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
        License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable
        law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES
        OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
        ("apache license version 2 0",),
    ),
    "mpl-2.0": Notice(
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
        ("mozilla public license v 2 0",),
    ),
    "gpl-2.0": _gnu("General Public License", "2"),
    "gpl-3.0": _gnu("General Public License", "3"),
    "lgpl-2.1": _gnu("Lesser General Public License", "2.1"),
    "lgpl-3.0": _gnu("Lesser General Public License", "3"),
    "agpl-3.0": _gnu("Affero General Public License", "3"),
}
