"""Usual notices, file headers and full texts of the common license families.

Words in braces decide which license a text is, as in ``licenses.TEMPLATES``.
"""

from __future__ import annotations

from importlib.resources import files

_OPENINGS = tuple(
    f"{start} {article}"
    for start in ("Licensed under", "Released under", "Distributed under", "Published under", "Available under", "Under the terms of")
    for article in ("", "the ", "a ")
) + ("SPDX-License-Identifier: ",)

#: What notices call a license.
NAMES = {
    "apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache License v2.0", "Apache Software License 2.0"],
    "bsd-2-clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "bsd-3-clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"],
    "cc0-1.0": ["CC0", "CC0 1.0", "Creative Commons Zero", "Creative Commons CC0"],
    "isc": ["ISC License", "ISC"],
    "mit": ["MIT License", "MIT"],
    "mpl-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0", "MPL v2.0"],
    "unlicense": ["Unlicense"],
}
_GNU = {"gpl": ("", ("2", "3")), "lgpl": ("Lesser ", ("2.1", "3")), "agpl": ("Affero ", ("3",))}
_CC = {
    "by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nc": "Attribution-NonCommercial", "by-nd": "Attribution-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike", "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {kind}General
    Public License}} as published by the Free Software Foundation, either {{version {version}}} of the License, or (at your
    option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
    without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}General
    Public License for more details."""
_CC_TERMS = """
    By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of
    this {{Creative Commons {title} 4.0}} International Public License ("Public License"). To the extent this Public License
    may be interpreted as a contract, You are granted the Licensed Rights in consideration of Your acceptance of these
    terms and conditions, and the Licensor grants You such rights in consideration of benefits the Licensor receives from
    making the Licensed Material available under these terms and conditions."""
_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided %s IS
    PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
    LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
    SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA,
    OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
    LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
    ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
#: Full texts, or for the long AGPL and CC licenses the passage that only they have.
TERMS = {
    "bsd-2-clause": _BSD % "{with the distribution. THIS SOFTWARE}",
    "bsd-3-clause": _BSD % """with the distribution. 3. Neither the name of the copyright holder nor the names of its
        contributors may be used to {endorse or promote products} derived from this software without specific prior
        written permission. THIS SOFTWARE""",
    "mpl-2.0-header": """
        This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "agpl-3.0": """
        Notwithstanding any other provision of this License, if you modify the Program, your modified version must
        prominently offer all users {interacting with it remotely through a computer network} (if your version supports
        such interaction) an opportunity to receive the Corresponding Source of your version by providing access to the
        Corresponding Source from a network server at no charge, through some standard or customary means of
        facilitating copying of software.""",
}
#: Words that tell a full text from its nearest relative.
_TELLING = {"gpl-3.0": "Use with the GNU Affero General Public License"}


def _number(version: str) -> str:
    return version if "." in version else f"{version}.0"


def usual_forms() -> dict[str, list[str]]:
    """Texts by license and form; a license's notices have many wordings."""
    names, out = {k: list(v) for k, v in NAMES.items()}, {k: [v] for k, v in TERMS.items()}
    for family, (kind, versions) in _GNU.items():
        for v in versions:
            full, short, number = f"GNU {kind}General Public License", family.upper(), _number(v)
            forms = {f"{joint}{x}" for x in (v, number) for joint in (" version ", " v", " ")}
            names[f"{family}-{number}"] = sorted({name + f for name in (full, short) for f in forms} | {f"{short}v{v}"})
            out[f"{family}-{number}-header"] = [_GNU_HEADER.format(kind=kind, version=v)]
    for variant, title in _CC.items():
        out[f"cc-{variant}-4.0"] = [_CC_TERMS.format(title=title)]
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            titles = {title, title.replace("Derivatives", "Derivs")}
            names[f"cc-{variant}-{v}"] = [f"CC {variant} {v}", *(f"Creative Commons {t} {v}" for t in sorted(titles))]
    for license_name, called in names.items():
        out[f"{license_name}-notice"] = [f"{opening}{{{name}}}" for name in called for opening in _OPENINGS]
    for file in files(__package__).joinpath("license_texts").iterdir():
        name = file.name.removesuffix(".txt")
        # copies often leave out the advice on applying the license
        text = file.read_text(encoding="utf-8").split("END OF TERMS AND CONDITIONS")[0]
        telling = _TELLING.get(name)
        out[name] = [text.replace(telling, f"{{{telling}}}", 1) if telling else text]
    return out
