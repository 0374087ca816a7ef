"""Licence texts and notices that the licence scan knows by default, as (licence, text).

Long texts are in ``license_files``, one file per licence.
"""

from pathlib import Path

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_0BSD = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_ISC = _0BSD.replace(
    "is hereby granted.",
    "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
)

_BSD_TERMS = [
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of {name} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
]
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

{terms}

THIS SOFTWARE IS PROVIDED BY THE {many} AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE {one} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _bsd() -> list[tuple[str, str]]:
    """The BSD licences with and without a title and numbers, for the usual names of the owner."""
    owners = [("COPYRIGHT HOLDERS", "COPYRIGHT HOLDER"), ("COPYRIGHT HOLDERS", "COPYRIGHT HOLDERS"), ("COPYRIGHT HOLDER", "COPYRIGHT HOLDER"), ("REGENTS", "REGENTS"), ("AUTHOR", "AUTHOR")]
    texts = []
    for license, n, titles in (("BSD-2-Clause", 2, ["", "BSD 2-Clause License\n\n"]), ("BSD-3-Clause", 3, ["", "BSD 3-Clause License\n\n"])):
        for many, one in owners:
            for name in ("the copyright holder", "the University", "the author")[: 3 if n == 3 else 1]:
                for number in ("{}. ", ""):
                    terms = "\n\n".join(number.format(i) + term.format(name=name) for i, term in enumerate(_BSD_TERMS[:n], 1))
                    texts += [(license, title + _BSD.format(terms=terms, many=many, one=one)) for title in titles]
    return texts


def _files() -> list[tuple[str, str]]:
    """Each long text as a whole, and without what follows its terms."""
    texts = []
    for path in sorted((Path(__file__).parent / "license_files").glob("*.txt")):
        text, end = path.read_text(encoding="utf-8"), "END OF TERMS AND CONDITIONS"
        texts.append((path.stem, text))
        if end in text:
            terms = text[: text.index(end)]
            texts += [(path.stem, terms), (path.stem, terms + end)]
    return texts


_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0"],
} | {
    f"{short}-{version}": [f"GNU {name}, version {version.removesuffix('.0')}", f"GNU {name} v{version}", f"{short}-{version}", f"{short}v{version.removesuffix('.0')}"]
    for short, name, versions in (
        ("GPL", "General Public License", ("1.0", "2.0", "3.0")),
        ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
        ("LGPL", "Library General Public License", ("2.0",)),
        ("AGPL", "Affero General Public License", ("3.0",)),
        ("GFDL", "Free Documentation License", ("1.2", "1.3")),
    )
    for version in versions
}


def _notices() -> list[tuple[str, str]]:
    """One-line notices by name, and by SPDX identifier."""
    openings = ["Licensed under", "Released under", "Distributed under", *(f"This {what} is {how} under" for what in ("work", "project", "software", "program", "file") for how in ("licensed", "released", "distributed"))]
    texts = []
    for license, names in _NAMES.items():
        texts += [(license, f"{opening} {the}{name}.") for opening in openings for name in names for the in ("", "the ")]
        texts += [(license, f"SPDX-License-Identifier: {license}{suffix}") for suffix in (("", "-only", "-or-later") if "GPL" in license or "GFDL" in license else ("",))]
    return texts


LICENSES = [
    ("MIT", _MIT),
    ("MIT", "MIT License\n\n" + _MIT),
    ("0BSD", _0BSD),
    ("0BSD", "BSD Zero Clause License\n\n" + _0BSD),
    ("ISC", _ISC),
    ("ISC", "ISC License\n\n" + _ISC),
    *_bsd(),
    *_files(),
    *_notices(),
]
"""Known texts. Copyright lines, case, punctuation and spelling variants need no entries of their own."""
