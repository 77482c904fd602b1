"""Signatures of license notices, as regular expressions over lower-case words with single spaces.

``{v2}`` stands for a version number after an optional "version" or "v", for
example ``{v2.0}`` for "version 2 0", "v2 0" or "2", and ``{later}`` for "or any
later version".  An optional part holds its own space, before or after it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

#: How much a detection says: a license is named, named with its version, or a text is put under it.
NAMED, VERSIONED, GRANTED = 1, 2, 3


@dataclass(frozen=True)
class Rule:
    label: str
    pattern: str
    priority: int = VERSIONED

    @cached_property
    def keywords(self) -> frozenset[bytes]:
        """Whole words that every match holds."""
        rest, before = self.pattern.replace(" ?", "~"), None
        while rest != before:
            before = rest
            # A group with its own space leaves its neighbours whole; any other may be part of a word.
            rest = re.sub(r"\((?:\?:)?(?: [^()]*|[^()]* )\)(?:[?*+]|\{[\d,]+\})?\??", lambda g: "" if g[0][-1] != ")" else " ~ ", rest)
            rest = re.sub(r"\((?:\?:)?[^()]*\)(?:[?*+]|\{[\d,]+\})?\??", "~", rest)
        return frozenset(w.encode() for w in rest.split() if re.fullmatch(r"[a-z0-9]+", w))


#: Phrases whose places are all counted, whether or not a longer detection covers them.
BASE_PHRASES = (
    Rule("mit", "under the mit license"),
    Rule("apache-2", "apache license version 2"),
    Rule("cc-by-nc", "cc by nc"),
)

# Names of licenses.
_NAMES = """
mit                 mit licen[cs]e
mit                 expat licen[cs]e
mit                 mit x11 licen[cs]e
x11                 x11 licen[cs]e
mit-0               mit no attribution(?: licen[cs]e)?
apache              apache(?: software)? licen[cs]e
bsd                 (?:modified |simplified |revised |new )?bsd(?: style)? licen[cs]e
isc                 isc licen[cs]e
zlib                zlib(?: libpng)? licen[cs]e
libpng              libpng licen[cs]e
boost-1             boost software licen[cs]e
unlicense           the unlicense
wtfpl               wtfpl
wtfpl               do what the fuck you want to public licen[cs]e
gpl                 (?:gnu )?general public licen[cs]e
gpl                 gnu gpl
lgpl                (?:gnu )?(?:lesser|library) general public licen[cs]e
lgpl                gnu lgpl
agpl                (?:gnu )?affero general public licen[cs]e
agpl                gnu agpl
gfdl                (?:gnu )?free documentation licen[cs]e
mpl                 mozilla public licen[cs]e
epl                 eclipse public licen[cs]e
edl                 eclipse distribution licen[cs]e
cddl                common development and distribution licen[cs]e
cpl                 common public licen[cs]e
ipl                 ibm public licen[cs]e
eupl                european union public licen[cs]e
cecill              cecill(?: [abc])? (?:free software )?licen[cs]e
artistic            (?:perl )?artistic licen[cs]e
perl                same terms as perl(?: itself)?
python              python software foundation licen[cs]e
python              psf licen[cs]e
php                 php licen[cs]e
ruby                ruby licen[cs]e
openssl             openssl licen[cs]e
openldap            openldap public licen[cs]e
postgresql          postgresql licen[cs]e
apple               apple public source licen[cs]e
ms-pl               microsoft public licen[cs]e
ms-rl               microsoft reciprocal licen[cs]e
ofl                 (?:sil )?open font licen[cs]e
odbl                open database licen[cs]e
odc-by              open data commons attribution licen[cs]e
pddl                public domain dedication and licen[cs]e
ogl-uk              open government licen[cs]e
sspl                server side public licen[cs]e
busl                business source licen[cs]e
elastic             elastic licen[cs]e
commons-clause      commons clause
confluent           confluent community licen[cs]e
polyform            polyform (?:noncommercial|small business|shield|strict|perimeter) licen[cs]e
afl                 academic free licen[cs]e
osl                 open software licen[cs]e
rpl                 reciprocal public licen[cs]e
upl                 universal permissive licen[cs]e
ncsa                university of illinois ncsa open source licen[cs]e
ncsa                ncsa open source licen[cs]e
sleepycat           sleepycat licen[cs]e
beerware            beer ware licen[cs]e
json                json licen[cs]e
curl                curl licen[cs]e
vim                 vim licen[cs]e
w3c                 w3c software (?:notice and )?licen[cs]e
unicode             unicode(?: data files and software)? licen[cs]e(?: agreement)?
qpl                 q public licen[cs]e
zpl                 zope public licen[cs]e
sgi                 sgi free software licen[cs]e
nokia               nokia open source licen[cs]e
lppl                latex project public licen[cs]e
mulan               mulan permissive software licen[cs]e
openrail            (?:creativeml |bigscience )?open ?rail(?: m)?(?: licen[cs]e)?
llama               llama \\d(?: \\d)? community licen[cs]e
gemma               gemma terms of use
public-domain       (?:in|into|to) the public domain
all-rights-reserved all rights reserved
proprietary         proprietary and confidential
cc                  creative commons licen[cs]e
"""

# Licenses with their versions.
_VERSIONS = """
apache-1            apache(?: software)? licen[cs]e {v1.0}
apache-1.1          apache(?: software)? licen[cs]e {v1.1}
apache-2            apache(?: software)? licen[cs]e {v2.0}
apache-2            apache {v2.0}
apache-2            asl {v2.0}
bsd-2               bsd (?:2|two) clause(?: licen[cs]e)?
bsd-2               (?:2|two) clause bsd(?: licen[cs]e)?
bsd-3               bsd (?:3|three) clause(?: licen[cs]e)?
bsd-3               (?:3|three) clause bsd(?: licen[cs]e)?
bsd-4               bsd (?:4|four) clause(?: licen[cs]e)?
bsd-4               (?:4|four) clause bsd(?: licen[cs]e)?
bsd-0               (?:0|zero) clause bsd(?: licen[cs]e)?
boost-1             boost software licen[cs]e {v1.0}
mpl-1.0             mozilla public licen[cs]e {v1.0}
mpl-1.1             mozilla public licen[cs]e {v1.1}
mpl-2               mozilla public licen[cs]e {v2.0}
mpl-2               mpl {v2.0}
epl-1               eclipse public licen[cs]e {v1.0}
epl-2               eclipse public licen[cs]e {v2.0}
epl-2               epl {v2.0}
edl-1               eclipse distribution licen[cs]e {v1.0}
cddl-1.0            common development and distribution licen[cs]e {v1.0}
cddl-1.1            common development and distribution licen[cs]e {v1.1}
cpl-1               common public licen[cs]e {v1.0}
eupl-1.1            european union public licen[cs]e {v1.1}
eupl-1.2            european union public licen[cs]e {v1.2}
artistic-1          (?:perl )?artistic licen[cs]e {v1.0}
artistic-2          (?:perl )?artistic licen[cs]e {v2.0}
python-2            python software foundation licen[cs]e {v2.0}
php-3.01            php licen[cs]e {v3.01}
apple-2             apple public source licen[cs]e {v2.0}
ofl-1.1             (?:sil )?open font licen[cs]e {v1.1}
odbl-1              open database licen[cs]e {v1.0}
odc-by-1            open data commons attribution licen[cs]e {v1.0}
ogl-uk-2            open government licen[cs]e {v2.0}
ogl-uk-3            open government licen[cs]e {v3.0}
sspl-1              server side public licen[cs]e {v1.0}
busl-1.1            business source licen[cs]e {v1.1}
elastic-2           elastic licen[cs]e {v2.0}
afl-3               academic free licen[cs]e {v3.0}
osl-3               open software licen[cs]e {v3.0}
upl-1               universal permissive licen[cs]e {v1.0}
zpl-2.1             zope public licen[cs]e {v2.1}
lppl-1.3            latex project public licen[cs]e {v1.3}
mulan-2             mulan permissive software licen[cs]e {v2.0}
gfdl-1.2            (?:gnu )?free documentation licen[cs]e {v1.2}
gfdl-1.3            (?:gnu )?free documentation licen[cs]e {v1.3}
cc0-1               cc0 {v1.0}
cc0-1               cc0(?: public domain dedication)?
cc0-1               creative commons zero(?: {v1.0})?
cc-pdm              public domain mark(?: {v1.0})?
"""

# Sentences that put a text under a license, or that only the license itself holds.
_GRANTS = """
mit                 (?:released|licensed|distributed|available|published|provided) under(?: the)?(?: terms of the)? mit licen[cs]e
mit                 permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit                 the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
x11                 except as contained in this notice the name of (?:[^ ]+ ){1,20}shall not be used in advertising or otherwise to promote
apache-2            licensed under the apache(?: software)? licen[cs]e {v2.0}(?: the license)?
apache-2            you may not use this file except in compliance with the license you may obtain a copy of the license at
apache-2            unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
apache-1.1          this product includes software developed by the apache software foundation
bsd                 redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-3               neither the name of (?:[^ ]+ ){1,20}nor the names of (?:its|his|her|their|the) contributors may be used to endorse or promote products
bsd-4               all advertising materials mentioning features or use of this software must display the following acknowledge?ment
isc                 permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that
bsd-0               permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided
zlib                this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages
zlib                altered source versions must be plainly marked as such and must not be misrepresented as being the original software
boost-1             distributed under the boost software licen[cs]e
boost-1             permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
unlicense           this is free and unencumbered software released into the public domain
wtfpl               you just do what the fuck you want to
gpl                 this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
gpl                 licensed under the(?: terms of the)? (?:gnu )?(?:gpl|general public licen[cs]e)
lgpl                this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
agpl                if you run a modified version on a server you must offer its source under the gnu affero general public license
gfdl                permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2               this source code form is subject to the terms of the mozilla public license {v2.0}
mpl-1.1             the contents of this file are subject to the mozilla public license {v1.1}
epl-1               made available under the terms of the eclipse public license {v1.0}
epl-2               made available under the terms of the eclipse public license {v2.0}
cddl-1.0            the contents of this file are subject to the terms of the common development and distribution license
eupl                licensed under the (?:eupl|european union public licen[cs]e)
perl                you can redistribute it and or modify it under the same terms as perl itself
openssl             this product includes software developed by the openssl project for use in the openssl toolkit
ms-pl               licensed under the microsoft public licen[cs]e
ofl-1.1             this font software is licensed under the sil open font license {v1.1}
odbl-1              made available under the open database licen[cs]e
ogl-uk              contains public sector information licensed under the open government licen[cs]e
sspl-1              licensed under the server side public licen[cs]e
busl-1.1            use of this software is governed by the business source licen[cs]e
beerware            if we meet some day and you think this stuff is worth it you can buy me a beer in return
json                the software shall be used for good not evil
ncsa                developed by (?:[^ ]+ ){1,20}permission is hereby granted free of charge to any person obtaining a copy of this software
cc0-1               to the extent possible under law (?:[^ ]+ ){1,20}has waived all copyright and related or neighboring rights
public-domain       (?:released|placed|dedicated|donated) (?:in|into|to) the public domain
public-domain       this work is in the public domain
all-rights-reserved copyright (?:[^ ]+ ){1,12}all rights reserved
proprietary         (?:may not be|must not be|not to be) (?:copied|reproduced|distributed|redistributed)(?: [^ ]+){0,12} without(?: the)?(?: prior| express)*(?: written)? (?:permission|consent)
proprietary         unauthori[sz]ed copying of this file via any medium is strictly prohibited
"""

_LATER = "(?: or (?:at your option )?(?:any )?later(?: versions?)?| or (?:above|newer|higher))"


def _version(number: str) -> str:
    major, _, minor = number.partition(".")
    return f"(?:version )?v?{major}" + {"": "", "0": "(?: 0)?"}.get(minor, f" {minor}")


def _written(pattern: str) -> str:
    return re.sub(r"\{v([\d.]+)\}", lambda v: _version(v[1]), pattern).replace("{later}", _LATER)


def _listed(table: str, priority: int) -> list[Rule]:
    return [Rule(label, _written(pattern), priority) for label, pattern in (line.split(None, 1) for line in table.strip().splitlines())]


def _gnu() -> list[Rule]:
    """The three GNU licenses in each version, that version only or any later one, in full and in short."""
    families = {"gpl": ("(?:gnu )?general public licen[cs]e", ("1", "2", "3")),
                "lgpl": ("(?:gnu )?(?:lesser|library) general public licen[cs]e", ("2", "2.1", "3")),
                "agpl": ("(?:gnu )?affero general public licen[cs]e", ("1", "3"))}
    return [Rule(f"{short}-{version}{ending}", _written(f"{name} {{v{version}}}{later}"))
            for short, (full, versions) in families.items() for name in (full, f"(?:gnu )?{short}")
            for version in versions for ending, later in (("", "(?: only)?"), ("-or-later", "{later}"))]


def _creative_commons() -> list[Rule]:
    """The six Creative Commons licenses, without a version and in each one, in full and in short."""
    words = {"by": "attribution", "nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s?(?: works)?"}
    parts = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
    rules = []
    for name in parts:
        label = "cc-" + name.replace(" ", "-")
        for text in (f"(?:cc|creative commons) {name}", "(?:creative commons|cc) " + " ".join(words[w] for w in name.split())):
            rules.append(Rule(label, text + "(?: licen[cs]e)?", NAMED))
            rules += [Rule(f"{label}-{v}.{w}", f"{text}(?: licen[cs]e)? (?:version )?v?{v} {w}(?: international| generic| unported)?")
                      for v, w in ((1, 0), (2, 0), (2, 5), (3, 0), (4, 0))]
    return rules


# Identifiers of the SPDX list, as they follow its tag in source files.
_SPDX = """0BSD AFL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 BUSL-1.1 CC-BY-4.0
CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 ECL-2.0 EPL-1.0 EPL-2.0 EUPL-1.2 GPL-2.0-only GPL-2.0-or-later GPL-3.0-only GPL-3.0-or-later ISC
LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0-only LGPL-3.0-or-later LPPL-1.3c MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL NCSA OFL-1.1 OSL-3.0
PostgreSQL Python-2.0 SSPL-1.0 Unicode-3.0 Unlicense UPL-1.0 WTFPL Zlib"""


def _tags() -> list[Rule]:
    return [Rule("spdx-" + name.lower(), "spdx license identifier " + " ".join(re.findall("[a-z0-9]+", name.lower())), GRANTED)
            for name in _SPDX.split()]


#: All signatures; among detections of the same words, the earlier rule counts.
RULES = (*_listed(_GRANTS, GRANTED), *_tags(), *_gnu(), *_creative_commons(), *_listed(_VERSIONS, VERSIONED), *_listed(_NAMES, NAMED))
