"""Signature rules for licence statements, most specific first.

Patterns are matched against lower-case words joined by single spaces, so "Apache License,
Version 2.0" reads ``apache license version 2 0``. A rule is tried only on texts that hold
its keyword.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    confidence: float


#: Phrases that are always reported, also inside a longer statement.
BASE_PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

#: SPDX identifiers that a tag line may name.
SPDX = """0BSD AFL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-1.1 Apache-2.0 APSL-2.0 Artistic-1.0
Artistic-2.0 BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause
BSD-3-Clause-Clear BSD-4-Clause BSL-1.0 BUSL-1.1 CC-BY-1.0 CC-BY-2.0 CC-BY-2.5 CC-BY-3.0 CC-BY-4.0
CC-BY-NC-2.0 CC-BY-NC-3.0 CC-BY-NC-4.0 CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-3.0
CC-BY-NC-SA-4.0 CC-BY-ND-3.0 CC-BY-ND-4.0 CC-BY-SA-2.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0
CDDL-1.1 CECILL-2.1 CECILL-B CECILL-C CPL-1.0 ECL-2.0 EFL-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2
GFDL-1.2-or-later GFDL-1.3-only GFDL-1.3-or-later GPL-1.0-or-later GPL-2.0-only GPL-2.0-or-later
GPL-3.0-only GPL-3.0-or-later HPND ICU IJG IPL-1.0 ISC LGPL-2.0-only LGPL-2.1-only LGPL-2.1-or-later
LGPL-3.0-only LGPL-3.0-or-later LPPL-1.3c MIT MIT-0 MPL-1.0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0
NCSA ODbL-1.0 ODC-By-1.0 OFL-1.1 OpenSSL OSL-3.0 PDDL-1.0 PHP-3.01 PostgreSQL PSF-2.0 Python-2.0 QPL-1.0
Ruby SISSL SSPL-1.0 TCL Unicode-DFS-2016 Unlicense UPL-1.0 Vim W3C WTFPL X11 Zlib ZPL-2.1""".split()

V = r"(?: license)?(?: version| v)? ?"
LATER = r"(?: or(?: at your option)?(?: any)? later(?: version)?)"

#: label, keyword, pattern.
NAMED = [
    ("agpl-3.0-or-later", "affero", rf"(?:gnu )?affero general public{V}3(?: 0)?{LATER}"),
    ("agpl-3.0", "affero", rf"(?:gnu )?affero general public{V}3(?: 0)?"),
    ("agpl-1.0", "affero", rf"(?:gnu )?affero general public{V}1(?: 0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public license"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl ?v?3(?: 0)?"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("lgpl-3.0-or-later", "lesser", rf"(?:gnu )?lesser general public{V}3(?: 0)?{LATER}"),
    ("lgpl-3.0", "lesser", rf"(?:gnu )?lesser general public{V}3(?: 0)?"),
    ("lgpl-2.1-or-later", "lesser", rf"(?:gnu )?lesser general public{V}2 1{LATER}"),
    ("lgpl-2.1", "lesser", rf"(?:gnu )?lesser general public{V}2 1"),
    ("lgpl-2.0", "library general", rf"(?:gnu )?library general public{V}2(?: 0)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("lgpl", "library general", r"(?:gnu )?library general public license"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl ?v?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?v?2 1"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("gpl-3.0-or-later", "general public", rf"(?:gnu )?general public{V}3(?: 0)?{LATER}"),
    ("gpl-3.0", "general public", rf"(?:gnu )?general public{V}3(?: 0)?"),
    ("gpl-2.0-or-later", "general public", rf"(?:gnu )?general public{V}2(?: 0)?{LATER}"),
    ("gpl-2.0", "general public", rf"(?:gnu )?general public{V}2(?: 0)?"),
    ("gpl-1.0", "general public", rf"(?:gnu )?general public{V}1(?: 0)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl ?v?3(?: 0)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl ?v?2(?: 0)?"),
    ("gpl-classpath", "classpath exception", r"classpath exception"),
    ("gfdl-1.3", "free documentation", rf"gnu free documentation{V}1 3"),
    ("gfdl-1.2", "free documentation", rf"gnu free documentation{V}1 2"),
    ("gfdl", "free documentation", r"gnu free documentation license"),
    ("apache-2.0", "apache", r"apache(?: software)? license(?: version| v)? ?2(?: 0)?"),
    ("apache-2.0", "apache", r"apache 2(?: 0)?(?: license)?"),
    ("apache-1.1", "apache", r"apache(?: software)? license(?: version| v)? ?1 1"),
    ("apache-1.0", "apache", r"apache(?: software)? license(?: version| v)? ?1 0"),
    ("apache", "apache", r"apache(?: software)? license"),
    ("mit", "mit", r"mit(?: expat)? license"),
    ("mit", "mit", r"(?:licensed|released|distributed|available) under(?: the)?(?: terms of(?: the)?)? mit"),
    ("mit", "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit-0", "mit no", r"mit no attribution(?: license)?"),
    ("x11", "x11", r"x11 license"),
    ("isc", "isc", r"isc license"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose"),
    ("hpnd", "historical permission", r"historical permission notice and disclaimer"),
    ("0bsd", "bsd", r"(?:zero clause|0 clause|0) ?bsd(?: license)?"),
    ("bsd-4-clause", "bsd", r"(?:4 clause|four clause|original) bsd(?: license)?"),
    ("bsd-3-clause", "bsd", r"(?:3 clause|three clause|new|revised|modified) bsd(?: license)?"),
    ("bsd-3-clause", "bsd", r"bsd 3 clause(?: license)?"),
    ("bsd-2-clause", "bsd", r"(?:2 clause|two clause|simplified|freebsd) bsd(?: license)?"),
    ("bsd-2-clause", "bsd", r"bsd 2 clause(?: license)?"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", "endorse or promote", r"may be used to endorse or promote products derived from this software"),
    ("bsd", "bsd", r"bsd(?: style)? license"),
    ("mpl-2.0", "mozilla", r"mozilla public license(?: version| v)? ?2(?: 0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: version| v)? ?1 1"),
    ("mpl-1.0", "mozilla", r"mozilla public license(?: version| v)? ?1 0"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("mpl-2.0", "mpl", r"mpl ?v?2(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public license(?: version| v)? ?2(?: 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public license(?: version| v)? ?1(?: 0)?"),
    ("epl", "eclipse", r"eclipse public license"),
    ("edl-1.0", "eclipse", r"eclipse distribution license(?: version| v)? ?1(?: 0)?"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e(?: version| v)? ?1 2"),
    ("eupl", "european union", r"european union public licen[cs]e"),
    ("cddl-1.1", "common development", r"common development and distribution license(?: version| v)? ?1 1"),
    ("cddl-1.0", "common development", r"common development and distribution license(?: version| v)? ?1 0"),
    ("cddl", "common development", r"common development and distribution license"),
    ("cpl-1.0", "common public", r"common public license(?: version| v)? ?1(?: 0)?"),
    ("ipl-1.0", "ibm public", r"ibm public license"),
    ("apsl-2.0", "apple public", r"apple public source license(?: version| v)? ?2(?: 0)?"),
    ("apsl", "apple public", r"apple public source license"),
    ("artistic-2.0", "artistic", r"artistic license(?: version| v)? ?2(?: 0)?"),
    ("artistic", "artistic", r"(?:perl )?artistic license"),
    ("bsl-1.0", "boost", r"boost software license(?: version| v)?(?: 1 0)?"),
    ("busl-1.1", "business source", r"business source license(?: version| v)?(?: 1 1)?"),
    ("sspl-1.0", "server side", r"server side public license(?: version| v)?(?: 1)?"),
    ("elastic-2.0", "elastic", r"elastic license(?: version| v)? ?2(?: 0)?"),
    ("commons-clause", "commons clause", r"commons clause(?: license condition)?"),
    ("polyform-nc", "polyform", r"polyform noncommercial license"),
    ("polyform-sb", "polyform", r"polyform small business license"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("wtfpl", "you want to", r"do what the [^ ]+ you want to public license"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("zlib", "as is without", r"provided as is without any express or implied warranty"),
    ("libpng", "libpng", r"libpng license"),
    ("openssl", "openssl", r"openssl license"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("python-2.0", "python", r"python software foundation license(?: version 2)?"),
    ("php-3.01", "php", r"php license(?: version 3 01)?"),
    ("ruby", "ruby", r"ruby license"),
    ("vim", "vim", r"vim license"),
    ("tcl", "tcl", r"tcl tk license"),
    ("w3c", "w3c", r"w3c software (?:notice and )?license"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source license"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("osl-3.0", "open software", r"open software license(?: version| v)? ?3(?: 0)?"),
    ("afl-3.0", "academic free", r"academic free license(?: version| v)? ?3(?: 0)?"),
    ("ecl-2.0", "educational community", r"educational community license(?: version| v)? ?2(?: 0)?"),
    ("upl-1.0", "universal permissive", r"universal permissive license"),
    ("mulan-2.0", "mulan", r"mulan psl ?v?2"),
    ("cecill", "cecill", r"cecill(?: [bc])?(?: free software)? licen[cs]e"),
    ("lppl-1.3c", "latex project", r"latex project public license(?: version 1 3c?)?"),
    ("ofl-1.1", "open font", r"(?:sil )?open font license(?: version| v)?(?: 1 1)?"),
    ("odbl-1.0", "open database", r"open database licen[cs]e"),
    ("odc-by-1.0", "open data commons", r"open data commons attribution licen[cs]e"),
    ("pddl-1.0", "public domain dedication", r"(?:open data commons )?public domain dedication and licen[cs]e"),
    ("ogl-uk-3.0", "open government", r"open government licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("ogl", "open government", r"open government licen[cs]e"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", "creative commons", r"creative commons zero(?: v?1 0)?(?: universal)?"),
    ("openrail", "openrail", r"(?:bigscience |creativeml )?(?:bloom )?(?:open ?rail)(?: [ms])?(?: license)?"),
    ("llama", "llama", r"llama(?: [0-9])* community license(?: agreement)?"),
    ("gemma", "gemma", r"gemma terms of use"),
    ("public-domain", "public domain", r"(?:dedicated to|released into|in|into) the public domain"),
    ("no-derivatives", "derivative works", r"no derivative works? (?:is|are|may be) (?:allowed|permitted|made)"),
    ("non-commercial", "non commercial", r"(?:for )?non commercial (?:use|purposes) only"),
    ("non-commercial", "noncommercial", r"(?:for )?noncommercial (?:use|purposes) only"),
    ("research-only", "research", r"(?:for )?(?:academic|research)(?: and [a-z]+)? (?:use|purposes) only"),
    ("no-redistribution", "without", r"may not be (?:reproduced|copied|republished|redistributed)[a-z ]{0,60} without"),
    ("proprietary", "proprietary", r"proprietary and confidential"),
    ("proprietary", "unauthorized", r"unauthorized (?:copying|reproduction|use)[a-z ]{0,60} (?:is )?(?:strictly )?prohibited"),
    ("copyright", "copyright", r"copyright (?:c )?(?:19|20)[0-9]{2}(?: (?:19|20)[0-9]{2})?"),
]

#: Creative Commons conditions, as abbreviations and in words.
COMMONS = [
    ("by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s(?: works)?"),
    ("by-nc", "by nc", "attribution non ?commercial"),
    ("by-nd", "by nd", "attribution no ?deriv(?:ative)?s(?: works)?"),
    ("by-sa", "by sa", "attribution share ?alike"),
    ("by", "by", "attribution"),
]
COMMONS_VERSIONS = ("4.0", "3.0", "2.5", "2.0", "1.0")


def _commons() -> list[Rule]:
    out = []
    for kind, short, words in COMMONS:
        for version in COMMONS_VERSIONS:
            number, label = version.replace(".", " "), f"cc-{kind}-{version}"
            out.append(Rule(label, "cc by", rf"cc {short} {number}", 0.95))
            out.append(Rule(label, "creative commons", rf"creative commons {words}(?: license)? {number}", 0.95))
            out.append(Rule(label, "creativecommons", rf"creativecommons org licenses {short} {number}", 1.0))
        out.append(Rule(f"cc-{kind}", "creative commons", rf"creative commons {words}", 0.8))
        out.append(Rule(f"cc-{kind}", "cc by", f"cc {short}", 0.8))
    return out


def _tag(identifier: str) -> Rule:
    words = identifier.lower().replace("-", " ").replace(".", " ")
    return Rule(identifier.lower(), "spdx", rf"spdx license identifier {words}", 1.0)


#: In order of priority. Longer identifiers come before those they begin with.
RULES = [
    *(_tag(x) for x in sorted(SPDX, key=lambda x: (-len(x), x))),
    *_commons(),
    *(Rule(label, keyword, pattern, 0.8) for label, keyword, pattern in NAMED),
]
