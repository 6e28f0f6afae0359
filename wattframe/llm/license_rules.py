"""Signature rules for license texts, notices and references.

Rules are matched against a text's words in lower case with one space between
them and around them.  Each is ``(label, keyword, pattern, weight)``: the keyword
must occur in the text for the pattern to be tried, the weight says how strong
the evidence is.  Earlier rules take priority where spans are equal.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    weight: float


#: Phrases that name a license outright.
PHRASES = [
    Rule("mit", " mit ", " under the mit license(?= )", 0.9),
    Rule("apache-2", " apache ", " apache license version 2(?= )", 0.9),
    Rule("cc-by-nc", " cc ", " cc by nc(?= )", 0.9),
]

#: Sentences found only in the text or the standard notice of one license.
TEXTS = [
    Rule("mit", " permission is hereby granted ", " permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files(?= )", 1.0),
    Rule("isc", " permission to use ", " permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted(?= )", 1.0),
    Rule("0bsd", " zero clause bsd ", " zero clause bsd(?: license)?(?= )", 0.9),
    Rule("bsd", " redistribution and use ", " redistribution and use in source and binary forms with or without modification are permitted(?= )", 1.0),
    Rule("bsd-3-clause", " endorse or promote ", " neither the name of (?:[^ ]+ ){1,12}may be used to endorse or promote products(?= )", 1.0),
    Rule("apache-2", " apache ", " licensed under the apache license version 2 0 the license you may not use this file except in compliance(?= )", 1.0),
    Rule("gpl", " free software ", " this program is free software you can redistribute it and or modify it under the terms of the gnu general public license(?= )", 1.0),
    Rule("lgpl", " free software ", " this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license(?= )", 1.0),
    Rule("agpl", " affero ", " under the terms of the gnu affero general public license(?= )", 1.0),
    Rule("mpl-2", " mozilla ", " this source code form is subject to the terms of the mozilla public license v 2 0(?= )", 1.0),
    Rule("epl", " eclipse ", " this program and the accompanying materials are made available under the terms of the eclipse public license(?= )", 1.0),
    Rule("unlicense", " public domain ", " this is free and unencumbered software released into the public domain(?= )", 1.0),
    Rule("zlib", " as is ", " this software is provided as is without any express or implied warranty in no event will the authors be held liable(?= )", 1.0),
    Rule("boost-1", " boost ", " distributed under the boost software license version 1 0(?= )", 1.0),
    Rule("wtfpl", " do what the ", " do what the fuck you want to(?: public license)?(?= )", 1.0),
    Rule("cc0", " cc0 ", " cc0 1 0 universal(?= )", 1.0),
    Rule("cc-by", " creative commons ", " this work is licensed under (?:a|the) creative commons attribution(?: [34] 0)? (?:international |unported )?license(?= )", 1.0),
    Rule("all-rights-reserved", " all rights reserved ", " all rights reserved(?= )", 0.4),
    Rule("proprietary", " confidential ", " (?:proprietary and confidential|confidential and proprietary)(?= )", 0.6),
    Rule("public-domain", " public domain ", " (?:released|dedicated|placed) (?:in|in to|into|to) the public domain(?= )", 0.8),
]

#: Families of licenses: label, the word that must occur, how prose names it, its
#: short identifier as words, and its versions.
FAMILIES = [
    ("mit", " mit ", "(?:mit|expat)", "mit", ()),
    ("apache", " apache ", "apache(?: software)?", "apache", ("1 0", "1 1", "2 0", "2")),
    ("gpl", " general public ", "gnu general public", "gpl", ("1", "2", "3", "2 0", "3 0")),
    ("gpl", " gpl ", "(?:gnu )?gpl", "gnu gpl", ("1", "2", "3", "2 0", "3 0")),
    ("lgpl", " general public ", "gnu (?:lesser|library) general public", "gnu lgpl", ("2", "2 1", "3", "2 0", "3 0")),
    ("lgpl", " lgpl ", "(?:gnu )?lgpl", "lgpl", ("2", "2 1", "3", "2 0", "3 0")),
    ("agpl", " affero ", "(?:gnu )?affero general public", "gnu agpl", ("1", "3", "1 0", "3 0")),
    ("agpl", " agpl ", "(?:gnu )?agpl", "agpl", ("1", "3", "1 0", "3 0")),
    ("mpl", " mozilla ", "mozilla public", "mpl", ("1 0", "1 1", "2 0")),
    ("epl", " eclipse ", "eclipse public", "epl", ("1 0", "2 0")),
    ("eupl", " european union ", "european union public", "eupl", ("1 0", "1 1", "1 2")),
    ("cddl", " common development ", "common development and distribution", "cddl", ("1 0", "1 1")),
    ("cpl", " common public ", "common public", "cpl", ("1 0",)),
    ("bsd", " bsd ", "(?:(?:new|modified|simplified|revised) )?bsd", "bsd", ("2 clause", "3 clause", "4 clause")),
    ("isc", " isc ", "isc", "isc", ()),
    ("zlib", " zlib ", "zlib(?: libpng)?", "zlib", ()),
    ("boost", " boost ", "boost software", "bsl", ("1 0",)),
    ("artistic", " artistic ", "(?:perl )?artistic", "artistic", ("1 0", "2 0")),
    ("python", " python ", "python software foundation", "psf", ("2", "2 0")),
    ("php", " php ", "php", "php", ("3 0", "3 01")),
    ("ruby", " ruby ", "ruby", "ruby", ()),
    ("openssl", " openssl ", "openssl", "openssl", ()),
    ("postgresql", " postgresql ", "postgresql", "postgresql", ()),
    ("ofl", " open font ", "(?:sil )?open font", "ofl", ("1 0", "1 1")),
    ("odbl", " open database ", "open (?:data commons open )?database", "odbl", ("1 0",)),
    ("gfdl", " free documentation ", "gnu free documentation", "gfdl", ("1 1", "1 2", "1 3")),
    ("ms-pl", " microsoft ", "microsoft public", "ms pl", ()),
    ("ms-rl", " microsoft ", "microsoft reciprocal", "ms rl", ()),
    ("unlicense", " unlicense ", "(?:the )?unlicense", "unlicense", ()),
    ("wtfpl", " wtfpl ", "wtfpl", "wtfpl", ("2",)),
    ("cc0", " cc0 ", "cc0", "cc0", ("1 0",)),
]

#: Creative Commons elements beside attribution, as prose and as identifier.
COMMONS = [
    ("cc-by-nc-sa", "non ?commercial share ?alike", "nc sa"),
    ("cc-by-nc-nd", "non ?commercial no ?deriv(?:ative|atives|s)", "nc nd"),
    ("cc-by-nc", "non ?commercial", "nc"),
    ("cc-by-sa", "share ?alike", "sa"),
    ("cc-by-nd", "no ?deriv(?:ative|atives|s)", "nd"),
    ("cc-by", "", ""),
]


def _versioned(label: str, version: str) -> str:
    return f"{label}-{version.removesuffix(' 0').removesuffix(' clause').replace(' ', '.')}"


def _family(label: str, keyword: str, prose: str, short: str, versions: tuple[str, ...]) -> list[Rule]:
    rules = []
    for v in (*sorted(versions, key=len, reverse=True), ""):
        own = _versioned(label, v) if v else label
        number = f" (?:version |v )?{v}" if v else ""
        before = f"{v} " if v.endswith("clause") else ""
        rules.append(Rule(own, " spdx ", f" spdx license identifier {short}{' ' + v if v else ''}(?: only| or later)?(?= )", 1.0))
        rules.append(Rule(own, keyword, f" (?:licensed|released|distributed|published|available|made available) under (?:the |an? )?(?:terms of the )?{before}{prose} licen[sc]e{'' if before else number}(?= )", 0.9))
        rules.append(Rule(own, keyword, f" {before}{prose} licen[sc]e{'' if before else number}(?= )", 0.6))
    return rules


def _commons() -> list[Rule]:
    rules = []
    for label, prose, short in COMMONS:
        tail = f" {short}" if short else ""
        long = f" {prose}" if prose else ""
        for v in ("4 0", "3 0", "2 5", "2 0", ""):
            own, number = (f"{label}-{v.replace(' ', '.')}" if v else label), f" {v}" if v else ""
            rules.append(Rule(own, " spdx ", f" spdx license identifier cc by{tail}{number}(?= )", 1.0))
            rules.append(Rule(own, " cc ", f" cc by{tail}{number}(?= )", 0.8))
            rules.append(Rule(own, " creative commons ", f" creative commons attribution{long}{number}(?: international| unported| generic)?(?: public)?(?: licen[sc]e)?(?= )", 0.8))
    return rules


def all_rules() -> list[Rule]:
    """Every rule in order of priority."""
    return [*PHRASES, *TEXTS, *_commons(), *(r for family in FAMILIES for r in _family(*family))]
