"""Rules that recognise licenses in texts of plain words (a-z, digits and letters beyond
ASCII in small form, with one space between words)."""

from __future__ import annotations

from typing import NamedTuple

# label | a word that every match holds | name, as a regular expression. A name with
# capital letters is too common to count alone: it must be called a license.
LICENSES = r"""
mit | mit | MIT(?: x11| expat)?
mit-0 | mit | MIT (?:0|no attribution)
x11 | x11 | X11
isc | isc | ISC
isc | consortium | INTERNET systems consortium
apache-1 | apache | APACHE(?: software)?(?: license)?(?: version)? 1(?: [01])?
apache-2 | apache | APACHE(?: software)?(?: license)?(?: version| v)? v?2(?: 0)?
apache-2 | apache2 | APACHE2
apache | apache | APACHE(?: software(?: foundation)?)?
bsd-0 | bsd | (?:0|zero) clause bsd|bsd (?:0|zero) clause
bsd-0 | 0bsd | 0bsd
bsd-1 | bsd | bsd 1 clause|(?:1|one) clause bsd
bsd-2 | bsd | bsd 2 clause|(?:2|two) clause bsd|simplified bsd
bsd-2 | freebsd | FREEBSD
bsd-3 | bsd | bsd 3 clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd
bsd-4 | bsd | bsd 4 clause|(?:4|four) clause bsd|original bsd
bsd | bsd | BSD(?: style)?
gpl-1 | general | gnu general public license(?: version| v)? v?1(?: 0)?
gpl-2 | general | (?:gnu )?general public license(?: version| v)? v?2(?: 0)?
gpl-3 | general | (?:gnu )?general public license(?: version| v)? v?3(?: 0)?
gpl | general | gnu general public license
gpl-1 | gpl | (?:gnu )?gpl 1(?: 0)?(?: only| or later)?
gpl-2 | gpl | (?:gnu )?gpl(?: version| v)? 2(?: 0)?(?: only| or later)?
gpl-2 | gplv2 | (?:gnu )?gplv2
gpl-3 | gpl | (?:gnu )?gpl(?: version| v)? 3(?: 0)?(?: only| or later)?
gpl-3 | gplv3 | (?:gnu )?gplv3
gpl | gpl | gnu gpl
lgpl-2 | lesser | (?:gnu )?lesser general public license(?: version| v)? v?2(?: [01])?
lgpl-2 | library | gnu library general public license(?: version| v)? v?2(?: 0)?
lgpl-3 | lesser | (?:gnu )?lesser general public license(?: version| v)? v?3(?: 0)?
lgpl | lesser | (?:gnu )?lesser general public license
lgpl-2 | lgpl | (?:gnu )?lgpl(?: version| v)? 2(?: [01])?(?: only| or later)?
lgpl-3 | lgpl | (?:gnu )?lgpl(?: version| v)? 3(?: 0)?(?: only| or later)?
lgpl-3 | lgplv3 | (?:gnu )?lgplv3
lgpl | lgpl | (?:gnu )?lgpl
agpl-3 | affero | (?:gnu )?affero general public license(?: version| v)? v?3(?: 0)?
agpl | affero | (?:gnu )?affero general public license
agpl-3 | agpl | (?:gnu )?agpl(?: version| v)? 3(?: 0)?(?: only| or later)?
agpl-3 | agplv3 | (?:gnu )?agplv3
agpl | agpl | (?:gnu )?agpl
gfdl | documentation | gnu free documentation license
gfdl | gfdl | (?:gnu )?gfdl
cc-0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc-0 | commons | creative commons(?: cc)? zero
cc-by | cc | cc by(?: [1-4] [05])?
cc-by-sa | cc | cc by sa(?: [1-4] [05])?
cc-by-nd | cc | cc by nd(?: [1-4] [05])?
cc-by-nc | cc | cc by nc(?: [1-4] [05])?
cc-by-nc-sa | cc | cc by nc sa(?: [1-4] [05])?
cc-by-nc-nd | cc | cc by nc nd(?: [1-4] [05])?
cc-by | commons | creative commons attribution(?: [1-4] [05])?
cc-by-sa | commons | creative commons attribution share ?alike(?: [1-4] [05])?
cc-by-nd | commons | creative commons attribution no ?deriv(?:ative)?s(?: works)?(?: [1-4] [05])?
cc-by-nc | commons | creative commons attribution non ?commercial(?: [1-4] [05])?
cc-by-nc-sa | commons | creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?
cc-by-nc-nd | commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?(?: [1-4] [05])?
cc | commons | creative commons
mpl-1 | mozilla | mozilla public license(?: version| v)? v?1(?: [01])?
mpl-2 | mozilla | mozilla public license(?: version| v)? v?2(?: 0)?
mpl | mozilla | mozilla public license
mpl-2 | mpl | MPL(?: version| v)? 2(?: 0)?
epl-1 | eclipse | eclipse public license(?: version| v)? v?1(?: 0)?
epl-2 | eclipse | eclipse public license(?: version| v)? v?2(?: 0)?
epl | eclipse | eclipse public license
eupl | european | european union public licen[cs]e(?: [v1] ?[012]?)?
eupl | eupl | EUPL(?: v?1 [012])?
cddl | cddl | CDDL(?: 1 [01])?
cddl | development | common development and distribution license
cpl | common | common public license(?: version)?(?: 1 0)?
osl-3 | open | open software license(?: version)?(?: 3 0)?
afl-3 | academic | academic free license(?: version)?(?: 3 0)?
ecl-2 | educational | educational community license(?: version)?(?: 2 0)?
artistic-2 | artistic | ARTISTIC(?: license)?(?: version)? 2(?: 0)?
artistic | artistic | ARTISTIC
psf-2 | python | PYTHON software foundation
zlib | zlib | ZLIB(?: libpng)?
libpng | libpng | LIBPNG
bsl-1 | boost | BOOST(?: software)?(?: license)?(?: version)?(?: 1 0)?
busl-1 | business | business source license(?: version)?(?: 1 1)?
sspl-1 | side | server side public license(?: version)?(?: 1)?
elastic-2 | elastic | ELASTIC(?: license)?(?: version)?(?: 2 0)?
unlicense | unlicense | unlicense
wtfpl | wtfpl | WTFPL
ncsa | ncsa | NCSA|university of illinois ncsa open source
postgresql | postgresql | POSTGRESQL
openssl | openssl | OPENSSL
php-3 | php | PHP(?: version)? 3(?: 0?1)?
ruby | ruby | RUBY
vim | vim | VIM
w3c | w3c | W3C(?: software notice and)?
unicode | unicode | UNICODE(?: data files and software| dfs 201[56])?
ofl-1 | font | sil open font license(?: version)?(?: 1 [01])?
ofl-1 | ofl | OFL(?: 1 [01])?
odbl-1 | database | open (?:data commons open )?database license(?: v?1 0)?
odbl-1 | odbl | ODBL(?: 1 0)?
odc-by-1 | data | open data commons attribution license
pddl-1 | domain | open data commons public domain dedication and license
cdla-permissive | cdla | CDLA permissive(?: [12] 0)?
cdla-sharing | cdla | CDLA sharing(?: 1 0)?
etalab-2 | etalab | ETALAB(?: 2 0)?
etalab-2 | ouverte | licence ouverte(?: etalab)?(?: 2 0)?
ogl-3 | government | open government licence(?: v?[123](?: 0)?)?
dl-de-by-2 | datenlizenz | datenlizenz deutschland namensnennung(?: version)?(?: 2 0)?
openrail | openrail | OPENRAIL(?: m)?
"""

# label | a word that every match holds | a sentence from the license's own text or a notice.
NOTICES = r"""
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy
isc | permission | permission to use copy modify and or distribute this software for any purpose
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
gpl | redistribute | this program is free software you can redistribute it and or modify it
unlicense | unencumbered | this is free and unencumbered software released into the public domain
zlib | warranty | this software is provided as is without any express or implied warranty
public-domain | domain | (?:released|placed|dedicated|released in|is) (?:in|into|to) the public domain
public-domain | domain | public domain dedication
proprietary | reserved | all rights reserved
proprietary | reproduced | no part of this (?:publication|book|document|work) may be reproduced
proprietary | confidential | proprietary and confidential
proprietary | vorbehalten | alle rechte vorbehalten
proprietary | réservés | tous droits réservés
proprietary | reservados | todos los derechos reservados
"""

# Every match holds one of these; texts without them are not searched.
STEMS = ("licen", "lizenz", "spdx", "creative commons", " cc", "gpl", "gfdl", "agpl", "bsd", "affero", "domain",
         "hereby", "permission", "redistribut", "unencumbered", "warranty", "reserv", "vorbehalten", "réserv",
         "reproduc", "confidential")

_WORD = r"(?:licen[cs]e|licencia|lizenz|licenza)"
_GRANT = (r"(?:licen[cs]ed (?:for use )?(?:under|by|via) |under (?:the )?licen[cs]e |spdx license identifier |"
          r"sous (?:la )?licence |lizenziert unter (?:der )?|bajo (?:la )?licencia )"
          r"(?:the )?(?:terms (?:and conditions )?of (?:the )?)?")


class Rule(NamedTuple):
    """A match hides those within it whose ``priority`` is the same or a larger number."""
    number: int
    label: str
    keyword: str
    priority: int
    confidence: float
    pattern: str


def _entries(table: str) -> list[list[str]]:
    return [[part.strip() for part in line.split("|", 2)] for line in table.strip().splitlines()]


def license_rules() -> list[Rule]:
    """Ordered by priority: notices and grants, then names called a license, then names alone."""
    rules = [(1, 1.0, label, keyword, text) for label, keyword, text in _entries(NOTICES)]
    for label, keyword, name in _entries(LICENSES):
        any_name = f"(?:{name.lower()})"
        rules.append((1, 1.0, label, keyword, f"{_GRANT}{any_name}(?: {_WORD})?"))
        rules.append((2, 0.9, label, keyword, f"(?:{any_name} {_WORD}|{_WORD} {any_name})"))
        if name == name.lower():
            rules.append((3, 0.6, label, keyword, any_name))
    rules.sort(key=lambda rule: rule[0])
    return [Rule(number, label, keyword, priority, confidence, f"(?<= )(?:{text})(?= )")
            for number, (priority, confidence, label, keyword, text) in enumerate(rules)]
