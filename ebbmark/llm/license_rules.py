"""Signature rules for the licence scanner, highest priority first.

Each line has a label, a list of keywords (the text must contain at least one), and a regular expression matched
against the text's lowercased, space-separated words. Labels are lowercase SPDX identifiers without a trailing ".0".
Patterns support these macros: LICENSE matches either spelling, VERSION an optional "version" or "v", UNDER a grant
such as "released under the terms of the", and GAP up to twelve intervening words.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


_SHORTHANDS = {
    "LICENSE": "licen[cs]e",
    "VERSION ": "(?:version |ver |v ?)?",
    "UNDER": "(?:(?:licen[cs]ed|released|distributed|available|published|provided) )?"
    "under(?: the terms of)?(?: the| an?)?",
    " GAP": "(?: [^ ]+){0,12}?",
}

# SPDX tags and licence URLs.
_TAGS = """
mit             spdx              spdx license identifier mit
mit-0           spdx              spdx license identifier mit 0
apache-2        spdx              spdx license identifier apache 2 0
apache-2-llvm   llvm              (?:spdx license identifier )?apache(?: LICENSE)? VERSION 2 0 with llvm exceptions?
bsd-2-clause    spdx              spdx license identifier bsd 2 clause
bsd-3-clause    spdx              spdx license identifier bsd 3 clause
isc             spdx              spdx license identifier isc
zlib            spdx              spdx license identifier zlib
unlicense       spdx              spdx license identifier unlicense
gpl-2           spdx              spdx license identifier gpl 2 0(?: only)?
gpl-2-or-later  spdx              spdx license identifier gpl 2 0 or later
gpl-3           spdx              spdx license identifier gpl 3 0(?: only)?
gpl-3-or-later  spdx              spdx license identifier gpl 3 0 or later
lgpl-2.1        spdx              spdx license identifier lgpl 2 1
lgpl-3          spdx              spdx license identifier lgpl 3 0
agpl-3          spdx              spdx license identifier agpl 3 0
mpl-2           spdx              spdx license identifier mpl 2 0
epl-2           spdx              spdx license identifier epl 2 0
bsl-1           spdx              spdx license identifier bsl 1 0
cc0-1           spdx              spdx license identifier cc0 1 0
apache-2        apache            apache org licenses license 2 0
apache-1.1      apache            apache org licenses license 1 1
mit             opensource        opensource org licenses? mit(?: license)?
mit             mit               mit license org
bsd-2-clause    opensource        opensource org licenses? bsd 2 clause
bsd-3-clause    opensource        opensource org licenses? bsd 3 clause
isc             opensource        opensource org licenses? isc
gpl-2           gnu               gnu org licenses (?:old licenses )?gpl 2 0
gpl-3           gnu               gnu org licenses gpl 3 0
lgpl-2.1        gnu               gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3          gnu               gnu org licenses lgpl 3 0
agpl-3          gnu               gnu org licenses agpl(?: 3 0)?
gfdl            gnu               gnu org (?:licenses|copyleft) fdl
mpl-2           mozilla           mozilla org (?:en us )?mpl 2 0
epl-1           eclipse           eclipse org legal epl v10
epl-2           eclipse           eclipse org legal epl (?:2 0|v20)
bsl-1           boost             boost org license 1 0 txt
unlicense       unlicense         unlicense org
wtfpl           wtfpl             wtfpl net
ofl-1.1         sil               scripts sil org ofl
lppl            lppl              latex project org lppl
odbl-1          opendatacommons   opendatacommons org licenses odbl
odc-by-1        opendatacommons   opendatacommons org licenses by
pddl-1          opendatacommons   opendatacommons org licenses pddl
cc0-1           creativecommons   creativecommons org publicdomain zero
public-domain   creativecommons   creativecommons org publicdomain mark
cc-by           creativecommons   creativecommons org licenses by
cc-by-sa        creativecommons   creativecommons org licenses by sa
cc-by-nd        creativecommons   creativecommons org licenses by nd
cc-by-nc        creativecommons   creativecommons org licenses by nc
cc-by-nc-sa     creativecommons   creativecommons org licenses by nc sa
cc-by-nc-nd     creativecommons   creativecommons org licenses by (?:nc nd|nd nc)
ogl-uk          nationalarchives  nationalarchives gov uk doc open government licence
"""

# Excerpts from licence texts and their standard notices.
_WORDING = """
mit             hereby   permission is hereby granted free of charge to any person obtaining a copy of this software
mit             substantial       this permission notice shall be included in all copies or substantial portions
bsl-1           hereby            permission is hereby granted free of charge to any person or organization obtaining
ofl-1.1         hereby            permission is hereby granted free of charge to any person obtaining a copy of the font
unicode         unicode           to any person obtaining a copy of the unicode data files
isc             hereby   distribute this software for any purpose with or without fee is hereby granted provided
0bsd            hereby            distribute this software for any purpose with or without fee is hereby granted
postgresql      hereby            for any purpose without fee and without a written agreement is hereby granted
hpnd            hereby            its documentation for any purpose and without fee is hereby granted
bsd-4-clause    advertising       all advertising materials mentioning features or use of this software must display
bsd-3-clause    endorse           be used to endorse or promote products derived from this software
bsd             redistribution    redistribution and use in source and binary forms with or without modification
zlib            misrepresented    the origin of this software must not be misrepresented
zlib            plainly           altered source versions must be plainly marked as such
unlicense       unencumbered      free and unencumbered software released into the public domain
beerware        beer              you think this stuff is worth it you can buy me a beer
json            evil              the software shall be used for good not evil
blessing        blessing          in place of a legal notice here is a blessing
fsfap           royalty           are permitted in any medium without royalty provided the copyright notice
apache-2        asf               licensed to the apache software foundation asf under one or more contributor
mpl-2           mpl               if a copy of the mpl was not distributed with this file
mpl-2           incompatible      this source code form is incompatible with secondary licenses
cddl-1          cddl              include this cddl header in each file
gfdl            invariant         with no invariant sections no front cover texts
cc0-1           waived            has waived all copyright and related or neighbou?ring rights
cc0-1           dedicated         dedicated all copyright and related and neighbou?ring rights GAP public domain
artistic-perl   perl              under the same terms as perl(?: 5)? itself
ruby            ruby              under the same terms as ruby(?: itself)?
agpl-3          affero            (?:gnu )?affero general public LICENSE as published by GAP version 3
lgpl-3          lesser   (?:gnu )?lesser general public LICENSE as published by GAP version 3(?: GAP later version)?
lgpl-2.1        lesser   (?:gnu )?lesser general public LICENSE as published by GAP version 2 1(?: GAP later version)?
lgpl-2          library  (?:gnu )?library general public LICENSE as published by GAP version 2(?: GAP later version)?
gpl-3-or-later  gnu               gnu general public LICENSE as published by GAP version 3 GAP any later version
gpl-2-or-later  gnu               gnu general public LICENSE as published by GAP version 2 GAP any later version
gpl-3           gnu               gnu general public LICENSE as published by GAP version 3
gpl-2           gnu               gnu general public LICENSE as published by GAP version 2
"""

# Full licence names, and abbreviations that include a version or appear in a licence grant.
_NAMES = """
agpl-3          affero            (?:gnu )?affero (?:general public LICENSE|gpl)(?: agpl)? VERSION 3(?: 0)?
agpl-3          agpl,agplv3,agpl3 (?:gnu )?agpl ?VERSION 3(?: 0)?
lgpl-3          lesser            (?:gnu )?lesser (?:general public LICENSE|gpl)(?: lgpl)? VERSION 3(?: 0)?
lgpl-3          lgpl,lgplv3,lgpl3 (?:gnu )?lgpl ?VERSION 3(?: 0)?
lgpl-2.1        lesser            (?:gnu )?lesser (?:general public LICENSE|gpl)(?: lgpl)? VERSION 2 1
lgpl-2.1        lgpl,lgplv2,lgpl2 (?:gnu )?lgpl ?VERSION 2 1
lgpl-2          library           (?:gnu )?library general public LICENSE VERSION 2(?: 0)?
lgpl-2          lgpl,lgplv2,lgpl2 (?:gnu )?lgpl ?VERSION 2(?: 0)?
gpl-2-classpath classpath         (?:gnu )?(?:general public LICENSE |gpl ?)VERSION 2 GAP classpath exception
gpl-3-or-later  license,licence   (?:gnu )?general public LICENSE(?: gpl)? VERSION 3(?: 0)? or (?:any )?(?:later|newer)
gpl-3-or-later  gpl,gplv3,gpl3    (?:gnu )?gpl ?VERSION 3(?: 0)? or (?:any )?(?:later|newer)
gpl-2-or-later  license,licence   (?:gnu )?general public LICENSE(?: gpl)? VERSION 2(?: 0)? or (?:any )?(?:later|newer)
gpl-2-or-later  gpl,gplv2,gpl2    (?:gnu )?gpl ?VERSION 2(?: 0)? or (?:any )?(?:later|newer)
gpl-3           license,licence   (?:gnu )?general public LICENSE(?: gpl)? VERSION 3(?: 0)?
gpl-3           gnu               version 3 of the gnu general public LICENSE
gpl-3           gpl,gplv3,gpl3    (?:gnu )?gpl ?VERSION 3(?: 0)?
gpl-2           license,licence   (?:gnu )?general public LICENSE(?: gpl)? VERSION 2(?: 0)?
gpl-2           gnu               version 2 of the gnu general public LICENSE
gpl-2           gpl,gplv2,gpl2    (?:gnu )?gpl ?VERSION 2(?: 0)?
gpl-1           license,licence   (?:gnu )?general public LICENSE version 1
gfdl-1.3        gnu,gfdl          (?:gnu free documentation LICENSE|gfdl) VERSION 1 3
gfdl-1.2        gnu,gfdl          (?:gnu free documentation LICENSE|gfdl) VERSION 1 2
apache-2        apache            apache(?: software| public)? LICENSE VERSION 2(?: 0)?
apache-2        apache            apache VERSION 2(?: 0)? licen[cs]ed?
apache-2        apache            (?:UNDER|LICENSE) apache VERSION 2(?: 0)?
apache-1.1      apache            apache(?: software)? LICENSE VERSION 1 1
mit-0           mit               mit (?:no attribution|0 LICENSE)
mit             mit               UNDER mit(?: x11| expat)? LICENSE
mit             mit               (?:licen[cs]ed|released|distributed) under(?: the)? mit
mit             expat             expat LICENSE
x11             x11               x11 LICENSE
bsd-4-clause    bsd               (?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd LICENSE)(?: LICENSE)?
bsd-3-clause    bsd               (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: LICENSE)?
bsd-3-clause    bsd               (?:new|modified|revised) bsd LICENSE
bsd-2-clause    bsd               (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: LICENSE)?
bsd-2-clause    bsd,freebsd       (?:simplified bsd|freebsd) LICENSE
0bsd            bsd,0bsd          (?:0bsd|bsd zero clause|zero clause bsd)(?: LICENSE)?
isc             isc               isc licen[cs]ed?
mpl-2           mozilla           mozilla public LICENSE(?: mpl)? VERSION 2(?: 0)?
mpl-2           mpl,mplv2,mpl2    mpl ?VERSION 2(?: 0)?
mpl-1.1         mozilla,mpl       (?:mozilla public LICENSE|mpl) VERSION 1 1
epl-2           eclipse,epl       (?:eclipse public LICENSE|epl) VERSION 2 0
epl-1           eclipse,epl       (?:eclipse public LICENSE|epl) VERSION 1 0
edl-1           eclipse           eclipse distribution LICENSE
cddl-1.1        cddl              (?:common development and distribution LICENSE )?cddl VERSION 1 1
cddl-1          license,licence   common development and distribution LICENSE
cpl-1           license,licence   common public LICENSE
cpal-1          attribution       common public attribution LICENSE
eupl-1.2        eupl,european     (?:european union public LICENSE|eupl) VERSION 1 2
eupl-1.1        eupl,european     (?:european union public LICENSE|eupl) VERSION 1 1
artistic-2      artistic          artistic LICENSE VERSION 2(?: 0)?
artistic-1      artistic          artistic LICENSE VERSION 1(?: 0)?
bsl-1           boost             boost software LICENSE
busl-1.1        license,licence   business source LICENSE
sspl-1          license,licence   server side public LICENSE
elastic-2       elastic           elastic LICENSE VERSION 2(?: 0)?
commons-clause  commons           commons clause LICENSE condition
polyform-nc     polyform          polyform non ?commercial
polyform-shield polyform          polyform shield
afl-3           academic          academic free LICENSE
osl-3           license,licence   open software LICENSE VERSION 3(?: 0)?
ecl-2           educational       educational community LICENSE
ms-pl           microsoft         microsoft public LICENSE
ms-rl           microsoft         microsoft reciprocal LICENSE
apsl-2          apple             apple public source LICENSE
ipl-1           ibm               ibm public LICENSE
npl-1.1         netscape          netscape public LICENSE
qpl-1           license,licence   q public LICENSE
upl-1           permissive        universal permissive LICENSE
mulanpsl-2      mulan             mulan (?:psl|permissive software LICENSE) VERSION 2
blueoak-1       oak               blue oak model LICENSE
ncsa            ncsa              ncsa open source LICENSE
nasa-1.3        nasa              nasa open source agreement
psf-2           python,psf        (?:python software foundation|psf) LICENSE
php-3           php               php LICENSE VERSION 3(?: 01?)?
postgresql      postgresql        postgresql LICENSE
openssl         openssl           openssl LICENSE
openldap        openldap          openldap public LICENSE
sleepycat       sleepycat         sleepycat LICENSE
zpl-2           zope              zope public LICENSE
zlib            zlib              zlib(?: libpng)? LICENSE
vim             vim               vim LICENSE
w3c             w3c               w3c (?:software|document)(?: notice)?(?: and(?: document)?)? LICENSE
unicode         unicode           unicode(?: inc)? LICENSE
lppl            latex             latex project public LICENSE
ofl-1.1         font              (?:sil )?open font LICENSE
ubuntu-font-1   ubuntu            ubuntu font LICENSE
cecill-b        cecill            (?:licence )?cecill b
cecill-c        cecill            (?:licence )?cecill c
cecill          cecill            licence cecill|cecill (?:free software )?LICENSE
cern-ohl        cern              cern (?:ohl|open hardware LICENSE)
hippocratic     hippocratic       hippocratic LICENSE
openrail        openrail,rail     (?:creativeml |bigscience )?open ?rail(?: m)? LICENSE
unlicense       unlicense         (?:UNDER|the|LICENSE) unlicense
beerware        beerware,ware     beer ?ware LICENSE
odbl-1          license,licence   (?:open data commons )?open database LICENSE
odc-by-1        commons           open data commons attribution LICENSE
pddl-1          dedication        public domain dedication and LICENSE
cdla-permissive permissive        (?:community data LICENSE agreement|cdla) permissive
cdla-sharing    cdla,agreement    (?:community data LICENSE agreement|cdla) sharing
ogl-canada      canada            open government LICENSE canada
ogl-uk          license,licence   open government LICENSE
etalab-2        ouverte           licence ouverte
dl-de-by-2      datenlizenz       datenlizenz deutschland(?: [^ ]+)? namensnennung
dl-de-zero-2    datenlizenz       datenlizenz deutschland(?: [^ ]+)? zero
fal-1.3         art               free art LICENSE|licence art libre
cc-by-nc-sa     cc                cc by nc sa
cc-by-nc-nd     cc                cc by (?:nc nd|nd nc)
cc-by-nc        cc                cc by nc
cc-by-sa        cc                cc by sa
cc-by-nd        cc                cc by nd
cc-by           cc                cc by (?:[1-4] [05]|LICENSE)
cc-by-nc-sa     attribution       (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc-nd     attribution       (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives?)
cc-by-nc        attribution       (?:creative commons )?attribution non ?commercial
cc-by-sa        attribution       (?:creative commons )?attribution share ?alike
cc-by-nd        attribution       (?:creative commons )?attribution no ?deriv(?:s|atives?)
cc-by-nc        commerciale       (?:creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by-sa        partage           (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nd        modification      (?:creative commons )?attribution pas de modification
cc-by-nc        namensnennung     (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-sa        namensnennung     (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nd        namensnennung     (?:creative commons )?namensnennung keine ?bearbeitung(?:en)?
cc-by-nc        commons           creative commons (?:atribución|reconocimiento) no ?comercial
cc-by-sa        commons           creative commons (?:atribución|reconocimiento) compartir ?igual
cc-by-nd        commons           creative commons (?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?
cc-by           commons           creative commons (?:attribution|namensnennung|atribución|reconocimiento)
cc0-1           cc0               cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0-1           zero              (?:creative commons|cc) zero
"""

# Unversioned licence families, and statements that grant or reserve rights without naming a licence.
_HINTS = """
agpl            affero            (?:gnu )?affero (?:general public LICENSE|gpl)
agpl            agpl              (?:gnu )?agpl
lgpl            lesser,library    (?:gnu )?(?:lesser|library) general public LICENSE
lgpl            lgpl              (?:gnu )?lgpl
gpl             license,licence   (?:gnu )?general public LICENSE
gpl             gpl               gnu gpl|(?:UNDER|LICENSE) gpl|gpl licen[cs]ed?
gfdl            gnu,gfdl          gnu free documentation LICENSE|gfdl
apache          apache            apache(?: software)? licen[cs]ed?
mit             mit               mit (?:licen[cs]ed?|lizenz|style LICENSE)
mit             mit               (?:LICENSE|licencia|licenza) mit
bsd             bsd               bsd(?: style| like)? licen[cs]ed?
mpl             mozilla           mozilla public LICENSE
epl             eclipse           eclipse public LICENSE
eupl            eupl,european     european union public LICENSE|eupl
artistic        artistic          UNDER(?: perl)? artistic LICENSE
odbl-1          odbl              odbl
wtfpl           wtfpl             wtfpl
cc              commons           creative commons (?:LICENSE|lizenz)|(?:licence|licencia) creative commons
public-domain   domain            (?:released|placed|dedicated|put) (?:in|into|to) the public domain
public-domain   domain            this (?:work|file|code|software|text|image) is in the public domain
public-domain   gemeinfrei        (?:ist|sind) gemeinfrei
public-domain   domaine           (?:est|sont) dans le domaine public
public-domain   dominio           (?:es de|está en el) dominio público
non-commercial  commercial        for (?:personal (?:and |or )?)?non commercial (?:use|purposes) only
proprietary     proprietary       proprietary and confidential|confidential and proprietary
proprietary     prohibited        unauthori[sz]ed (?:copying|reproduction|distribution) GAP prohibited
proprietary     reproduced        no part of this (?:publication|book|work|document) may be reproduced
proprietary     agreement         end user LICENSE agreement
all-rights-reserved reserved      all rights reserved
all-rights-reserved vorbehalten   alle rechte vorbehalten
all-rights-reserved droits        tous droits réservés
all-rights-reserved reservados    todos los derechos reservados
all-rights-reserved riservati     tutti i diritti riservati
"""


def parse_rules(table: str, confidence: float) -> list[Rule]:
    """Parse a rule table in this module's format and expand its pattern macros."""
    rules = []
    for line in table.strip().splitlines():
        label, keywords, pattern = line.split(maxsplit=2)
        for shorthand, expansion in _SHORTHANDS.items():
            pattern = pattern.replace(shorthand, expansion)
        rules.append(Rule(label, tuple(keywords.split(",")), pattern, confidence))
    return rules


RULES = (
    *parse_rules(_TAGS, 1.0),
    *parse_rules(_WORDING, 0.95),
    *parse_rules(_NAMES, 0.9),
    *parse_rules(_HINTS, 0.6),
)
