"""License detection rules covering the names, URLs and text of public licenses.

Patterns match whole words in lower-cased text separated by single spaces, so "CC BY-NC 4.0" becomes
"cc by nc 4 0". Every match contains the rule's keyword, so the pattern only runs on texts with that word.
"""

from typing import NamedTuple

# Priorities, lowest first: license family, specific license, URL or license text, machine-readable tag.
MENTION, NAME, WORDING, TAG = 1, 2, 3, 4
CONFIDENCE = {MENTION: 0.5, NAME: 0.8, WORDING: 0.9, TAG: 1.0}


class Rule(NamedTuple):
    """A license detection rule. Matches of a `base` rule are counted and labelled even when suppressed."""

    label: str
    keyword: str
    pattern: str
    priority: int
    base: bool = False


_VERSION_PREFIX = "(version |ver |v ?)?"
_CC = "creative commons (attribution|by)"
_NC = "(non ?commercial|nc)"
_SA = "(share ?alike|sa)"
_ND = "(no ?deriv(s|atives?)( works)?|nd)"
_FSF = "as published by the free software foundation (either )?version"
_SPDX = "spdx license identifier"

_BASE_RULES = (
    ("mit", "mit", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "general", "general public license"),
)

_TAG_RULES = (
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0( only| or later)?"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0( only| or later)?"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1( only| or later)?"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0( only| or later)?"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0( only| or later)?"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    ("bsl-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("cc0-1.0", "spdx", f"{_SPDX} cc0 1 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("proprietary", "spdx", f"{_SPDX} (unlicensed|licenseref proprietary)"),
)

_WORDING_RULES = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "shall be included in all copies or substantial portions of the software",
    ),
    ("mit", "opensource", "opensource org licenses? mit( license)?"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    ("gpl", "gnu", "gnu org (licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu", "gnu org licenses (old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("gpl-2.0", "gnu", f"gnu general public license {_FSF} 2"),
    ("gpl-3.0", "gnu", f"gnu general public license {_FSF} 3"),
    (
        "gpl-3.0",
        "copyleft",
        "gnu general public license is a free copyleft license for software",
    ),
    ("lgpl", "gnu", "gnu org (licenses|copyleft) (lgpl|lesser)"),
    ("lgpl-2.1", "gnu", "gnu org licenses (old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("lgpl-2.0", "library", f"library general public license {_FSF} 2"),
    ("lgpl-2.1", "lesser", f"lesser general public license {_FSF} 2 1"),
    ("lgpl-3.0", "lesser", f"lesser general public license {_FSF} 3"),
    ("agpl-3.0", "agpl", "gnu org licenses agpl( 3 0)?"),
    ("agpl-3.0", "affero", f"affero general public license {_FSF} 3"),
    ("gfdl", "fdl", "gnu org (licenses|copyleft) fdl"),
    ("gfdl", "invariant", "with no invariant sections (with )?no front cover texts"),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions of source code must retain the (above )?copyright notice",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may (not )?be used to endorse or promote products derived from this",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "hereby",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsl-1.0",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining a copy",
    ),
    ("bsl-1.0", "boost", "boost org license 1 0 txt"),
    ("mpl-2.0", "mozilla", "mozilla org (en us )?mpl 2 0"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-2.0",
        "incompatible",
        "this source code form is incompatible with secondary licenses",
    ),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (2 0|v20)"),
    ("artistic", "perl", "under the same terms as perl itself"),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    ("unlicense", "unlicense", "unlicense org"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("ofl", "ofl", "scripts sil org ofl"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by (nc nd|nd nc)"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "proprietary",
        "unauthorized",
        "unauthorized copying of this file via any medium is strictly prohibited",
    ),
    (
        "all-rights-reserved",
        "reproduced",
        "no part of this (book|publication|work|document) may be reproduced",
    ),
    (
        "all-rights-reserved",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("no-ai-training", "mining", "including (those|rights) for text and data mining"),
    (
        "no-ai-training",
        "train",
        "may not be used to train (any )?(ai|artificial intelligence|machine learning)",
    ),
)

_NAME_RULES = (
    ("mit-0", "mit", "mit no attribution( license)?"),
    ("x11", "x11", "(mit )?x11 licen[cs]e"),
    ("apache-1.0", "apache", f"apache (software )?licen[cs]e {_VERSION_PREFIX}1 0"),
    ("apache-1.1", "apache", f"apache (software )?licen[cs]e {_VERSION_PREFIX}1 1"),
    ("apache-2.0", "apache", f"apache (software )?licen[cs]e {_VERSION_PREFIX}2( 0)?"),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2( 0)? licen[cs]ed?"),
    (
        "gpl-1.0",
        "general",
        f"(gnu )?general public licen[cs]e (gpl )?{_VERSION_PREFIX}1( 0)?",
    ),
    (
        "gpl-2.0",
        "general",
        f"(gnu )?general public licen[cs]e (gpl )?{_VERSION_PREFIX}2( 0)?",
    ),
    (
        "gpl-3.0",
        "general",
        f"(gnu )?general public licen[cs]e (gpl )?{_VERSION_PREFIX}3( 0)?",
    ),
    ("gpl-2.0", "gnu", "version 2 of the gnu general public licen[cs]e"),
    ("gpl-3.0", "gnu", "version 3 of the gnu general public licen[cs]e"),
    ("gpl-2.0", "gpl", f"(gnu )?gpl {_VERSION_PREFIX}2( 0)?"),
    ("gpl-3.0", "gpl", f"(gnu )?gpl {_VERSION_PREFIX}3( 0)?"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-3.0", "gplv3", "gplv3"),
    ("lgpl", "lesser", "(gnu )?lesser general public licen[cs]e"),
    ("lgpl", "library", "(gnu )?library general public licen[cs]e"),
    (
        "lgpl-2.0",
        "library",
        f"(gnu )?library general public licen[cs]e {_VERSION_PREFIX}2( 0)?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"(gnu )?lesser general public licen[cs]e (lgpl )?{_VERSION_PREFIX}2( [01])?",
    ),
    (
        "lgpl-3.0",
        "lesser",
        f"(gnu )?lesser general public licen[cs]e (lgpl )?{_VERSION_PREFIX}3( 0)?",
    ),
    ("lgpl-2.1", "lgpl", f"(gnu )?lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lgpl", f"(gnu )?lgpl {_VERSION_PREFIX}3( 0)?"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("agpl", "affero", "(gnu )?affero (general public licen[cs]e|gpl)"),
    (
        "agpl-3.0",
        "affero",
        f"(gnu )?affero (general public licen[cs]e|gpl) (agpl )?{_VERSION_PREFIX}3( 0)?",
    ),
    ("agpl-3.0", "agpl", f"(gnu )?agpl {_VERSION_PREFIX}3( 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("gfdl-1.2", "gnu", f"gnu free documentation licen[cs]e {_VERSION_PREFIX}1 2"),
    ("gfdl-1.3", "gnu", f"gnu free documentation licen[cs]e {_VERSION_PREFIX}1 3"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("0bsd", "bsd", "(bsd zero clause|zero clause bsd)( licen[cs]e)?"),
    ("bsd-2-clause", "bsd", "(bsd (2|two) clause|(2|two) clause bsd)( licen[cs]e)?"),
    ("bsd-2-clause", "bsd", "simplified bsd licen[cs]e"),
    ("bsd-2-clause", "freebsd", "freebsd licen[cs]e"),
    (
        "bsd-3-clause",
        "bsd",
        "(bsd (3|three) clause|(3|three) clause bsd)( licen[cs]e)?",
    ),
    ("bsd-3-clause", "bsd", "(new|modified|revised) bsd licen[cs]e"),
    ("bsd-3-clause-clear", "bsd", "(clear bsd|bsd 3 clause clear) licen[cs]e"),
    (
        "bsd-4-clause",
        "bsd",
        "(bsd (4|four) clause|(4|four) clause bsd|original bsd licen[cs]e)",
    ),
    ("mpl-1.0", "mozilla", f"mozilla public licen[cs]e {_VERSION_PREFIX}1 0"),
    ("mpl-1.1", "mozilla", f"mozilla public licen[cs]e {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public licen[cs]e {_VERSION_PREFIX}2( 0)?"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    ("epl-1.0", "eclipse", f"eclipse public licen[cs]e {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse", f"eclipse public licen[cs]e {_VERSION_PREFIX}2 0"),
    ("epl-1.0", "epl", f"epl {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "epl", f"epl {_VERSION_PREFIX}2 0"),
    ("cddl-1.0", "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    ("artistic-1.0", "artistic", f"artistic licen[cs]e {_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic licen[cs]e {_VERSION_PREFIX}2 0"),
    ("afl-2.1", "academic", f"academic free licen[cs]e {_VERSION_PREFIX}2 1"),
    ("afl-3.0", "academic", f"academic free licen[cs]e {_VERSION_PREFIX}3 0"),
    ("osl-3.0", "osl", f"osl {_VERSION_PREFIX}3 0"),
    ("ofl-1.1", "font", f"(sil )?open font licen[cs]e {_VERSION_PREFIX}1 1"),
    (
        "ecl-2.0",
        "educational",
        f"educational community licen[cs]e {_VERSION_PREFIX}2 0",
    ),
    ("cecill-2.1", "cecill", f"cecill {_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b( licen[cs]e)?"),
    ("cecill-c", "cecill", "cecill c( licen[cs]e)?"),
    ("bsl-1.0", "boost", f"boost software licen[cs]e( {_VERSION_PREFIX}1 0)?"),
    ("busl-1.1", "business", f"business source licen[cs]e( {_VERSION_PREFIX}1 1)?"),
    ("elastic-2.0", "elastic", f"elastic licen[cs]e {_VERSION_PREFIX}2( 0)?"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (psl|permissive software licen[cs]e) {_VERSION_PREFIX}2",
    ),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial( licen[cs]e)?"),
    ("polyform-small-business", "polyform", "polyform small business( licen[cs]e)?"),
    ("cdla-permissive", "cdla", "cdla permissive"),
    ("cdla-sharing", "cdla", "cdla sharing"),
    ("ogl-canada", "canada", "open government licence canada"),
    ("ogl-uk", "licence", f"open government licence {_VERSION_PREFIX}[123] 0"),
    ("cc-by", "commons", _CC),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    ("cc-by", "cc", "cc by ([1-4] [05]|licen[cs]ed?)"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc0-1.0", "cc0", "cc0( 1 0)?( universal)?( public domain dedication)?"),
    ("cc0-1.0", "commons", "creative commons (zero|cc0)"),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by-sa",
        "namensnennung",
        "(creative commons )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        "(creative commons )?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-sa",
        "partage",
        "(creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "(creative commons )?attribution pas d[ ’]utilisation commerciale",
    ),
    ("cc-by", "commons", "creative commons (atribución|reconocimiento)"),
    (
        "cc-by-sa",
        "commons",
        "creative commons (atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nc",
        "commons",
        "creative commons (atribución|reconocimiento) no ?comercial",
    ),
)

_MENTION_RULES = (
    ("mit", "mit", "mit (licence|licensed|style licen[cs]e)"),
    ("mit", "mit", "(sous licence|licencia) mit"),
    ("mit", "lizenz", "der mit lizenz"),
    ("mit", "expat", "expat licen[cs]e"),
    ("apache", "apache", "apache (licence|licensed|lizenz|software licen[cs]e)"),
    ("apache", "apache", "(sous licence|licencia) apache"),
    ("gpl", "gpl", "(gnu gpl|gpl (licen[cs]ed?|lizenz)|under the gpl)"),
    ("gpl", "gnu", "gnu (general public licence|public licen[cs]e)"),
    ("gpl", "gnu", "(licence publique générale|licencia pública general( de)?) gnu"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "gnu", "gnu (free documentation licen[cs]e|fdl)"),
    ("gfdl", "gfdl", "gfdl"),
    ("bsd", "bsd", "bsd (style |like )?licen[cs]ed?"),
    ("isc", "isc", "isc licen[cs]ed?"),
    ("zlib", "zlib", "zlib (libpng )?licen[cs]e"),
    ("mpl", "mozilla", "mozilla public licen[cs]e"),
    ("npl", "netscape", "netscape public licen[cs]e"),
    ("epl", "eclipse", "eclipse public licen[cs]e"),
    ("edl", "eclipse", "eclipse distribution licen[cs]e"),
    ("cpl", "license", "common public license"),
    ("cpal", "attribution", "common public attribution licen[cs]e"),
    ("ipl", "ibm", "ibm public licen[cs]e"),
    ("cddl", "license", "common development and distribution license"),
    ("eupl", "european", "european union public licen[cs]e"),
    ("eupl", "eupl", "eupl"),
    ("cecill", "cecill", "cecill"),
    ("artistic", "artistic", "(perl|clarified) artistic licen[cs]e"),
    ("afl", "academic", "academic free licen[cs]e"),
    ("osl", "license", "open software license"),
    ("ms-pl", "microsoft", "microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[cs]e"),
    ("apsl", "apple", "apple public source licen[cs]e"),
    ("rpl", "reciprocal", "reciprocal public licen[cs]e"),
    ("qpl", "license", "q public license"),
    ("upl", "permissive", "universal permissive licen[cs]e"),
    ("ncsa", "ncsa", "ncsa open source licen[cs]e"),
    ("psf", "python", "python software foundation licen[cs]e"),
    ("php", "php", "the php licen[cs]e"),
    ("ruby", "ruby", "ruby (s )?licen[cs]e"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("openssl", "openssl", "openssl licen[cs]e"),
    ("openldap", "openldap", "openldap public licen[cs]e"),
    ("zpl", "zope", "zope public licen[cs]e"),
    ("lppl", "latex", "latex project public licen[cs]e"),
    ("vim", "vim", "vim licen[cs]e"),
    ("sleepycat", "sleepycat", "sleepycat licen[cs]e"),
    ("unicode", "unicode", "unicode (inc )?licen[cs]e( agreement)?"),
    ("w3c", "w3c", "w3c (software |document )(and document )?(notice and )?licen[cs]e"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("blueoak", "oak", "blue oak model licen[cs]e"),
    ("sspl", "license", "server side public license"),
    ("sspl", "sspl", "sspl"),
    ("commons-clause", "commons", "commons clause"),
    ("hippocratic", "hippocratic", "hippocratic licen[cs]e"),
    ("openrail", "openrail", "openrail"),
    ("ofl", "font", "open font licen[cs]e"),
    ("odbl", "database", "open database licen[cs]e"),
    ("odbl", "odbl", "odbl"),
    ("odc-by", "commons", "open data commons attribution licen[cs]e"),
    ("pddl", "dedication", "public domain dedication and licen[cs]e"),
    ("ogl", "licence", "open government licence"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("free-art", "art", "(free art licen[cs]e|licence art libre)"),
    ("creative-commons", "commons", "creative commons"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "ware", "the beer ware licen[cs]e"),
    (
        "public-domain",
        "domain",
        "(released|placed|dedicated) (in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (work|file|code|image|text) is in the public domain",
    ),
    ("public-domain", "gemeinfrei", "ist gemeinfrei"),
    (
        "proprietary",
        "proprietary",
        "(proprietary and confidential|confidential and proprietary)",
    ),
    ("proprietary", "agreement", "end user licen[cs]e agreement"),
    (
        "non-commercial",
        "commercial",
        "for (personal (and )?)?non commercial (use|purposes) only",
    ),
    ("research-only", "research", "for (academic )?research (use|purposes) only"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[éÉe]serv[éÉe]s"),
    ("all-rights-reserved", "reservados", "todos los derechos reservados"),
    ("all-rights-reserved", "reservados", "todos os direitos reservados"),
    ("all-rights-reserved", "riservati", "tutti i diritti (sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
)

RULES = (
    *(Rule(*rule, TAG) for rule in _TAG_RULES),
    *(Rule(*rule, WORDING) for rule in _WORDING_RULES),
    *(Rule(*rule, NAME) for rule in _NAME_RULES),
    *(Rule(*rule, MENTION, base=True) for rule in _BASE_RULES),
    *(Rule(*rule, MENTION) for rule in _MENTION_RULES),
)
