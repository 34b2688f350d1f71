"""Signatures for detecting license statements.

Each pattern is a regular expression matched against normalized text: lowercase words joined by
single spaces, so "CC BY-NC 4.0" becomes "cc by nc 4 0". Patterns match whole words only. A
signature's keyword must appear in every match and acts as a prefilter: the pattern only runs on
texts that contain it. Labels follow SPDX.
"""

from typing import NamedTuple


class Signature(NamedTuple):
    """A pattern that identifies a license. When matches overlap, the higher `priority` wins."""

    label: str
    keyword: str
    pattern: str
    priority: int


# Priority levels, also used as confidence percentages.
MENTION = 40
NAME = 60
VERSION = 80
WORDING = 90
IDENTIFIER = 100

_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_OR_LATER = "or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
_FSF = "(?:as published by the free software foundation )?(?:either )?"
_GPL = f"(?:gnu )?general public {_LICENSE} {_FSF}{_VERSION_PREFIX}"
_LGPL = f"general public {_LICENSE} {_FSF}{_VERSION_PREFIX}"
_OF_THE_LICENSE = f"(?: of the {_LICENSE})?"
_CC = "creative commons attribution"
_CC_VERSION = "(?: [1-4] [05])?"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:atives|ative works|s)"
_SPDX = "spdx license identifier"

# The most common license families, in their standard spelling.
FAMILY_NAMES = (
    Signature("mit", "mit", "mit license", NAME),
    Signature("apache", "apache", "apache license", NAME),
    Signature("gpl", "general", "general public license", NAME),
)

_IDENTIFIERS = [
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0(?: only)?"),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX} gpl 2 0 or later"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX} gpl 3 0 or later"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1(?: only)?"),
    ("lgpl-2.1-or-later", "spdx", f"{_SPDX} lgpl 2 1 or later"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0(?: only)?"),
    ("lgpl-3.0-or-later", "spdx", f"{_SPDX} lgpl 3 0 or later"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0(?: only)?"),
    ("agpl-3.0-or-later", "spdx", f"{_SPDX} agpl 3 0 or later"),
    ("mit", "opensource", "opensource org licenses? mit(?: license)?"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0 txt"),
    ("unlicense", "unlicense", "unlicense org"),
    ("ofl-1.1", "sil", "scripts sil org ofl"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
]

_LICENSE_PHRASES = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "shall be included in all copies or substantial portions of the \\S+",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("isc", "fee", "distribute this software for any purpose with or without fee"),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "postgresql",
        "agreement",
        "without fee and without a written agreement is hereby granted",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd",
        "redistributions",
        "redistributions of source code must retain the above copyright",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the name of (?:\\S+ ){1,16}may be used to endorse",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
    (
        "bsl-1.0",
        "organization",
        "to any person or organization obtaining a copy of the software",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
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
        "includes software developed by the apache software foundation",
    ),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("php", "php", "this product includes php software freely available from"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "gpl",
        "received",
        f"should have received a copy of the gnu general public {_LICENSE}",
    ),
    ("lgpl", "gnu", f"a copy of the gnu (?:lesser|library) general public {_LICENSE}"),
    (
        "agpl",
        "received",
        f"received a copy of the gnu affero general public {_LICENSE}",
    ),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    ("fsfap", "royalty", "modification are permitted in any medium without royalty"),
    ("artistic", "perl", "under the same terms as (?:the )?perl(?: 5)?(?: itself)?"),
    ("cc0-1.0", "waived", "waived all copyright and related or neighbou?ring rights"),
    ("busl-1.1", "grant", "the licensor may make an additional use grant"),
    (
        "commons-clause",
        "sell",
        "the license does not grant to you the right to sell the software",
    ),
    ("gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
    (
        "us-government",
        "government",
        "is a work of the (?:u s|us|united states) government",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("proprietary", "reproduced", "no part of this \\S+ may be reproduced"),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:\\S+ ){1,8}is (?:strictly )?prohibited",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "no-training",
        "train",
        "(?:may|must|shall) not be used to train (?:\\S+ ){0,3}models?",
    ),
    ("no-training", "mining", "including (?:those |rights )?for text and data mining"),
]

_VERSIONS = [
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software |public )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    (
        "apache-2.0",
        "apache",
        f"(?:{_LICENSE}|under|under the) apache {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("gpl-1.0", "general", f"{_GPL}1(?: 0)?"),
    ("gpl-2.0", "general", f"{_GPL}2(?: 0)?"),
    ("gpl-3.0", "general", f"{_GPL}3(?: 0)?"),
    ("gpl-2.0-or-later", "general", f"{_GPL}2(?: 0)?{_OF_THE_LICENSE} {_OR_LATER}"),
    ("gpl-3.0-or-later", "general", f"{_GPL}3(?: 0)?{_OF_THE_LICENSE} {_OR_LATER}"),
    ("gpl-2.0", "general", f"version 2 of the gnu general public {_LICENSE}"),
    ("gpl-3.0", "general", f"version 3 of the gnu general public {_LICENSE}"),
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2.0-or-later", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}2(?: 0)? {_OR_LATER}"),
    ("gpl-3.0-or-later", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-3.0", "gplv3", "gplv3"),
    ("gpl-2.0-or-later", "gplv2", f"gplv2 {_OR_LATER}"),
    ("gpl-3.0-or-later", "gplv3", f"gplv3 {_OR_LATER}"),
    ("lgpl-2.0", "library", f"(?:gnu )?library {_LGPL}2(?: 0)?"),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser {_LGPL}2(?: 1)?"),
    ("lgpl-3.0", "lesser", f"(?:gnu )?lesser {_LGPL}3(?: 0)?"),
    (
        "lgpl-2.0-or-later",
        "library",
        f"(?:gnu )?library {_LGPL}2(?: 0)?{_OF_THE_LICENSE} {_OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "lesser",
        f"(?:gnu )?lesser {_LGPL}2(?: 1)?{_OF_THE_LICENSE} {_OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lesser",
        f"(?:gnu )?lesser {_LGPL}3(?: 0)?{_OF_THE_LICENSE} {_OR_LATER}",
    ),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lgpl", f"lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1", "lgplv2", "lgplv2(?: 1)?"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("agpl-1.0", "affero", f"affero {_LGPL}1(?: 0)?"),
    ("agpl-3.0", "affero", f"(?:gnu )?affero {_LGPL}3(?: 0)?"),
    (
        "agpl-3.0-or-later",
        "affero",
        f"(?:gnu )?affero {_LGPL}3(?: 0)?{_OF_THE_LICENSE} {_OR_LATER}",
    ),
    ("agpl-3.0", "agpl", f"agpl {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    (
        "gfdl-1.2",
        "documentation",
        f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation",
        f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
    ),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1(?: 0)?"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    ("cddl-1.0", "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("afl-3.0", "academic", f"academic free {_LICENSE} (?:afl )?{_VERSION_PREFIX}3 0"),
    ("osl-3.0", "software", f"open software {_LICENSE} (?:osl )?{_VERSION_PREFIX}3 0"),
    (
        "lppl-1.3",
        "latex",
        f"latex project public {_LICENSE} (?:either )?{_VERSION_PREFIX}1 3[a-c]?",
    ),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mit-0", "mit", f"mit (?:no attribution|0 {_LICENSE})"),
    ("0bsd", "bsd", "(?:bsd (?:zero|0) clause|(?:zero|0) clause bsd)"),
    ("bsd-2-clause", "bsd", "(?:bsd (?:two|2) clause|(?:two|2) clause bsd)"),
    ("bsd-3-clause", "bsd", "(?:bsd (?:three|3) clause|(?:three|3) clause bsd)"),
    ("bsd-4-clause", "bsd", "(?:bsd (?:four|4) clause|(?:four|4) clause bsd)"),
    ("bsd-2-clause", "bsd", f"simplified bsd {_LICENSE}"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-4-clause", "bsd", f"(?:original|old) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"clear bsd {_LICENSE}"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", "commons", "creative commons zero"),
    ("cc-by", "cc", f"cc by{_CC_VERSION}"),
    ("cc-by-sa", "cc", f"cc by sa{_CC_VERSION}"),
    ("cc-by-nd", "cc", f"cc by nd{_CC_VERSION}"),
    ("cc-by-nc", "cc", f"cc by nc{_CC_VERSION}"),
    ("cc-by-nc-sa", "cc", f"cc by nc sa{_CC_VERSION}"),
    ("cc-by-nc-nd", "cc", f"cc by nc nd{_CC_VERSION}"),
    ("cc-by", "commons", f"{_CC}{_CC_VERSION}"),
    ("cc-by-sa", "commons", f"{_CC} {_SA}{_CC_VERSION}"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}{_CC_VERSION}"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}{_CC_VERSION}"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}{_CC_VERSION}"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}{_CC_VERSION}"),
    ("cc-by", "namensnennung", "creative commons (?:lizenz )?namensnennung"),
    (
        "cc-by-nc",
        "namensnennung",
        "creative commons (?:lizenz )?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-sa",
        "namensnennung",
        "creative commons (?:lizenz )?namensnennung weitergabe unter",
    ),
    ("cc-by", "commons", "creative commons (?:atribución|reconocimiento|paternité)"),
    (
        "cc-by-nc",
        "commons",
        "creative commons (?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-sa",
        "commons",
        "creative commons (?:atribución|reconocimiento) compartir ?igual",
    ),
    ("cc-by-nc", "commerciale", f"{_CC} pas d[ ’]utilisation commerciale"),
    ("cc-by-sa", "partage", f"{_CC} partage dans les mêmes conditions"),
]

_NAMES = [
    ("mit", "mit", "mit (?:licence|licen[cs]ed|lizenz)"),
    ("mit", "mit", "(?:licence|licencia|licen[cs]ed under(?: the)?) mit(?! license)"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("0bsd", "0bsd", "0bsd"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("apache", "apache", f"apache (?:licence|lizenz|software {_LICENSE})"),
    ("gpl", "general", "general public licence"),
    ("gpl", "gpl", f"(?:gnu gpl|gpl {_LICENSE}d?)"),
    ("gpl", "gnu", "licence publique générale gnu"),
    ("gpl", "gnu", "licencia pública general (?:de )?gnu"),
    ("lgpl", "lesser", f"lesser (?:gnu )?general public {_LICENSE}"),
    ("lgpl", "library", f"library general public {_LICENSE}"),
    ("agpl", "affero", f"affero (?:gpl|general public {_LICENSE})"),
    ("gfdl", "documentation", f"gnu free documentation {_LICENSE}"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("cpl-1.0", "common", f"common public {_LICENSE}"),
    ("cpal-1.0", "attribution", f"common public attribution {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("cecill", "cecill", f"(?:cecill {_LICENSE}|licence cecill)"),
    ("artistic", "artistic", f"(?:perl|under the|terms of the) artistic {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {_LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf", "python", f"python software foundation {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document| notice and)? {_LICENSE}",
    ),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ofl-1.1", "font", f"open font {_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware", f"beerware {_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("odbl-1.0", "database", f"open database {_LICENSE}"),
    ("odc-by-1.0", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl-1.0", "dedication", f"public domain dedication and {_LICENSE}"),
    ("cdla", "agreement", f"community data {_LICENSE} agreement"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("lal", "art", f"(?:free art {_LICENSE}|licence art libre)"),
    ("opubl-1.0", "publication", f"open publication {_LICENSE}"),
    ("gutenberg", "gutenberg", f"project gutenberg (?:tm )?{_LICENSE}"),
    ("sspl-1.0", "server", f"server side public {_LICENSE}"),
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    ("polyform", "polyform", "polyform (?:noncommercial|shield|strict|small business)"),
    ("commons-clause", "commons", "commons clause"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "openrail", "openrail(?: m)?"),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[eéÉ]serv[eéÉ]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
]

_MENTIONS = [
    ("gpl", "gpl", "gpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("eupl", "eupl", "eupl"),
    ("cddl", "cddl", "cddl"),
    ("sspl-1.0", "sspl", "sspl"),
    ("odbl-1.0", "odbl", "odbl"),
    ("cc", "commons", "creative commons"),
    ("cc", "reserved", "some rights reserved"),
    ("public-domain", "domain", "(?:is|are) in the public domain"),
    ("public-domain", "gemeinfrei", "gemeinfrei"),
    ("copyright", "copyright", "copyright (?:c |© ?)?(?:19|20)\\d\\d"),
    ("copyright", "©", "© (?:19|20)\\d\\d"),
]

SIGNATURES = FAMILY_NAMES + tuple(
    Signature(*signature, priority)
    for priority, signatures in [
        (IDENTIFIER, _IDENTIFIERS),
        (WORDING, _LICENSE_PHRASES),
        (VERSION, _VERSIONS),
        (NAME, _NAMES),
        (MENTION, _MENTIONS),
    ]
    for signature in signatures
)
