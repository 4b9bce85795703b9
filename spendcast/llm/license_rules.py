"""Signature rules that ``licenses`` uses to detect licenses by their tags, URLs, names and distinctive sentences.

A pattern is a regex over normalized text: whole lowercase words separated by single spaces, without punctuation, so
"CC BY-SA 4.0" becomes ``cc by sa 4 0``. An underscore is a wildcard for any one word. A rule runs only on texts
that contain one of its keywords, so every match of its pattern must include one of them as a whole word.

Labels are lowercase SPDX identifiers, with the version omitted when a signature does not specify it. Terms that have
no identifier get a descriptive label, such as ``reserved`` or ``no-ai-training``.
"""

from typing import NamedTuple


class RuleKind(NamedTuple):
    """A rule category. The higher ``priority`` wins an overlap; ``confidence`` is how likely a match states terms."""

    name: str
    priority: int
    confidence: float


class Rule(NamedTuple):
    """A detection rule. A rule without a label is never reported and only suppresses other matches."""

    kind: RuleKind
    label: str | None
    keywords: str
    pattern: str


DENIAL = RuleKind("denial", 6, 0.0)
TAG = RuleKind("tag", 5, 1.0)
TEXT = RuleKind("text", 4, 0.95)
LINK = RuleKind("link", 3, 0.9)
NAME = RuleKind("name", 2, 0.8)
HINT = RuleKind("hint", 1, 0.5)
PHRASE = RuleKind("phrase", 0, 0.5)

# Phrases that are reported at every occurrence, mapped to their labels.
KEY_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Regex fragments shared across signatures.
_LICENSE = "licen[sc]e"
_VERSION = "(version |ver |v ?)?"
_UNDER = "(licen[sc]ed|released|distributed|published|available|provided) under (the terms of )?(the |an? )?"
_FSF = "as published by the free software foundation (either )?"
_LATER = f"(of the {_LICENSE} )?or (at your option )?(any )?later( version)?"
_GPL = f"(gnu )?general public {_LICENSE}"
_LGPL = f"(gnu )?(lesser|library) general public {_LICENSE}"
_AGPL = f"(gnu )?affero general public {_LICENSE}"
_GFDL = f"(gnu )?free documentation {_LICENSE}"
_SPDX = "spdx license identifier"
_CC = f"creative commons ({_LICENSE} )?attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(s|atives|ative works)"
_CC_SITE = "creativecommons org licenses"
_GNU_SITE = "gnu org (licenses|copyleft) (old licenses )?"
_OSI_SITE = "opensource org licenses?"
_LICENSE_WORDS = "license licence licensed licenced"
_FAMILY = f"([al]?gpl(v?[23])?|((lesser|affero) )?general public {_LICENSE}|mit|bsd|apache|cc by|creative commons)"

# False positives: phrases that look like license statements but are not.
_DENIALS = [
    (
        None,
        "licensed licenced released distributed",
        f"(not|never|no longer) (licen[sc]ed|released|distributed) "
        f"under (the |an? )?(gnu )?{_FAMILY}",
    ),
    (None, "compatible incompatible", f"(in)?compatible with (the )?(gnu )?{_FAMILY}"),
    (None, "domain", "(not|never|no longer) (yet )?(in|part of) the public domain"),
    (None, "domain", "public domain (names?|registry|registrars?|suffix(es)?)"),
    (
        None,
        "affero",
        f"(use with|licensed under version 3 of|special requirements of) the {_AGPL} "
        "(notwithstanding|into a single|section 13)",
    ),
    (None, "instead", f"(use|covered by) the {_LGPL} instead"),
    (
        None,
        "secondary",
        f"secondary license means either the {_GPL} version 2 0 the {_LGPL} version 2 1 the {_AGPL}",
    ),
    (None, "cc", "cc by (e ?mail|mail|fax|post|default|mistake|accident)"),
]

# Machine-readable declarations in source files and package metadata.
_TAGS = [
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    ("bsl-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("cc0-1.0", "spdx", f"{_SPDX} cc0 1 0"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX} gpl 2 0 or later"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0( only)?"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX} gpl 3 0 or later"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0( only)?"),
    ("lgpl-2.1-or-later", "spdx", f"{_SPDX} lgpl 2 1 or later"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1( only)?"),
    ("lgpl-3.0-or-later", "spdx", f"{_SPDX} lgpl 3 0 or later"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0( only)?"),
    ("agpl-3.0-or-later", "spdx", f"{_SPDX} agpl 3 0 or later"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0( only)?"),
    ("mit", "osi", "license osi approved mit license"),
    ("bsd", "osi", "license osi approved bsd license"),
    ("apache", "osi", "license osi approved apache software license"),
    ("proprietary", "proprietary", "license other proprietary license"),
    ("proprietary", "unlicensed", "license unlicensed"),
    ("gpl-2.0", "module", "module license gpl( v2)?"),
    ("no-ai-training", "noai noimageai", "robots (content )?(_ ){0,3}no(image)?ai"),
    ("no-ai-training", "tdm", "tdm reservation (content )?1"),
]

# Sentences from the license texts and their standard notices.
_TEXTS = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that the above copyright",
    ),
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "hpnd",
        "supporting",
        "copyright notice and this permission notice appear in supporting documentation",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-2-clause",
        "materials",
        "other materials provided with the distribution this software is provided",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the names? of (_ ){1,20}may be used to endorse or promote products",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "the names? of (_ ){1,12}may not be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "mentioning",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "apache-2.0",
        "apache",
        "licensed under the apache license version 2 0 the license you may not use this file",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor license",
    ),
    (
        "apache-1.1",
        "apache",
        "products derived from this software may not be called apache",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented you must not claim",
    ),
    (
        "bsl-1.0",
        "accompanying",
        "any person or organization obtaining a copy of the software and accompanying",
    ),
    (
        "postgresql",
        "hereby",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "psf-2.0",
        "psf",
        "this license agreement is between the python software foundation psf",
    ),
    (
        "openssl",
        "openssl",
        "includes software developed by the openssl project for use in the openssl toolkit",
    ),
    (
        "unicode",
        "unicode",
        "obtaining a copy of (the )?unicode data files and any associated documentation",
    ),
    (
        "ofl-1.1",
        "font",
        "obtaining a copy of the font software to use study copy merge embed",
    ),
    (
        "fsfap",
        "royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    (
        "fsful",
        "unlimited",
        "the free software foundation gives unlimited permission to copy",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "cc0-1.0",
        "dedicated",
        "dedicated all copyright and related and neighbou?ring rights to this (software|work)",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("beerware", "beer", "you think this stuff is worth it you can buy (me|us) a beer"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("gpl-1.0-or-later", "foundation", f"{_GPL} {_FSF}version 1 {_LATER}"),
    ("gpl-2.0-or-later", "foundation", f"{_GPL} {_FSF}version 2 {_LATER}"),
    ("gpl-3.0-or-later", "foundation", f"{_GPL} {_FSF}version 3 {_LATER}"),
    ("gpl-2.0", "foundation", f"{_GPL} {_FSF}version 2"),
    ("gpl-3.0", "foundation", f"{_GPL} {_FSF}version 3"),
    ("lgpl-2.0-or-later", "foundation", f"{_LGPL} {_FSF}version 2 {_LATER}"),
    ("lgpl-2.1-or-later", "foundation", f"{_LGPL} {_FSF}version 2 1 {_LATER}"),
    ("lgpl-3.0-or-later", "foundation", f"{_LGPL} {_FSF}version 3 {_LATER}"),
    ("lgpl-2.0", "foundation", f"{_LGPL} {_FSF}version 2"),
    ("lgpl-2.1", "foundation", f"{_LGPL} {_FSF}version 2 1"),
    ("lgpl-3.0", "foundation", f"{_LGPL} {_FSF}version 3"),
    ("agpl-3.0-or-later", "affero", f"{_AGPL} {_FSF}version 3 {_LATER}"),
    ("agpl-3.0", "affero", f"{_AGPL} {_FSF}version 3"),
    (
        "gfdl",
        "invariant",
        "with no invariant sections (with )?no front cover texts and (with )?no back cover texts",
    ),
    (
        "classpath-exception-2.0",
        "independent",
        "permission to link this library with independent modules",
    ),
    (
        "mpl-2.0",
        "mozilla",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
    ),
    (
        "mpl-1.1",
        "mozilla",
        "the contents of this file are subject to the mozilla public license version 1 1",
    ),
    ("cddl", "cddl", "cddl header (start|end)"),
    (
        "artistic-1.0-perl",
        "perl",
        "under the same terms as (the )?perl( 5)?( programming language system)? itself",
    ),
    ("ruby", "ruby", "under the same terms (as|of) ruby"),
    ("lppl", "lppl", "this work has the lppl maintenance status"),
    (
        "php-3.01",
        "php",
        "this source file is subject to version 3 01 of the php license",
    ),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any medium provided",
    ),
    (
        "cc-by-nc",
        "reproduction",
        f"permits (unrestricted |any )?{_NC} (re ?)?use distribution and reproduction",
    ),
    (
        "gutenberg",
        "ebook",
        "this ebook is for the use of anyone anywhere (_ ){0,12}at no cost",
    ),
    (
        "us-government-work",
        "government",
        "(is a )?work of the (united states|u s|us) (federal )?government",
    ),
    ("ietf-trust", "ietf", "this document is subject to bcp 78 and the ietf trust"),
    (
        "reserved",
        "reproduced",
        "no part of this (book|publication|work|document|(web ?)?site) may be reproduced",
    ),
    (
        "reserved",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed copying of this file via any medium is strictly prohibited",
    ),
    (
        "proprietary",
        "confidential",
        "the (confidential and proprietary|proprietary and confidential) information of",
    ),
]

# URLs where the licenses are published.
_LINKS = [
    ("cc-by-4.0", "creativecommons", f"{_CC_SITE} by 4 0"),
    ("cc-by-3.0", "creativecommons", f"{_CC_SITE} by 3 0"),
    ("cc-by", "creativecommons", f"{_CC_SITE} by"),
    ("cc-by-sa-4.0", "creativecommons", f"{_CC_SITE} by sa 4 0"),
    ("cc-by-sa-3.0", "creativecommons", f"{_CC_SITE} by sa 3 0"),
    ("cc-by-sa", "creativecommons", f"{_CC_SITE} by sa"),
    ("cc-by-nd-4.0", "creativecommons", f"{_CC_SITE} by nd 4 0"),
    ("cc-by-nd", "creativecommons", f"{_CC_SITE} by nd"),
    ("cc-by-nc-4.0", "creativecommons", f"{_CC_SITE} by nc 4 0"),
    ("cc-by-nc", "creativecommons", f"{_CC_SITE} by nc"),
    ("cc-by-nc-sa-4.0", "creativecommons", f"{_CC_SITE} by nc sa 4 0"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_SITE} by nc sa"),
    ("cc-by-nc-nd-4.0", "creativecommons", f"{_CC_SITE} by nc nd 4 0"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_SITE} by (nc nd|nd nc)"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    (
        "public-domain",
        "creativecommons",
        "creativecommons org (publicdomain mark|licenses publicdomain)",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("gpl-2.0", "gnu", f"{_GNU_SITE}gpl 2 0"),
    ("gpl-3.0", "gnu", f"{_GNU_SITE}gpl 3 0"),
    ("gpl", "gnu", f"{_GNU_SITE}gpl"),
    ("lgpl-2.1", "gnu", f"{_GNU_SITE}lgpl 2 1"),
    ("lgpl-3.0", "gnu", f"{_GNU_SITE}lgpl 3 0"),
    ("lgpl", "gnu", f"{_GNU_SITE}(lgpl|lesser)"),
    ("agpl-3.0", "gnu", f"{_GNU_SITE}agpl( 3 0)?"),
    ("gfdl", "gnu", f"{_GNU_SITE}fdl"),
    ("mit", "opensource", f"{_OSI_SITE} mit( license)?"),
    ("isc", "opensource", f"{_OSI_SITE} isc"),
    ("bsd-2-clause", "opensource", f"{_OSI_SITE} bsd (2 clause|license)"),
    ("bsd-3-clause", "opensource", f"{_OSI_SITE} bsd 3 clause"),
    ("mpl-2.0", "mozilla", "mozilla org (en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("ofl-1.1", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("lppl", "lppl", "latex project org lppl"),
    ("unlicense", "unlicense", "unlicense org"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
]

# Common names of software licenses.
_SOFTWARE_NAMES = [
    ("mit-0", "attribution", f"mit no attribution( {_LICENSE})?"),
    ("mit", _LICENSE_WORDS, f"(mit|expat) {_LICENSE}d?|{_LICENSE} (the )?mit"),
    ("mit", "under", f"{_UNDER}mit"),
    ("x11", "x11", f"(mit )?x11 {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?|{_LICENSE} isc"),
    ("0bsd", "0bsd bsd", "0bsd|(zero|0) clause bsd|bsd zero clause"),
    (
        "bsd-2-clause",
        "bsd freebsd",
        f"bsd (2|two) clause|(2|two) clause bsd|(simplified bsd|freebsd) {_LICENSE}",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"bsd (3|three) clause|(3|three) clause bsd|(new|modified|revised) bsd {_LICENSE}",
    ),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (4|four) clause|(4|four) clause bsd|original bsd {_LICENSE}",
    ),
    ("apache-2.0", "apache", f"apache (software |public )?{_LICENSE} {_VERSION}2( 0)?"),
    (
        "apache-2.0",
        "apache",
        f"apache {_VERSION}2( 0)? {_LICENSE}d?|({_UNDER}|{_LICENSE} )apache {_VERSION}2( 0)?",
    ),
    ("apache-1.1", "apache", f"apache (software )?{_LICENSE} {_VERSION}1 1"),
    ("zlib", "zlib", f"zlib (libpng )?{_LICENSE}"),
    ("libpng", "libpng png", f"(libpng|png reference library) {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf-2.0", "python psf", f"(python software foundation|psf) {_LICENSE}"),
    ("php-3.01", "php", f"php {_LICENSE} {_VERSION}3 01"),
    ("ruby", "ruby", f"ruby (s )?{_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("openssl", "openssl ssleay", f"(openssl|ssleay) {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("ftl", "freetype", f"freetype (project )?{_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("w3c", "w3c", f"w3c software (and document )?(notice and )?{_LICENSE}"),
    ("unicode", "unicode", f"unicode (inc )?{_LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (psl|permissive software {_LICENSE})"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION}2( 0)?"),
    ("artistic-1.0-perl", "artistic", f"perl artistic {_LICENSE}"),
    ("unlicense", "unlicense", f"(the|{_LICENSE}) unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware beer", f"beer ?ware {_LICENSE}"),
    ("gpl-2.0-or-later", _LICENSE_WORDS, f"{_GPL} (gpl )?{_VERSION}2( 0)? {_LATER}"),
    ("gpl-3.0-or-later", _LICENSE_WORDS, f"{_GPL} (gpl )?{_VERSION}3( 0)? {_LATER}"),
    (
        "gpl-2.0",
        _LICENSE_WORDS,
        f"{_GPL} (gpl )?{_VERSION}2( 0)?|version 2 of the {_GPL}",
    ),
    (
        "gpl-3.0",
        _LICENSE_WORDS,
        f"{_GPL} (gpl )?{_VERSION}3( 0)?|version 3 of the {_GPL}",
    ),
    ("gpl-2.0-or-later", "gpl gplv2", f"(gplv2|gpl {_VERSION}2)( 0)? {_LATER}"),
    ("gpl-3.0-or-later", "gpl gplv3", f"(gplv3|gpl {_VERSION}3)( 0)? {_LATER}"),
    ("gpl-2.0", "gpl gpl2 gplv2", f"(gplv?2|gpl {_VERSION}2)( 0)?"),
    ("gpl-3.0", "gpl gpl3 gplv3", f"(gplv?3|gpl {_VERSION}3)( 0)?"),
    ("lgpl-2.0-or-later", "lesser library", f"{_LGPL} {_VERSION}2( 0)? {_LATER}"),
    (
        "lgpl-2.1-or-later",
        "lesser library lgpl",
        f"({_LGPL}|lgpl) {_VERSION}2 1 {_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lesser library lgpl",
        f"({_LGPL}|lgpl) {_VERSION}3( 0)? {_LATER}",
    ),
    (
        "lgpl-2.0",
        "lesser library lgpl lgplv2",
        f"({_LGPL}|lgpl) {_VERSION}2( 0)?|lgplv2",
    ),
    (
        "lgpl-2.1",
        "lesser library lgpl lgplv2",
        f"({_LGPL}|lgpl) {_VERSION}2 1|lgplv2 1",
    ),
    (
        "lgpl-3.0",
        "lesser library lgpl lgplv3",
        f"({_LGPL}|lgpl) {_VERSION}3( 0)?|lgplv3",
    ),
    ("agpl-3.0-or-later", "affero agpl", f"({_AGPL}|agpl) {_VERSION}3( 0)? {_LATER}"),
    (
        "agpl-3.0",
        "affero agpl agplv3",
        f"({_AGPL}|agpl|affero gpl) {_VERSION}3( 0)?|agplv3",
    ),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("classpath-exception-2.0", "classpath", "(with|to) (the )?classpath exception"),
    ("mpl-2.0", "mozilla mpl", f"(mozilla public {_LICENSE}|mpl) {_VERSION}2( 0)?"),
    ("mpl-1.1", "mozilla mpl", f"(mozilla public {_LICENSE}|mpl) {_VERSION}1 1"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    (
        "epl-1.0",
        "eclipse epl",
        f"(eclipse public {_LICENSE}|{_LICENSE} epl) {_VERSION}1 0",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"(eclipse public {_LICENSE}|{_LICENSE} epl) {_VERSION}2 0",
    ),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl-1.0", _LICENSE_WORDS, f"common public {_LICENSE}"),
    ("cpal-1.0", "attribution", f"common public attribution {_LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {_LICENSE}"),
    (
        "cddl",
        "distribution cddl",
        f"common development and distribution {_LICENSE}|cddl {_VERSION}1 [01]",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(european union public {_LICENSE}|eupl) {_VERSION}1 2",
    ),
    (
        "eupl-1.1",
        "european eupl",
        f"(european union public {_LICENSE}|eupl) {_VERSION}1 1",
    ),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("osl", _LICENSE_WORDS, f"open software {_LICENSE} {_VERSION}[123] [01]"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("qpl-1.0", _LICENSE_WORDS, f"q public {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (public )?{_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("cern-ohl", "cern", f"cern (ohl|open hardware {_LICENSE})"),
    ("sspl-1.0", "server sspl", f"server side public {_LICENSE}|sspl {_VERSION}1( 0)?"),
    ("busl-1.1", "business busl", f"business source {_LICENSE}|busl 1 1"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION}2( 0)?"),
    ("commons-clause", "commons", f"commons clause ({_LICENSE} condition|restriction)"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
]

# Common names of licenses for text, images, data and models, including German, French and Spanish variants.
_CONTENT_NAMES = [
    ("cc-by-4.0", "cc commons", f"(cc by|{_CC}( {_LICENSE})?) {_VERSION}4 0"),
    ("cc-by-3.0", "cc commons", f"(cc by|{_CC}( {_LICENSE})?) {_VERSION}3 0"),
    ("cc-by-2.5", "cc commons", f"(cc by|{_CC}( {_LICENSE})?) {_VERSION}2 5"),
    ("cc-by-2.0", "cc commons", f"(cc by|{_CC}( {_LICENSE})?) {_VERSION}2 0"),
    ("cc-by", "cc commons", f"cc by|{_CC}"),
    (
        "cc-by-sa-4.0",
        "cc commons",
        f"(cc by sa|{_CC} {_SA}( {_LICENSE})?) {_VERSION}4 0",
    ),
    (
        "cc-by-sa-3.0",
        "cc commons",
        f"(cc by sa|{_CC} {_SA}( {_LICENSE})?) {_VERSION}3 0",
    ),
    (
        "cc-by-sa-2.5",
        "cc commons",
        f"(cc by sa|{_CC} {_SA}( {_LICENSE})?) {_VERSION}2 5",
    ),
    (
        "cc-by-sa-2.0",
        "cc commons",
        f"(cc by sa|{_CC} {_SA}( {_LICENSE})?) {_VERSION}2 0",
    ),
    ("cc-by-sa", "cc commons", f"cc by sa|{_CC} {_SA}"),
    ("cc-by-nd-4.0", "cc commons", f"(cc by nd|{_CC} {_ND}) {_VERSION}4 0"),
    ("cc-by-nd-3.0", "cc commons", f"(cc by nd|{_CC} {_ND}) {_VERSION}3 0"),
    ("cc-by-nd", "cc commons", f"cc by nd|{_CC} {_ND}"),
    ("cc-by-nc-4.0", "cc commons", f"(cc by nc|{_CC} {_NC}) {_VERSION}4 0"),
    ("cc-by-nc-3.0", "cc commons", f"(cc by nc|{_CC} {_NC}) {_VERSION}3 0"),
    ("cc-by-nc", "cc commons", f"cc by nc|{_CC} {_NC}"),
    ("cc-by-nc-sa-4.0", "cc commons", f"(cc by nc sa|{_CC} {_NC} {_SA}) {_VERSION}4 0"),
    ("cc-by-nc-sa-3.0", "cc commons", f"(cc by nc sa|{_CC} {_NC} {_SA}) {_VERSION}3 0"),
    ("cc-by-nc-sa", "cc commons", f"cc by nc sa|{_CC} {_NC} {_SA}"),
    ("cc-by-nc-nd-4.0", "cc commons", f"(cc by nc nd|{_CC} {_NC} {_ND}) {_VERSION}4 0"),
    ("cc-by-nc-nd-3.0", "cc commons", f"(cc by nc nd|{_CC} {_NC} {_ND}) {_VERSION}3 0"),
    ("cc-by-nc-nd", "cc commons", f"cc by nc nd|{_CC} {_NC} {_ND}"),
    ("cc-by", "namensnennung", "creative commons (lizenz )?namensnennung"),
    (
        "cc-by-sa",
        "namensnennung",
        "(creative commons (lizenz )?)?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nd",
        "namensnennung",
        "(creative commons (lizenz )?)?namensnennung keine bearbeitung(en)?",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        "(creative commons (lizenz )?)?namensnennung nicht ?kommerziell",
    ),
    ("cc-by-sa", "partage", f"{_CC} partage dans les mêmes conditions"),
    ("cc-by-nd", "modification", f"{_CC} pas de modification"),
    ("cc-by-nc", "commerciale", f"{_CC} pas d( |’)utilisation commerciale"),
    (
        "cc-by",
        "atribución reconocimiento",
        "creative commons (atribución|reconocimiento)",
    ),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "creative commons (atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nd",
        "commons",
        "creative commons (atribución|reconocimiento) sin ?(obra ?)?derivadas?",
    ),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "creative commons (atribución|reconocimiento) no ?comercial",
    ),
    ("cc0-1.0", "cc0 zero", "cc0( 1 0)?|(creative commons|cc) zero"),
    ("gfdl-1.3", "documentation gfdl", f"({_GFDL}|gfdl) {_VERSION}1 3"),
    ("gfdl-1.2", "documentation gfdl", f"({_GFDL}|gfdl) {_VERSION}1 2"),
    ("opubl-1.0", "publication", f"open publication {_LICENSE}"),
    ("lal", _LICENSE_WORDS, f"free art {_LICENSE}|licence art libre"),
    ("open-game", _LICENSE_WORDS, f"open gam(e|ing) {_LICENSE}"),
    ("ofl-1.1", "font ofl", f"open font {_LICENSE}|ofl {_VERSION}1 1"),
    ("gutenberg", "gutenberg", f"project gutenberg (tm )?{_LICENSE}"),
    ("odbl-1.0", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by-1.0", "commons odc", f"open data commons attribution {_LICENSE}|odc by"),
    ("pddl-1.0", "dedication", f"public domain dedication (and )?{_LICENSE}"),
    (
        "cdla-permissive",
        "permissive",
        f"(community data {_LICENSE} agreement|cdla) permissive",
    ),
    ("cdla-sharing", "sharing", f"(community data {_LICENSE} agreement|cdla) sharing"),
    ("ogl-canada", "canada", f"open government {_LICENSE} canada"),
    ("ogl-uk", _LICENSE_WORDS, f"open government {_LICENSE}"),
    ("opl-uk", "parliament", f"open parliament {_LICENSE}"),
    ("etalab", "ouverte etalab", "licence (ouverte|etalab)"),
    ("dl-de-by", "datenlizenz", "datenlizenz deutschland (– )?namensnennung"),
    ("dl-de-zero", "datenlizenz", "datenlizenz deutschland (– )?zero"),
    ("nlod", "norwegian", f"norwegian {_LICENSE} for open government data"),
    (
        "openrail",
        "openrail rail",
        f"(creativeml|bigscience|bigcode) (open ?)?rail|open ?rail (m )?{_LICENSE}",
    ),
]

# Unversioned license families, and usage terms that do not name a license.
_HINTS = [
    ("agpl", "affero agpl", f"{_AGPL}|(gnu )?(affero gpl|agpl)"),
    ("lgpl", "lesser library lgpl", f"{_LGPL}|(gnu )?(lesser gpl|lgpl)"),
    (
        "gpl",
        _LICENSE_WORDS,
        f"{_GPL}|gnu public {_LICENSE}|gpl {_LICENSE}d?|{_LICENSE} gpl",
    ),
    ("gpl", "gpl", f"gnu gpl|{_UNDER}gpl"),
    ("gpl", "publique pública", "licence publique générale|licencia pública general"),
    ("gfdl", "documentation gfdl fdl", f"{_GFDL}|gfdl|gnu fdl"),
    ("apache", "apache", f"apache (software )?{_LICENSE}d?"),
    ("bsd", "bsd", f"bsd (style |like )?{_LICENSE}d?|({_UNDER}|{_LICENSE} )bsd"),
    ("mit", _LICENSE_WORDS, f"mit (style|like) {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("eupl", "european eupl", f"european union public {_LICENSE}|eupl"),
    ("cecill", "cecill", "cecill"),
    ("artistic", "artistic", f"{_UNDER}artistic {_LICENSE}"),
    (
        "creative-commons",
        "commons",
        f"creative commons ({_LICENSE}d?|lizenz)|licenc(e|ia) (de )?creative commons",
    ),
    (
        "public-domain",
        "domain",
        "(is|are|placed|released|dedicated) (in|into|to) the public domain|public domain mark",
    ),
    (
        "public-domain",
        "gemeinfrei domaine dominio",
        "gemeinfrei|dans le domaine public|(de|en el) dominio público",
    ),
    ("public-domain", "restrictions", "no known copyright restrictions"),
    ("reserved", "reserved", "all rights? (are )?reserved"),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "réservés reserves", "tous (les )?droits (réservés|reserves)"),
    (
        "reserved",
        "reservados",
        "todos (los derechos|os direitos) reservados|reservados todos los derechos",
    ),
    ("reserved", "riservati", "tutti i diritti (sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    ("copyright", "copyright", "copyright (c |© ?)?(19|20)[0-9]{2}"),
    ("copyright", "©", "© (copyright )?(19|20)[0-9]{2}"),
    ("crown-copyright", "crown", "crown copyright( (19|20)[0-9]{2})?"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (personal (and |or )?)?{_NC} (use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not (be used )?for (any )?commercial (use|purposes?)",
    ),
    (
        "research-only",
        "purposes",
        "for (academic|research|educational) (research )?purposes only",
    ),
    (
        "no-redistribution",
        "redistribute redistributed",
        "do not redistribute|(may|must) not be redistributed",
    ),
    (
        "permission-required",
        "permission",
        "without (the )?(prior|express) (express |prior )?written permission",
    ),
    (
        "no-ai-training",
        "train training",
        "(may|must|shall) not be used (to train|for (the )?training( of)?) (any )?"
        "(ai|artificial intelligence|machine learning|(large )?language models?)",
    ),
    (
        "no-ai-training",
        "mining",
        "including those for text and data mining|text and data mining is prohibited",
    ),
]

RULES = tuple(
    Rule(kind, *signature)
    for kind, signatures in [
        (DENIAL, _DENIALS),
        (TAG, _TAGS),
        (TEXT, _TEXTS),
        (LINK, _LINKS),
        (NAME, _SOFTWARE_NAMES + _CONTENT_NAMES),
        (HINT, _HINTS),
    ]
    for signature in signatures
)
