"""License detection rules, as regular expressions over lowercase words joined by single spaces.

Punctuation is stripped before matching, so "GPL-2.0" becomes ``gpl 2 0``. Every pattern starts with a
literal keyword and is evaluated only where that keyword occurs. Labels follow the SPDX list, in lowercase.
"""

from dataclasses import dataclass

# Rule priorities. More specific matches rank higher; priority / 100 is also the confidence score.
HINT = 30
FAMILY = 60
NAME = 70
VARIANT = 80
VERSION = 90
WORDING = 100


@dataclass(frozen=True)
class Rule:
    """A regex ``pattern`` that detects the license ``label``."""

    priority: int
    label: str
    pattern: str

    @property
    def keyword(self) -> str:
        """The literal first word of the pattern."""
        return self.pattern.partition(" ")[0]


# Basic mentions of the most common licenses.
BASE_RULES = (
    Rule(FAMILY, "gpl", "gnu general public license"),
    Rule(FAMILY, "apache", "apache license"),
    Rule(FAMILY, "cc-by", "cc by"),
    Rule(FAMILY, "mit", "mit license"),
)

_LICENSE = "licen[cs]e"
_VERSION = "(?:version |ver |v ?)?"
_AS_PUBLISHED = "(?: as published by the free software foundation)?(?: either)?"
_OR_LATER = (
    f"(?:of the {_LICENSE} )?or (?:at your option )?(?:any )?(?:later|newer|higher)"
)


def _word_gap_pattern(max_words: int) -> str:
    return f"(?:[^ ]+ ){{0,{max_words}}}?"


# Phrases from a license's text or its standard notice.
_LICENSE_TEXT_PATTERNS = (
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "bsl-1.0",
        "permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy",
    ),
    (
        "ofl",
        "permission is hereby granted free of charge to any person obtaining a copy of the font software",
    ),
    (
        "unicode",
        "permission is hereby granted free of charge to any person obtaining a copy of (?:the unicode )?data files",
    ),
    (
        "isc",
        f"permission to use copy modify and (?:or )?distribute this software {_word_gap_pattern(8)}is hereby granted provided",
    ),
    (
        "0bsd",
        f"permission to use copy modify and or distribute this software {_word_gap_pattern(8)}is hereby granted the software is",
    ),
    (
        "hpnd",
        "permission to use copy modify and distribute this software and its documentation for any purpose",
    ),
    (
        "hpnd-sell-variant",
        "permission to use copy modify distribute and sell this software and its documentation",
    ),
    (
        "postgresql",
        f"permission to use copy modify and distribute {_word_gap_pattern(10)}without fee and without a written agreement",
    ),
    (
        "zlib",
        "permission is granted to anyone to use this software for any purpose including commercial applications",
    ),
    (
        "bsd-2-clause",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "bsd-3-clause",
        f"redistribution and use in source and binary forms {_word_gap_pattern(130)}to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        f"redistribution and use in source {_word_gap_pattern(90)}all advertising materials {_word_gap_pattern(60)}promote products derived",
    ),
    (
        "apache-2.0",
        f"licensed to the apache software foundation asf under one or more contributor {_LICENSE} agreements",
    ),
    ("unlicense", "unencumbered software released into the public domain"),
    (
        "fsfap",
        "copying and distribution of this file with or without modification are permitted in any medium",
    ),
    (
        "fsful",
        "unlimited permission to copy (?:and or distribute|distribute and modify) it",
    ),
    ("cc0-1.0", "waived all copyright and related or neighbou?ring rights"),
    (
        "blessing",
        "disclaims copyright to this source code in place of a legal notice here is a blessing",
    ),
    (
        "proprietary",
        "unauthorized (?:copying|reproduction|distribution) "
        + _word_gap_pattern(10)
        + "is (?:strictly )?prohibited",
    ),
    (
        "proprietary",
        "reproduced "
        + _word_gap_pattern(30)
        + "without (?:the )?(?:prior |express )*written (?:permission|consent)",
    ),
)

# Versioned licenses: label, versions, full names, and short names that match only with a version.
_VERSIONED_LICENSES = (
    (
        "apache",
        "1.0 1.1 2.0",
        [f"apache (?:software )?{_LICENSE}"],
        ["apache", "apache org licenses license"],
    ),
    ("mpl", "1.0 1.1 2.0", [f"mozilla public {_LICENSE}"], ["mpl"]),
    ("epl", "1.0 2.0", [f"eclipse public {_LICENSE}"], ["epl"]),
    ("eupl", "1.0 1.1 1.2", [f"european union public {_LICENSE}"], ["eupl"]),
    ("cddl", "1.0 1.1", [f"common development and distribution {_LICENSE}"], ["cddl"]),
    ("afl", "2.0 2.1 3.0", [f"academic free {_LICENSE}"], ["afl"]),
    ("osl", "2.0 2.1 3.0", [f"open software {_LICENSE}"], ["osl"]),
    ("artistic", "1.0 2.0", [f"artistic {_LICENSE}"], ["artistic"]),
    ("apsl", "1.2 2.0", [f"apple public source {_LICENSE}"], ["apsl"]),
    ("ecl", "1.0 2.0", [f"educational community {_LICENSE}"], ["ecl"]),
    ("lppl", "1.2 1.3a 1.3c", [f"latex project public {_LICENSE}"], ["lppl"]),
    ("ofl", "1.0 1.1", [f"open font {_LICENSE}"], ["ofl"]),
    ("zpl", "2.0 2.1", [f"zope public {_LICENSE}"], ["zpl"]),
    ("cecill", "2.0 2.1", [f"cecill (?:free software )?{_LICENSE}"], ["cecill"]),
    ("ogl-uk", "1.0 2.0 3.0", [f"open government {_LICENSE}"], ["ogl uk"]),
    ("odbl", "1.0", [f"open database {_LICENSE}"], ["odbl"]),
    ("php", "3.0 3.01", [f"php {_LICENSE}"], []),
    ("elastic", "2.0", [f"elastic {_LICENSE}"], []),
)

# GNU licenses: label, versions, and full name. The version may also be followed by "or later".
_GNU_LICENSES = (
    ("gpl", "1.0 2.0 3.0", f"gnu (?:general )?public {_LICENSE}"),
    ("lgpl", "2.0 2.1 3.0", f"gnu (?:lesser|library) (?:general )?public {_LICENSE}"),
    ("agpl", "3.0", f"gnu affero (?:general )?public {_LICENSE}"),
    ("gfdl", "1.1 1.2 1.3", f"gnu free documentation {_LICENSE}"),
)

# Creative Commons license conditions, in abbreviated and long form.
_NC = " non ?commercial"
_ND = " no ?deriv(?:s|atives|ative works)"
_SA = " share ?alike"
_CC_LICENSES = {
    "by": "",
    "by sa": _SA,
    "by nd": _ND,
    "by nc": _NC,
    "by nc sa": _NC + _SA,
    "by nc nd": _NC + _ND,
}
_CC_VERSIONS = "2.0 2.5 3.0 4.0"

# Names that are sufficient to identify a license.
_NAME_PATTERNS = (
    ("mit", "mit (?:x11 |expat |style )?licen[cs]ed?"),
    ("mit", f"expat {_LICENSE}"),
    ("mit", f"spdx {_LICENSE} identifier mit"),
    ("mit", "opensource org licenses mit"),
    ("x11", f"x11 {_LICENSE}"),
    ("isc", "isc licen[cs]ed?"),
    ("isc", f"spdx {_LICENSE} identifier isc"),
    ("bsd", "bsd (?:style )?licen[cs]ed?"),
    ("zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("zlib", f"spdx {_LICENSE} identifier zlib"),
    ("libpng", f"libpng {_LICENSE}"),
    ("bsl-1.0", f"boost software {_LICENSE}"),
    ("bsl-1.0", "bsl 1 0"),
    ("busl-1.1", f"business source {_LICENSE}"),
    ("busl-1.1", "busl 1 1"),
    ("sspl-1.0", f"server side public {_LICENSE}"),
    ("sspl-1.0", "sspl v?1(?: 0)?"),
    ("agpl", f"affero (?:general public {_LICENSE}|gpl)"),
    ("cpl-1.0", f"common public {_LICENSE}"),
    ("cpal-1.0", f"common public attribution {_LICENSE}"),
    ("ipl-1.0", f"ibm public {_LICENSE}"),
    ("npl", f"netscape public {_LICENSE}"),
    ("ms-pl", f"microsoft public {_LICENSE}"),
    ("ms-rl", f"microsoft reciprocal {_LICENSE}"),
    ("rpl", f"reciprocal public {_LICENSE}"),
    ("upl-1.0", f"universal permissive {_LICENSE}"),
    ("ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("nasa-1.3", "nasa open source agreement"),
    ("psf-2.0", f"python software foundation {_LICENSE}"),
    ("psf-2.0", f"psf (?:{_LICENSE}|2 0)"),
    ("ruby", f"ruby {_LICENSE}"),
    ("vim", f"vim {_LICENSE}"),
    ("curl", f"curl {_LICENSE}"),
    ("json", f"json {_LICENSE}"),
    ("icu", f"icu {_LICENSE}"),
    ("ftl", f"freetype (?:project )?{_LICENSE}"),
    ("openssl", f"openssl {_LICENSE}"),
    ("oldap", f"openldap public {_LICENSE}"),
    ("postgresql", f"postgresql {_LICENSE}"),
    ("sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("imagemagick", f"imagemagick {_LICENSE}"),
    ("unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("w3c", f"w3c (?:software (?:and document )?|document )(?:notice and )?{_LICENSE}"),
    ("blueoak-1.0.0", f"oak model {_LICENSE}"),
    ("mulanpsl", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("cern-ohl", f"cern (?:ohl|open hardware {_LICENSE})"),
    ("hippocratic", f"hippocratic {_LICENSE}"),
    ("polyform-noncommercial", "polyform non ?commercial"),
    ("polyform-small-business", "polyform small business"),
    ("cdla-permissive", "cdla permissive"),
    ("cdla-sharing", "cdla sharing"),
    ("odc-by-1.0", f"open data commons attribution {_LICENSE}"),
    ("odc-by-1.0", "odc by"),
    ("pddl-1.0", f"public domain dedication and {_LICENSE}"),
    ("openrail", "openrail"),
    ("openrail", "creativeml open ?rail"),
    ("llama-community", f"llama (?:[0-9] ){{1,2}}community {_LICENSE}"),
    ("beerware", "beerware"),
    ("wtfpl", "wtfpl"),
    ("unlicense", "unlicense"),
    ("cc0-1.0", "cc0"),
    ("cc0-1.0", "creative commons (?:zero|cc0|public domain dedication)"),
    ("cc0-1.0", "creativecommons org publicdomain zero"),
    ("cc-pdm-1.0", "public domain mark"),
    ("cc-pdm-1.0", "creativecommons org publicdomain mark"),
)

# More specific variants whose names contain another license name.
_VARIANT_PATTERNS = (
    ("mit-0", "mit (?:no attribution|0 licen[cs]e)"),
    ("mit-0", f"spdx {_LICENSE} identifier mit 0"),
    ("0bsd", "0bsd"),
    ("0bsd", "bsd (?:zero|0) clause"),
    ("bsd-2-clause", "bsd (?:two|2) clause"),
    ("bsd-2-clause", f"simplified bsd {_LICENSE}"),
    ("bsd-2-clause", f"freebsd {_LICENSE}"),
    ("bsd-2-clause-patent", "bsd 2 clause (?:plus )?patent"),
    ("bsd-3-clause", "bsd (?:three|3) clause"),
    ("bsd-3-clause", f"revised bsd {_LICENSE}"),
    ("bsd-3-clause", f"modified bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd 3 clause clear"),
    ("bsd-4-clause", "bsd (?:four|4) clause"),
    ("cecill-b", "cecill b"),
    ("cecill-c", "cecill c"),
)

# Rights statements that do not identify a specific license.
_HINT_PATTERNS = (
    ("all-rights-reserved", "all rights reserved"),
    ("all-rights-reserved", "alle rechte vorbehalten"),
    ("all-rights-reserved", "tous droits r[eéÉ]serv[eéÉ]s"),
    ("all-rights-reserved", "todos los derechos reservados"),
    ("all-rights-reserved", "todos os direitos reservados"),
    ("all-rights-reserved", "tutti i diritti (?:sono )?riservati"),
    ("copyright", "copyright (?:c |© )?(?:19|20)[0-9]{2}"),
    ("proprietary", "proprietary and confidential"),
    ("proprietary", "confidential and proprietary"),
    ("eula", f"user {_LICENSE} agreement"),
    ("non-commercial", "noncommercial (?:use|purposes) only"),
    ("non-commercial", "non commercial (?:use|purposes) only"),
    ("public-domain", "public domain(?! names?)"),
    ("creative-commons", "creative commons"),
    ("gpl", "gpl"),
    ("lgpl", "lgpl"),
    ("agpl", "agpl"),
    ("gfdl", "gfdl"),
)


def _number(version: str) -> str:
    """Build the regex for a tokenized version. "2.0" also matches "2", unless a minor version follows."""
    major, minor = version.split(".")
    return f"{major}(?: 0|(?! [0-9]{{1,2}} ))" if minor == "0" else f"{major} {minor}"


def _versioned_rules():
    for label, versions, names, short_names in _VERSIONED_LICENSES:
        yield from (Rule(FAMILY, label, name) for name in names)
        for version in versions.split():
            exact_version = version.replace(".", " ")
            yield from (
                Rule(
                    VERSION,
                    f"{label}-{version}",
                    f"{name} {_VERSION}{_number(version)}",
                )
                for name in names
            )
            yield from (
                Rule(VERSION, f"{label}-{version}", f"{name} v?{exact_version}")
                for name in short_names
            )


def _gnu_rules():
    for label, versions, name in _GNU_LICENSES:
        yield Rule(FAMILY, label, name)
        for version in versions.split():
            version_pattern = _number(version)
            patterns = (
                f"{name}(?: {label})?{_AS_PUBLISHED} {_VERSION}{version_pattern}",
                f"{label} {_VERSION}{version_pattern}",
                f"{label}v{version.removesuffix('.0').replace('.', ' ')}",
            )
            for pattern in patterns:
                yield Rule(VERSION, f"{label}-{version}", pattern)
                yield Rule(
                    VERSION, f"{label}-{version}-or-later", f"{pattern} {_OR_LATER}"
                )


def _cc_rules():
    for short_form, long_form in _CC_LICENSES.items():
        label = f"cc-{short_form.replace(' ', '-')}"
        for name in (
            f"cc {short_form}",
            f"creative commons attribution{long_form}",
            f"creativecommons org licenses {short_form}",
        ):
            if name != "cc by":
                yield Rule(VARIANT, label, name)
            for version in _CC_VERSIONS.split():
                yield Rule(
                    VERSION,
                    f"{label}-{version}",
                    f"{name} (?:{_LICENSE} )?{_VERSION}{version.replace('.', ' ')}",
                )


RULES = (
    *(Rule(WORDING, *rule) for rule in _LICENSE_TEXT_PATTERNS),
    *BASE_RULES,
    *_gnu_rules(),
    *_cc_rules(),
    *_versioned_rules(),
    *(Rule(VARIANT, *rule) for rule in _VARIANT_PATTERNS),
    *(Rule(NAME, *rule) for rule in _NAME_PATTERNS),
    *(Rule(HINT, *rule) for rule in _HINT_PATTERNS),
)
