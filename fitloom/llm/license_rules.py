"""Sentence patterns for common licences and notices, and rules mapping sequences to licences.

Patterns are Java regular expressions for normalised sentences: lower case, "license" spelled with
an s, and punctuation collapsed to a single space, except for dots between digits and plus signs.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
FAMILIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "restricted",
    "unknown",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """A rule mapping consecutive sentences to a licence, named by its SPDX ID if it has one.

    A ``last_resort`` rule is a fallback that applies only if no earlier rule matched. Some licence
    texts mention other licences, so a rule also consumes everything up to and including a closing
    sentence. It uses the first entry in ``through`` that occurs before another licence title.
    """

    license: str
    family: str
    sentences: tuple[str, ...]
    last_resort: bool = False
    through: tuple[str, ...] = ()


# Prefilter: every sentence below contains one of these keywords, so texts without any are skipped.
LICENSE_KEYWORDS = (
    "licen copyright © rights granted permission redistribution advertising endorse domain "
    "warrant under terms governed covered misrepresented"
).split()

# Maps each known sentence ID to a pattern for its distinctive wording.
SENTENCE_PATTERNS = {
    "copyright": r"\bcopyright (c )?\d{4}\b",
    "rights-reserved": r"\ball rights reserved\b",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"above copyright notice and this permission notice .{0,40}shall be included",
    "isc-grant": r"for any purpose with or without fee is hereby granted provided that the above",
    "0bsd-grant": r"for any purpose with or without fee is hereby granted$",
    "bsd-grant": r"redistribution and use in source and binary forms",
    "bsd-source": r"redistributions of source code must retain",
    "bsd-binary": r"redistributions in binary form must reproduce",
    "bsd-advertising": r"all advertising materials mentioning features or use",
    "bsd-endorsement": r"be used to endorse or promote products derived",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose",
    "zlib-origin": r"origin of this software must not be misrepresented",
    "boost-grant": r"granted free of charge to any person or organization obtaining a copy",
    "apache-title": r"^apache license version 2\.0 january 2004",
    "gpl-1-title": r"^gnu general public license version 1 february 1989",
    "gpl-2-title": r"^gnu general public license version 2 june 1991",
    "gpl-3-title": r"^gnu general public license version 3 29 june 2007",
    "lgpl-2-title": r"^gnu library general public license version 2 june 1991",
    "lgpl-2.1-title": r"^gnu lesser general public license version 2\.1 february 1999",
    "lgpl-3-title": r"^gnu lesser general public license version 3 29 june 2007",
    "agpl-3-title": r"^gnu affero general public license version 3 19 november 2007",
    "gfdl-title": r"^gnu free documentation license version 1\.\d (\d+ )?\w+ 200\d",
    "mpl-1.1-title": r"^mozilla public license version 1\.1$",
    "mpl-2-title": r"^mozilla public license version 2\.0$",
    "epl-1-title": r"^eclipse public license v 1\.0$",
    "epl-2-title": r"^eclipse public license v 2\.0$",
    "artistic-1-title": r"^the artistic license$",
    "artistic-2-title": r"^(the )?artistic license 2\.0$",
    "end-of-terms": r"\bend of terms and conditions$",
    "lgpl-appendix": r"^to apply these terms attach the following notices to the library$",
    "lgpl-3-proxy": r"permanent authorization for you to choose that version for the library",
    "unlicense-grant": r"free and unencumbered software released into the public domain",
    "dedication": r"(?<!software )(released|placed|dedicated) (in|into|to) the public domain",
    "no-warranty": r"\bprovided .{0,60}as is\b.{0,60}warrant|without any warranty",
}

# Suffix of sentence IDs that mark the start of a full licence text.
TITLE_SUFFIX = "-title"

# Grant phrases that precede a licence name. "Governed by" counts only if a licence follows it.
_GRANT_VERB_PATTERN = (
    r"(?:licensed|released|distributed|available|published|provided|shared|offered)"
)
GRANT_PATTERN = (
    rf"{_GRANT_VERB_PATTERN}(?: to you)? under|\blicenses? (?:this|these|it|the) (?:\S+ ){{0,5}}under"
    r"|(?:under|subject to) the terms (?:and conditions )?of|spdx license identifier"
    r"|(?:governed|covered) by(?=(?: \S+){0,6} (?:license|[al]?gpl|mpl))"
)
# Phrases that negate a grant, and phrases that end a grant clause.
NEGATION_PATTERN = (
    r"\b(?:not|never|neither|nor|no longer|\w+n t|cannot|formerly|previously) (?:\w+ )?"
    rf"(?:{_GRANT_VERB_PATTERN} under(?: the terms of)?|(?:governed|covered) by|subject to)"
)
CLAUSE_END_PATTERN = (
    r" (?:but|not|never|rather than|instead of|unlike|whereas|while|although|because"
    r"|(?:in)?compatible with|similar to)\b"
)
# Matches a licence name that precedes its grant, as in "this is MIT licensed".
NAME_FIRST_PATTERN = (
    r"(?:^|\b(?:is|are) (?:an? )?|(?<!not |never |n t |longer )\b(?=mit |bsd |isc |[al]?gpl))"
    r"(\S+(?: (?:v?[\d.]+|clause|by|nc|nd|sa)){0,4}) licensed\b(?! under)"
)
# Sentence ID for a grant whose licence is not in LICENSE_NAME_PATTERNS.
OTHER_GRANT = "other-grant"

_GPL = r"(?<!lesser |library |affero )(general public license|\bgpl)"
_LGPL = r"((lesser|library) general public license|\blgpl)"
_AGPL = r"(affero general public license|\bagpl)"
_VERSION = r"( ?v? ?|.{0,70}? version )"
_CC_BY = r"(\bcc by|creative commons attribution|creativecommons org licenses by)"
_NC = r" (nc|non ?commercial)"
_ND = r" (nd|no ?deriv\w*)"
_SA = r" (sa|share ?alike)"
_NO_MORE_CC_MODIFIERS = rf"\b(?!({_NC}|{_ND}|{_SA})\b)"

# (licence, family, pattern for its name in a grant). The licence name is also the sentence ID.
LICENSE_NAME_PATTERNS = (
    ("AGPL-3.0", "copyleft", _AGPL),
    ("LGPL-3.0", "copyleft", rf"{_LGPL}{_VERSION}3\b"),
    ("LGPL-2.1", "copyleft", rf"{_LGPL}{_VERSION}2\.1\b"),
    ("LGPL-2.0", "copyleft", rf"{_LGPL}{_VERSION}2\b(?!\.1)"),
    ("LGPL", "copyleft", rf"{_LGPL}\b(?!{_VERSION}[23]\b)"),
    ("GPL-3.0", "copyleft", rf"{_GPL}{_VERSION}3\b"),
    ("GPL-2.0", "copyleft", rf"{_GPL}{_VERSION}2\b"),
    ("GPL-1.0", "copyleft", rf"{_GPL}{_VERSION}1\b"),
    ("GPL", "copyleft", rf"{_GPL}\b(?!{_VERSION}[123]\b)"),
    ("GFDL", "copyleft", r"gnu free documentation license|\bgfdl\b"),
    ("MPL-2.0", "copyleft", rf"(mozilla public license|\bmpl){_VERSION}2\b"),
    ("MPL-1.1", "copyleft", rf"(mozilla public license|\bmpl){_VERSION}1\.1\b"),
    ("EPL-2.0", "copyleft", rf"(eclipse public license|\bepl){_VERSION}2\b"),
    ("EPL-1.0", "copyleft", rf"(eclipse public license|\bepl){_VERSION}1\b"),
    ("EUPL", "copyleft", r"european union public license|\beupl\b"),
    ("CDDL", "copyleft", r"common development and distribution license|\bcddl\b"),
    ("ODbL-1.0", "copyleft", r"open database license|\bodbl\b"),
    ("BUSL-1.1", "restricted", r"business source license|\bbusl\b"),
    ("SSPL-1.0", "restricted", r"server side public license|\bsspl\b"),
    (
        "Apache-2.0",
        "permissive",
        r"\bapache( software)?( license)?( version | ?v? ?)2\b",
    ),
    (
        "MIT",
        "permissive",
        r"(^ ?|\b(or|and|either) )(the |an? )?mit\b|\bmit (style )?license",
    ),
    ("BSD-3-Clause", "permissive", r"\b(bsd 3 clause|(3 clause|new|modified) bsd)\b"),
    ("BSD-2-Clause", "permissive", r"\b(bsd 2 clause|(2 clause|simplified) bsd)\b"),
    (
        "BSD",
        "permissive",
        r"(?<!clause |new |modified |simplified )\bbsd\b(?! [23] clause)",
    ),
    ("ISC", "permissive", r"\bisc\b"),
    ("Zlib", "permissive", r"^ ?(the )?zlib\b|\bzlib (libpng )?license"),
    ("BSL-1.0", "permissive", r"boost software license|\bbsl 1\.0\b"),
    ("CC-BY-NC-ND", "restricted", rf"{_CC_BY}{_NC}{_ND}\b"),
    ("CC-BY-NC-SA", "restricted", rf"{_CC_BY}{_NC}{_SA}\b"),
    ("CC-BY-NC", "restricted", rf"{_CC_BY}{_NC}{_NO_MORE_CC_MODIFIERS}"),
    ("CC-BY-ND", "restricted", rf"{_CC_BY}{_ND}\b"),
    ("CC-BY-SA", "copyleft", rf"{_CC_BY}{_SA}\b"),
    ("CC-BY", "permissive", rf"{_CC_BY}{_NO_MORE_CC_MODIFIERS}"),
    ("CC0-1.0", "public-domain", r"\bcc0\b|creative commons zero"),
    ("Unlicense", "public-domain", r"\bunlicense\b"),
)

_BSD_CLAUSES = ("bsd-grant", "bsd-source", "bsd-binary")
_END = ("end-of-terms",)
_LGPL_END = ("lgpl-appendix", "end-of-terms")

# Ordered by precedence. Rules consume their sentences, so longer sequences precede their prefixes.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_CLAUSES, "bsd-advertising", "bsd-endorsement"),
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd-endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    LicenseRule("MIT", "permissive", ("mit-grant", "mit-notice")),
    LicenseRule("MIT-0", "permissive", ("mit-grant", "no-warranty")),
    LicenseRule("ISC", "permissive", ("isc-grant",)),
    LicenseRule("0BSD", "permissive", ("0bsd-grant",)),
    LicenseRule("Zlib", "permissive", ("zlib-grant", "zlib-origin")),
    LicenseRule("BSL-1.0", "permissive", ("boost-grant",)),
    LicenseRule("Apache-2.0", "permissive", ("apache-title",), through=_END),
    LicenseRule("AGPL-3.0", "copyleft", ("agpl-3-title",), through=_END),
    LicenseRule("GPL-3.0", "copyleft", ("gpl-3-title",), through=_END),
    LicenseRule("GPL-2.0", "copyleft", ("gpl-2-title",), through=_END),
    LicenseRule("GPL-1.0", "copyleft", ("gpl-1-title",), through=_END),
    LicenseRule("LGPL-3.0", "copyleft", ("lgpl-3-title",), through=("lgpl-3-proxy",)),
    LicenseRule("LGPL-2.1", "copyleft", ("lgpl-2.1-title",), through=_LGPL_END),
    LicenseRule("LGPL-2.0", "copyleft", ("lgpl-2-title",), through=_LGPL_END),
    LicenseRule("GFDL", "copyleft", ("gfdl-title",)),
    LicenseRule("MPL-2.0", "copyleft", ("mpl-2-title",)),
    LicenseRule("MPL-1.1", "copyleft", ("mpl-1.1-title",)),
    LicenseRule("EPL-2.0", "copyleft", ("epl-2-title",)),
    LicenseRule("EPL-1.0", "copyleft", ("epl-1-title",)),
    LicenseRule("Artistic-2.0", "copyleft", ("artistic-2-title",)),
    LicenseRule("Artistic-1.0", "copyleft", ("artistic-1-title",)),
    LicenseRule("Unlicense", "public-domain", ("unlicense-grant",)),
    *(LicenseRule(name, family, (name,)) for name, family, _ in LICENSE_NAME_PATTERNS),
    LicenseRule("public-domain", "public-domain", ("dedication",), last_resort=True),
    LicenseRule("unknown", "unknown", ("bsd-grant",)),
    LicenseRule("unknown", "unknown", ("mit-grant",)),
    LicenseRule("unknown", "unknown", (OTHER_GRANT,), last_resort=True),
    LicenseRule(
        "all-rights-reserved", "proprietary", ("rights-reserved",), last_resort=True
    ),
)
