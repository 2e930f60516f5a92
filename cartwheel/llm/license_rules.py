"""Rules that recognise licence notices: what a notice says, in order of priority.

A rule is a regular expression over words in lower case, joined by single spaces (punctuation is gone: "Version 2.0" reads
"version 2 0"). Rules are written by hand for each licence, and combined with the ways in which notices name a licence.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

#: Licence labels with the expressions of their full names, most specific licences first.
NAMES = {
    "agpl-3.0": r"(?:gnu )?affero general public license(?: v(?:ersion)? ?3(?: 0)?)?",
    "lgpl-2.1": r"(?:gnu )?(?:lesser|library) general public license v(?:ersion)? ?2(?: 1)?",
    "lgpl-3.0": r"(?:gnu )?lesser general public license(?: v(?:ersion)? ?3(?: 0)?)?",
    "gpl-2.0": r"(?:gnu )?general public license v(?:ersion)? ?2(?: 0)?",
    "gpl-3.0": r"(?:gnu )?general public license v(?:ersion)? ?3(?: 0)?",
    "gpl": r"(?:gnu )?general public license",
    "gfdl": r"(?:gnu )?free documentation license(?: version 1 [123])?",
    "apache-2.0": r"apache(?: software)? license(?: version)? 2(?: 0)?",
    "apache-1.1": r"apache(?: software)? license(?: version)? 1 1",
    "apache": r"apache(?: software)? license",
    "mit-0": r"mit no attribution(?: license)?",
    "mit": r"(?:mit|expat) license",
    "bsd-4-clause": r"(?:bsd 4 clause|original bsd|4 clause bsd)(?: license)?",
    "bsd-3-clause": r"(?:bsd 3 clause|new bsd|modified bsd|3 clause bsd)(?: license)?",
    "bsd-2-clause": r"(?:bsd 2 clause|simplified bsd|freebsd|2 clause bsd)(?: license)?",
    "bsd": r"bsd(?: style)? license",
    "mpl-2.0": r"mozilla public license(?: version| v)? 2(?: 0)?",
    "mpl-1.1": r"mozilla public license(?: version| v)? 1 1",
    "epl-2.0": r"eclipse public license(?: version| v)? 2(?: 0)?",
    "epl-1.0": r"eclipse public license(?: version| v)? 1(?: 0)?",
    "cddl-1.0": r"common development and distribution license",
    "isc": r"isc license",
    "zlib": r"zlib(?: libpng)? license",
    "bsl-1.0": r"boost software license",
    "artistic-2.0": r"artistic license(?: version)?(?: 2(?: 0)?)?",
    "unlicense": r"the unlicense",
    "wtfpl": r"do what the fuck you want to public license",
    "ofl-1.1": r"(?:sil )?open font license",
    "odbl-1.0": r"open (?:data commons )?(?:open )?database license",
    "pddl-1.0": r"public domain dedication and license",
    "eupl-1.2": r"european union public licence",
    "postgresql": r"postgresql license",
    "python-2.0": r"(?:python software foundation|psf) license",
    "cc0-1.0": r"(?:cc0|creative commons zero)(?: 1 0)?(?: universal)?",
    "cc-by-nc-nd-4.0": r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s)(?: 4 0)?",
    "cc-by-nc-sa-4.0": r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: 4 0)?",
    "cc-by-nc-4.0": r"(?:cc by nc|creative commons attribution non ?commercial)(?: 4 0)?",
    "cc-by-nd-4.0": r"(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s)(?: 4 0)?",
    "cc-by-sa-4.0": r"(?:cc by sa|creative commons attribution share ?alike)(?: [34] 0)?",
    "cc-by-4.0": r"(?:cc by|creative commons attribution)(?: [34] 0)?",
}
#: Ways to name a licence, with the confidence that the text is under it; ``{}`` is the licence.
NOTICES = (
    (1.0, "spdx license identifier {id}"),
    (0.95, "(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?{name}"),
    (0.95, "(?:subject to|governed by|covered by) (?:the )?(?:terms (?:and conditions )?of )?(?:the )?{name}"),
    (0.9, "license (?:is )?(?:the )?{name}"),
    (0.6, "{name}"),
)
#: Short names and identifiers, most specific first: the word that each match holds, and the expression.
_V2, _V3 = r" ?(?:v(?:ersion)? ?)?2(?: 0)?", r" ?(?:v(?:ersion)? ?)?3(?: 0)?"
SHORT_NAMES = {
    "agpl-3.0": ("agpl", "agpl" + _V3), "agpl": ("agpl", "agpl"),
    "lgpl-2.1": ("lgpl", r"lgpl ?(?:v(?:ersion)? ?)?2(?: [01])?"), "lgpl-3.0": ("lgpl", "lgpl" + _V3), "lgpl": ("lgpl", "lgpl"),
    "gpl-2.0": ("gpl", "gpl" + _V2), "gpl-3.0": ("gpl", "gpl" + _V3), "gpl": ("gpl", "gpl"),
    "apache-2.0": ("apache", "apache" + _V2), "apache-1.1": ("apache", r"apache ?(?:v(?:ersion)? ?)?1 1"), "apache": ("apache", "apache"),
    "mpl-2.0": ("mpl", "mpl" + _V2), "mpl-1.1": ("mpl", r"mpl ?(?:v(?:ersion)? ?)?1 1"), "mpl": ("mpl", "mpl"),
    "epl-2.0": ("epl", "epl" + _V2), "epl-1.0": ("epl", r"epl ?(?:v(?:ersion)? ?)?1(?: 0)?"), "eupl-1.2": ("eupl", r"eupl(?: ?(?:v(?:ersion)? ?)?1 2)?"),
    "cddl-1.0": ("cddl", r"cddl(?: 1 0)?"), "bsl-1.0": ("bsl", "bsl 1 0"), "ofl-1.1": ("ofl", r"ofl(?: 1 1)?"),
    "mit-0": ("mit 0", "mit 0"), "mit": ("mit", "mit"), "bsd": ("bsd", "bsd"), "isc": ("isc", "isc"), "zlib": ("zlib", "zlib"),
    "unlicense": ("unlicense", "unlicense"), "wtfpl": ("wtfpl", "wtfpl"),
}
#: Words around a short name that make it a notice, with the keyword to look for; ``{word}`` is the word of the name.
SHORT_NOTICES = (
    (0.95, "(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?(?:gnu )?{name}", " {word}"),
    (0.95, "(?:subject to|governed by|covered by) (?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:gnu )?{name}", " {word}"),
    (0.9, "licen[sc]e[sd]? (?:(?:is|type|name|id|as) )?(?:the )?(?:gnu )?{name}", " {word}"),
    (0.9, "{name} licen[sc]ed?", "{word}"),
)
#: The same for names that mean nothing but a licence.
CLEAR_NOTICES = ((0.8, "under (?:the )?(?:terms of )?(?:the )?(?:gnu )?{name}", " {word}"), (0.6, "(?:gnu )?{name}", "{word}"))
#: Sentences of licence texts that come without a name.
SENTENCES = (
    ("mit", 0.9, "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", 0.9, "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", 0.9, "redistribution and use in source and binary forms with or without modification are permitted"),
    ("zlib", 0.9, "this software is provided as is without any express or implied warranty in no event will the authors"),
    ("unlicense", 0.9, "this is free and unencumbered software released into the public domain"),
    ("proprietary", 0.8, "all rights reserved"),
    ("public-domain", 0.8, "(?:released|dedicated) (?:in)?to the public domain"),
)


@dataclass(frozen=True)
class Rule:
    label: str
    confidence: float
    pattern: re.Pattern[str]
    keywords: tuple[str, ...]


def _literal(pattern: str) -> str:
    """The longest word that stands in every match of ``pattern``, or nothing."""
    plain, depth = [], 0
    for token in re.findall(r"\(\?:|\)\??|\[[^]]*\]\??|\\?.\??", pattern):
        depth += token.startswith("(") - token.startswith(")")
        plain.append(token[-1] if not depth and re.fullmatch(r"\\?[a-z0-9 ]", token) else "|")
    return max(re.findall(r"[a-z0-9]+", "".join(plain)), key=len, default="")


#: Keywords of licences whose names have no word in common.
STEMS = {"bsd": ("bsd",), "cc": ("cc by", "commons"), "cc0": ("cc0", "commons"), "artistic": ("artistic",)}


def _short_rules() -> list[Rule]:
    """Rules for short names; only those of the GPL family count under any words."""
    out = []
    for confidence, notice, keyword in SHORT_NOTICES + CLEAR_NOTICES:
        for label, (word, name) in SHORT_NAMES.items():
            if (confidence, notice, keyword) in SHORT_NOTICES or "gpl" in word:
                # "mit" alone stands in many words, such as "limit".
                held = "mit licen" if word == keyword.format(word=word) == "mit" else keyword.format(word=word)
                out.append(Rule(label, confidence, re.compile(rf"(?<![^ ]){notice.format(name=name)}(?![^ ])"), (held,)))
    return out


def rules() -> list[Rule]:
    """All rules, highest priority first: full names before short ones, then by the way of naming and the order of the licences."""
    out = []
    for confidence, notice in NOTICES:
        for label, name in NAMES.items():
            identifier = re.escape(re.sub(r"[-.]", " ", label))
            out.append((label, confidence, notice.format(name=name, id=identifier)))
    out[len(NAMES):len(NAMES)] = SENTENCES
    return [Rule(label, confidence, re.compile(rf"(?<![^ ]){pattern}(?![^ ])"),
                 (_literal(pattern),) if _literal(pattern) else STEMS[label.split("-")[0]]) for label, confidence, pattern in out] + _short_rules()
