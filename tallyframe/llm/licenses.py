"""Licence notices in texts, recognised sentence by sentence with SQL expressions only.

Comment markers are stripped and wrapped lines joined first, so that a notice reads
the same in a source file and in prose. Known licence sentences have identifiers. A
text's sentences are mapped to them, and the resulting sequence is matched against
the ordered rules of each licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What tells the sentences of public licence texts, normalised: lower case, letters, digits and dots
#: within words, single spaces. Each is the part that all editions of a licence share.
SENTENCES = {
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files"
    ),
    "mit-condition": "copyright notice and this permission notice shall be included in all copies or substantial portions",
    "isc-grant": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
    ),
    "isc-old-grant": (
        "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted"
    ),
    "isc-condition": "provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "apache-grant": "you may not use this file except in compliance with the license",
    "apache-copy": "www.apache.org licenses license 2.0",
    "apache-title": "apache license version 2.0 january 2004",
    "gpl2-title": "gnu general public license version 2 june 1991",
    "gpl3-title": "gnu general public license version 3 29 june 2007",
    "lgpl21-title": "gnu lesser general public license version 2.1 february 1999",
    "lgpl3-title": "gnu lesser general public license version 3 29 june 2007",
    "agpl3-title": "gnu affero general public license version 3 19 november 2007",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications",
    "zlib-condition": "altered source versions must be plainly marked as such",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "cc0-title": "cc0 1.0 universal",
}


def _version(number: str) -> str:
    major, _, minor = number.partition(".")
    digits = rf"{major}(?:\.0)?" if minor in ("", "0") else rf"{major}\.{minor}"
    return rf"(?:version |ver |v ?)?{digits}(?![.0-9])"


def _gnu(name: str, short: str, number: str) -> str:
    """A GNU licence with its version behind or before the name."""
    name = rf"(?:gnu )?(?:{name} ?(?:{short} ?)?|{short} ?)"
    publisher = "(?:as published by the free software foundation )?(?:either )?"
    return rf"(?:{name}{publisher}{_version(number)}|{_version(number)} of the {name}(?![a-z]))"


def _creative_commons(parts: str, number: str) -> str:
    words = {"by": "attribution", "nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s"}
    spelled = " ".join(words[part] for part in parts.split())
    return rf"(?:cc {parts}|creative commons {spelled}(?: cc {parts})?) (?:license )?{_version(number)}"


#: Short notices: the licence, and its name as a pattern over a normalised sentence.
NOTICES = {
    "mit-notice": ("MIT", r"(?:mit|expat)(?! [0-9])\b"),
    "isc-notice": ("ISC", r"isc\b"),
    "bsd2-notice": ("BSD-2-Clause", r"(?:bsd (?:license )?(?:2|two) clause|(?:(?:2|two) clause|simplified) bsd)\b"),
    "bsd3-notice": (
        "BSD-3-Clause", r"(?:bsd (?:license )?(?:3|three) clause|(?:(?:3|three) clause|new|modified|revised) bsd)\b",
    ),
    "apache-notice": ("Apache-2.0", rf"apache (?:software )?(?:license )?{_version('2.0')}"),
    "gpl2-notice": ("GPL-2.0", _gnu("general public license", "gpl", "2")),
    "gpl3-notice": ("GPL-3.0", _gnu("general public license", "gpl", "3")),
    "lgpl2-notice": ("LGPL-2.0", _gnu("(?:library|lesser) general public license", "lgpl", "2")),
    "lgpl21-notice": ("LGPL-2.1", _gnu("lesser general public license", "lgpl", "2.1")),
    "lgpl3-notice": ("LGPL-3.0", _gnu("lesser general public license", "lgpl", "3")),
    "agpl3-notice": ("AGPL-3.0", _gnu("affero general public license", "agpl", "3")),
    "mpl11-notice": ("MPL-1.1", rf"(?:mozilla public license|mpl) (?:mpl )?{_version('1.1')}"),
    "mpl2-notice": ("MPL-2.0", rf"(?:mozilla public license|mpl) (?:mpl )?{_version('2.0')}"),
    "epl1-notice": ("EPL-1.0", rf"(?:eclipse public license|epl) {_version('1.0')}"),
    "epl2-notice": ("EPL-2.0", rf"(?:eclipse public license|epl) {_version('2.0')}"),
    "boost-notice": ("BSL-1.0", rf"(?:boost software license|bsl) {_version('1.0')}"),
    "zlib-notice": ("Zlib", r"zlib\b"),
    "unlicense-notice": ("Unlicense", r"unlicense\b"),
    "cc0-notice": ("CC0-1.0", rf"(?:creative commons )?(?:cc0|zero) {_version('1.0')}"),
} | {
    f"cc-{parts.replace(' ', '-')}{'' if number == '4.0' else '-' + number}-notice": (
        f"CC-{parts.replace(' ', '-').upper()}-{number}", _creative_commons(parts, number),
    )
    for parts in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd")
    for number in ("4.0", "3.0", "2.0")
}
#: What stands before a licence's name in a notice. "A work licensed under" speaks of other works.
_UNDER = (
    r"(?:(?<!a work licensed )\b(?:under|subject to)(?: (?:either|both|of|an?|the|terms|and|conditions))* "
    r"(?:.{0,80} (?:or|and) (?:the )?)?|\blicense (?:identifier )?(?:.{0,40} (?:or|and) )?)"
)
#: Licences, by SPDX identifier, with the sentences that must follow one another; others may lie between.
#: Sentences after an exclamation mark must not come next.
RULES = (
    *((name, (notice,)) for notice, (name, _) in NOTICES.items()),
    ("MIT", ("mit-grant", "mit-condition")),
    ("ISC", ("isc-(?:old-)?grant", "isc-condition")),
    ("0BSD", ("isc-grant", "!isc-condition")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary bsd-endorsement")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "!bsd-(?:advertising|endorsement)")),
    ("Apache-2.0", ("apache-grant", "apache-copy")),
    ("Apache-2.0", ("apache-title",)),
    ("GPL-2.0", ("gpl2-title",)),
    ("GPL-3.0", ("gpl3-title",)),
    ("LGPL-2.1", ("lgpl21-title",)),
    ("LGPL-3.0", ("lgpl3-title",)),
    ("AGPL-3.0", ("agpl3-title",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Zlib", ("zlib-grant", "zlib-condition")),
    ("Unlicense", ("unlicense-grant",)),
    ("CC0-1.0", ("cc0-title",)),
)
#: Every text with a known sentence has one of these words, so other texts need not be split.
MARKERS = (
    r"(?i)licen[sc]|permission|redistribution|gpl|public domain|\bcc0|\bcc[ -]by"
    r"|\bunder\s+(?:the\s+)?(?:terms\s+of\s+)?(?:the\s+)?(?:mit|expat|isc|apache|mpl|epl|bsl|zlib|bsd|new|simplified|[23])\b"
)
COMMENT_MARKERS = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|--+|;+|%+|>+|<!--|\.\.|dnl\b|(?i:rem)\b)[ \t]*"
#: Sentences end with a blank line or after a mark, but not within "v. 2.0" or "License: MIT".
SENTENCE_END = r"(?i)(?<=[.:!?])(?<!\bv\.)(?<!\bver\.)(?<!identifier:)(?<!licen[sc]e:)\s+|\n\s*\n"


def _sequence(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    plain = F.transform(
        F.split(F.regexp_replace(text, COMMENT_MARKERS, ""), SENTENCE_END),
        lambda s: F.trim(
            F.regexp_replace(
                F.regexp_replace(F.regexp_replace(F.lower(s), r"[^a-z0-9.]+|\.(?![a-z0-9])", " "), " +", " "),
                r"\blicence", "license",
            )
        ),
    )

    def known(sentence: Column) -> Column:
        found = [F.when(sentence.contains(part), F.lit(name)) for name, part in SENTENCES.items()]
        for name, (_, pattern) in NOTICES.items():
            found.append(F.when(sentence.rlike(rf"{_UNDER}{pattern}|\b{pattern} licensed\b"), F.lit(name)))
        return F.filter(F.array(*found), lambda x: x.isNotNull())

    return F.flatten(F.transform(plain, known))


def _rule(parts: tuple[str, ...]) -> str:
    """Pattern of a rule over the identifiers, each of which has a space on both sides.

    Every part is taken where it comes first after the one before, which finds
    the sequence if there is one, and is never given back, so that each text is
    read once.
    """
    after = "".join(f"(?!{part[1:]} )" for part in parts if part[0] == "!")
    wanted = [part for part in parts if part[0] != "!"]
    return "^" + "".join(f"(?>.*?(?<= ){p} {after if k == len(wanted) else ''})" for k, p in enumerate(wanted, 1))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Find the licences that texts are under.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a
    row for each document and licence: ``doc_id``, ``license`` (SPDX identifier,
    the same with and without "or any later version") and ``sentences``, the
    identifiers of all licence sentences of the text in order. A text that is null,
    empty or without a notice gives no row, and so does a notice that leaves the
    version open. Repeated rows give repeated results; rows without doc_id give a
    null there.
    """
    marked = docs.where(F.col("text").rlike(MARKERS)).select("doc_id", _sequence(F.col("text")).alias("sentences"))
    joined = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    matches = [F.when(joined.rlike(_rule(parts)), F.lit(name)) for name, parts in RULES]
    found = F.array_distinct(F.filter(F.array(*matches), lambda x: x.isNotNull()))
    return marked.where(F.size("sentences") > 0).select("doc_id", F.explode(found).alias("license"), "sentences")
