"""Find licence notices in documents with ordered signature rules.

A rule is a regular expression over the lower-case words of a text. It has a keyword of one or more words,
and is tried only on texts that hold it. Rules are ordered: sentences of the licences themselves come first,
then SPDX identifiers, notices that name a licence, bare names, short names and hints.
A detection that lies inside another of a better rule is dropped, so "GNU Lesser General Public
License" is not also reported as the GNU General Public License.

Everything is a Spark SQL expression on the document's own row: no text is moved. Long texts are read in
blocks of words, with some of the neighbours' around them, so that the time grows with the text alone,
however many notices it holds.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

BLOCK_WORDS = 400
MARGIN_WORDS = 40  # of the blocks before and after; no detection may be longer

#: Phrases that are always counted, wherever their words follow each other, with their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licences: label, keyword, and the words of the name. A V stands for an optional version.
NAMES = [
    ("agpl", "affero", "(?:gnu )?affero general public license V"),
    ("lgpl", "lesser general", "(?:gnu )?lesser general public license V"),
    ("lgpl", "gnu library", "gnu library general public license V"),
    ("gpl", "general public", "(?:gnu )?general public license V"),
    ("gfdl", "free documentation", "(?:gnu )?free documentation license V"),
    ("apache", "apache", "apache (?:software )?license V"),
    ("mit", "mit", "mit license"),
    ("bsd", "bsd", "(?:(?:new|modified|simplified|[0-4] clause) )?bsd license"),
    ("mpl", "mozilla", "mozilla public license V"),
    ("epl", "eclipse", "eclipse public license V"),
    ("cddl", "distribution license", "common development and distribution license V"),
    ("cpl", "common public", "common public license V"),
    ("eupl", "european union", "european union public licen[cs]e V"),
    ("isc", "isc", "isc license"),
    ("zlib", "zlib", "zlib license"),
    ("boost software", "boost", "boost software license V"),
    ("artistic", "artistic", "artistic license V"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl V"),
    ("ofl", "font license", "(?:sil )?open font license V"),
    ("odbl", "database license", "open (?:data commons open )?database license V"),
    ("psf", "python software", "python software foundation license V"),
    ("ms-pl", "microsoft public", "microsoft public license"),
    ("cc0", "cc0", "cc0 V"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd V"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa V"),
    ("cc-by-nc", "cc by", "cc by nc V"),
    ("cc-by-nd", "cc by", "cc by nd V"),
    ("cc-by-sa", "cc by", "cc by sa V"),
    ("cc-by", "cc by", "cc by V"),
    ("cc-by-nc-nd", "creative commons", "creative commons attribution non ?commercial no ?deriv(?:ative)?s V"),
    ("cc-by-nc-sa", "creative commons", "creative commons attribution non ?commercial share ?alike V"),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial V"),
    ("cc-by-nd", "creative commons", "creative commons attribution no ?deriv(?:ative)?s V"),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike V"),
    ("cc-by", "creative commons", "creative commons attribution V"),
    ("public-domain", "public domain", "public domain"),
]
VERSION = "(?:(?: (?:international|unported|license))?(?: version| v)? ?v?[0-9]+(?: [0-9]+)?(?: or (?:any )?later(?: version)?)?)?"
#: What may stand around a name, most certain first: words before it, words after it, and the score.
NOTICES = [
    ("(?:is |are |be )?(?:dual )?licensed under (?:the )?(?:terms of the )?", "", 0.95),
    ("(?:released|distributed|published|available) under (?:the )?(?:terms of the )?", "", 0.9),
    ("(?:under|subject to) the terms (?:and conditions )?of (?:the )?", "", 0.85),
    ("", " applies to (?:this|the) (?:work|software|text|document)", 0.85),
    ("", "", 0.7),
]
#: Sentences of the licences and of the headers that they ask for: label, keyword, and the words.
TEXTS = [
    ("mit", "obtaining a copy of this software", "permission is hereby granted(?: free of charge)? to any person obtaining a copy of this software"
                                                 "(?: and associated documentation files)?"),
    ("boost", "person or organization obtaining", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("bsd", "redistribution and use", "redistribution and use (?:of this software )?in source and binary forms(?: with or without modification)?(?: are permitted)?"),
    ("bsd", "endorse or promote products", "may be used to endorse or promote products derived from this software"),
    ("bsd", "all advertising materials", "all advertising materials mentioning features or use of this software"),
    ("isc", "distribute this software for any", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "without a written agreement", "permission to use copy modify and distribute this software and its documentation for any purpose"
                                                  " without fee and without a written agreement is hereby granted"),
    ("zlib", "origin of this software", "the origin of this software must not be misrepresented"),
    ("apache", "agreed to in writing software", "unless required by applicable law or agreed to in writing software distributed under the license"
                                                " is distributed on an as is basis"),
    ("apache", "apache software foundation", "licensed to the apache software foundation(?: asf)? under one or more contributor license agreements"),
    ("agpl", "gnu affero", "redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("lgpl", "gnu lesser", "redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("lgpl", "gnu library", "redistribute it and or modify it under the terms of the gnu library general public license"),
    ("gpl", "gnu general", "redistribute it and or modify it under the terms of the gnu general public license"),
    ("gfdl", "modify this document", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl", "source code form", "this source code form is subject to the terms of the mozilla public license"),
    ("mpl", "subject to the mozilla", "the contents of this file are subject to the mozilla public license"),
    ("cddl", "terms of the common development", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("epl", "terms of the eclipse", "made available under the terms of the eclipse public license"),
    ("unlicense", "unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "what the fuck you want", "do what the fuck you want to(?: public license)?"),
    ("cc0", "dedicated the work", "has dedicated the work to the public domain"),
    ("artistic", "semblance of artistic", "the copyright holder maintains some semblance of artistic control"),
    ("ofl", "this font software", "this font software is licensed under the sil open font license"),
    ("psf", "psf hereby grants", "psf hereby grants licensee a nonexclusive royalty free world wide license"),
    ("openssl", "openssl project", "this product includes software developed by the openssl project"),
]
#: SPDX identifiers by label, as words; the longer of two that begin alike comes first.
SPDX = {
    "mit": ["mit 0", "mit"], "apache": ["apache 2 0", "apache 1 1", "apache 1 0"],
    "agpl": ["agpl 3 0 or later", "agpl 3 0 only", "agpl 3 0", "agpl 1 0"],
    "lgpl": ["lgpl 3 0 or later", "lgpl 3 0 only", "lgpl 3 0", "lgpl 2 1 or later", "lgpl 2 1 only", "lgpl 2 1",
             "lgpl 2 0 or later", "lgpl 2 0 only", "lgpl 2 0"],
    "gpl": ["gpl 3 0 or later", "gpl 3 0 only", "gpl 3 0", "gpl 2 0 or later", "gpl 2 0 only", "gpl 2 0",
            "gpl 1 0 or later", "gpl 1 0 only", "gpl 1 0"],
    "gfdl": ["gfdl 1 3 or later", "gfdl 1 3 only", "gfdl 1 3", "gfdl 1 2 or later", "gfdl 1 2 only", "gfdl 1 2"],
    "bsd": ["bsd 3 clause clear", "bsd 3 clause", "bsd 2 clause patent", "bsd 2 clause", "bsd 4 clause", "bsd 1 clause", "0bsd"],
    "mpl": ["mpl 2 0", "mpl 1 1", "mpl 1 0"], "epl": ["epl 2 0", "epl 1 0"], "cddl": ["cddl 1 1", "cddl 1 0"], "cpl": ["cpl 1 0"],
    "eupl": ["eupl 1 2", "eupl 1 1"], "isc": ["isc"], "zlib": ["zlib"], "boost": ["bsl 1 0"], "artistic": ["artistic 2 0", "artistic 1 0"],
    "unlicense": ["unlicense"], "wtfpl": ["wtfpl"], "ofl": ["ofl 1 1", "ofl 1 0"], "odbl": ["odbl 1 0"],
    "psf": ["psf 2 0", "python 2 0"], "ms-pl": ["ms pl"], "postgresql": ["postgresql"], "openssl": ["openssl"], "cc0": ["cc0 1 0"],
    "cc-by-nc-nd": ["cc by nc nd 4 0", "cc by nc nd 3 0"], "cc-by-nc-sa": ["cc by nc sa 4 0", "cc by nc sa 3 0"],
    "cc-by-nc": ["cc by nc 4 0", "cc by nc 3 0"], "cc-by-nd": ["cc by nd 4 0", "cc by nd 3 0"],
    "cc-by-sa": ["cc by sa 4 0", "cc by sa 3 0"], "cc-by": ["cc by 4 0", "cc by 3 0"],
}
SPDX_TAG = "spdx license identifier"
#: An identifier stands after the tag, or after other identifiers of the expression there.
OTHERS = f"(?:(?:{'|'.join(name for names in SPDX.values() for name in names)}) (?:or|and) )?"
AFTER_TAG = f"(?<={SPDX_TAG} {OTHERS * 3})"
#: Short names: label, keyword, and the words.
SHORT = [
    ("agpl", "agplv3", "agplv3(?: 0)?"), ("agpl", "agpl", "agpl V"),
    ("lgpl", "lgplv3", "lgplv3(?: 0)?"), ("lgpl", "lgplv2", "lgplv2(?: [01])?"), ("lgpl", "lgpl", "lgpl V"),
    ("gpl", "gplv3", "gplv3(?: 0)?"), ("gpl", "gplv2", "gplv2(?: 0)?"), ("gpl", "gpl", "gpl V"),
    ("apache", "apache 2", "apache 2(?: 0)?"), ("apache", "apache v2", "apache v2(?: 0)?"), ("mit", "mit licensed", "mit licensed"),
    ("bsd", "bsd 2 clause", "bsd 2 clause"), ("bsd", "bsd 3 clause", "bsd 3 clause"), ("bsd", "bsd licensed", "bsd licensed"),
    ("mpl", "mpl 2", "mpl 2(?: 0)?"), ("mpl", "mplv2", "mplv2(?: 0)?"), ("epl", "epl 2", "epl 2(?: 0)?"), ("eupl", "eupl", "eupl V"),
    ("gfdl", "gfdl", "gfdl V"), ("cddl", "cddl", "cddl V"), ("odbl", "odbl", "odbl V"),
]
#: Notices that name no licence.
HINTS = [
    ("reserved", "reserved", "(?:copyright (?:c )?(?:[0-9]{4} )?(?:\\S+ ){0,4})?all rights reserved", 0.6),
    ("copyright", "copyright", "copyright (?:c )?[0-9]{4}", 0.4),
    ("proprietary", "proprietary", "proprietary and confidential", 0.6),
]


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: str
    score: float


def signature_rules() -> list[Rule]:
    """All rules in order of priority."""
    rules = [Rule(label, keyword, pattern, 1.0) for label, keyword, pattern in TEXTS]
    rules += [Rule(label, SPDX_TAG, f"(?={name} ){AFTER_TAG}{name}", 1.0) for label, names in SPDX.items() for name in names]
    rules += [Rule(label, keyword, before + name.replace(" V", VERSION) + after, score)
              for before, after, score in NOTICES for label, keyword, name in NAMES]
    rules += [Rule(label, keyword, name.replace(" V", VERSION), 0.6) for label, keyword, name in SHORT]
    return rules + [Rule(label, keyword, pattern, score) for label, keyword, pattern, score in HINTS]


def any_of(keywords: set[str]) -> str:
    """A pattern for texts in any case that hold one of ``keywords``; those that hold another one are left out."""
    least = sorted(k for k in keywords if not any(o != k and f" {o} " in f" {k} " for o in keywords))
    by_letter = {k[0]: [o[1:].replace(" ", ANY_CASE_GAP) for o in least if o[0] == k[0]] for k in least}
    return "|".join(f"{letter}(?:{'|'.join(rest)})" for letter, rest in by_letter.items())


def spaces(text: str) -> str:
    return f"(length({text}) - length(replace({text}, ' ', '')))"


def places(pattern: str) -> str:
    """SQL for the first and last word of every match of ``pattern`` in the block ``b``."""
    whole = f"concat('(?<= )(?:', {pattern}, ')(?= )')"
    return (f"aggregate(zip_with(split(b.words, {whole}), regexp_extract_all(b.words, {whole}, 0),"
            " (before, found) -> named_struct('before', before, 'found', found)),"
            " named_struct('at', b.at - 1, 'all', cast(array() as array<struct<first:int, last:int>>)),"
            " (sum, x) -> if(x.found is null, sum, named_struct("
            f"'at', sum.at + {spaces('x.before')} + {spaces('x.found')},"
            f" 'all', array_append(sum.all, named_struct('first', sum.at + {spaces('x.before')},"
            f" 'last', sum.at + {spaces('x.before')} + {spaces('x.found')})))), sum -> sum.all)")


def blocks(parts: str) -> str:
    """SQL for the blocks of a text whose words are in ``parts``, BLOCK_WORDS each.

    ``words`` has the margins too, ``at`` is the place of its first word in the text; a match belongs to the
    block if it begins from ``low`` on and before ``high``.
    """
    before = f"concat(' ', substring_index({parts}[i - 1], ' ', -{MARGIN_WORDS}))"
    after = f"substring_index({parts}[i + 1], ' ', {MARGIN_WORDS + 1})"
    return (f"transform({parts}, (part, i) -> named_struct("
            f"'words', concat(if(i = 0, '', {before}), part, if(i + 1 = size({parts}), '', {after}), ' '),"
            f" 'at', if(i = 0, 0, i * {BLOCK_WORDS} - {MARGIN_WORDS}), 'low', i * {BLOCK_WORDS}, 'high', (i + 1) * {BLOCK_WORDS}))")


def rule_table(rules: list[Rule]) -> Column:
    """The rules with their ranks as one constant."""
    rows = [{"rank": i, **asdict(rule)} for i, rule in enumerate(rules)]
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<rank:int,label:string,keyword:string,pattern:string,score:double>>")


def scan(docs: DataFrame, rules: list[Rule] | None = None, base: dict[str, str] | None = None) -> DataFrame:
    """Licence notices in ``docs`` (doc_id, text).

    Returns one row per document: doc_id, n_words, base (an array of label, first and last word for each
    place of a base phrase) and detections (the same with rank and score, best rule first, overlaps
    resolved). A null text counts as empty. Rows that repeat a doc_id are scanned one by one; other
    columns are ignored.
    """
    rules, base = signature_rules() if rules is None else rules, BASE if base is None else base
    keywords = {r.keyword for r in rules} | set(base)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    small = F.translate(F.col("text"), UPPER, LOWER)
    # Most texts hold no keyword: they are left with null words and none of the rules runs on them.
    gate = "(?i)(?<![^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F])(?:" + any_of(keywords) + ")(?![^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F])"
    found = (docs.select("doc_id", text.alias("text"))
             .select("doc_id", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
                     F.when(F.col("text").rlike(gate), F.concat(F.lit(" "), F.regexp_replace(small, GAP, " "), F.lit(" ")))
                     .alias("words"))
             .withColumn("words", F.regexp_replace("words", "^ +", " ")))
    own = ", ".join(f"transform({places(repr(phrase))}, x -> named_struct('label', '{label}', 'first', x.first, 'last', x.last))"
                    for phrase, label in base.items())
    every = ("flatten(transform(filter(rules, r -> contains(b.words, concat(' ', r.keyword, ' '))), r -> transform("
             + places("r.pattern") + ", x -> named_struct('rank', r.rank, 'label', r.label, 'first', x.first, 'last', x.last, 'score', r.score))))")
    inside = "x.first >= b.low and x.first < b.high"
    best = f"{inside} and not exists(b.every, y -> y.first <= x.first and x.last <= y.last and y.rank < x.rank)"
    merged = lambda kept, kind: F.coalesce(F.expr(f"flatten(transform(blocks, b -> {kept}))"), F.expr(f"cast(array() as array<struct<{kind}>>)"))
    return (found.withColumn("rules", rule_table(rules))
            .withColumn("parts", F.regexp_extract_all("words", F.lit(f"(?: [^ ]++){{1,{BLOCK_WORDS}}}+"), F.lit(0)))
            .withColumn("blocks", F.expr(blocks("parts")))
            .withColumn("blocks", F.expr(f"transform(blocks, b -> named_struct('low', b.low, 'high', b.high, 'every', {every},"
                                         f" 'base', concat({own})))"))
            .select("doc_id", "n_words", merged(f"filter(b.base, x -> {inside})", "label:string,first:int,last:int").alias("base"),
                    F.array_sort(merged(f"filter(b.every, x -> {best})", "rank:int,label:string,first:int,last:int,score:double"))
                    .alias("detections")))
