"""License scan: ordered signature rules over the words of every text.

A text is reduced to its words (ASCII letters lower-cased, everything but letters, digits and
non-ASCII characters taken as a break). Texts without the words that some rule needs stop there. On the
others, each rule whose keyword occurs runs its regular expression, and every match becomes an
interval of words. Where intervals overlap, one that lies inside an interval of the same or a
higher priority is suppressed, so "apache license version 2" is not also reported as a bare
mention of apache. Pinned rules are always reported.

Rules are the product of hand-written license names and hand-written ways to invoke a license,
and characteristic sentences of the common license texts, which often do not name themselves.
Everything is built from SQL functions and runs in one pass without a shuffle.

Defined results: a null or empty text has no words and no detections; repeated rows are
scanned alike; other columns pass through, and one called ``n_words`` or ``detections`` is
replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# License label, keyword that any mention contains, its name, and its identifier in SPDX tags
# (both are regular expressions over space-separated words). Specific names come first.
LICENSES = (
    ("mit", "mit", r"mit", r"mit"),
    ("mit", "expat", r"expat", None),
    ("apache-2", "apache", r"apache(?: software)?(?: license)?(?: version)? 2(?: 0)?", r"apache 2 0"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: license)?(?: version)? 1 1", r"apache 1 1"),
    ("apache", "apache", r"apache(?: software)?", r"apache"),
    ("bsd-2-clause", "bsd", r"(?:simplified|2 clause|two clause) bsd|bsd 2 clause", r"bsd 2 clause"),
    ("bsd-3-clause", "bsd", r"(?:modified|new|3 clause|three clause) bsd|bsd 3 clause", r"bsd 3 clause"),
    ("bsd-4-clause", "bsd", r"(?:original|4 clause|four clause) bsd|bsd 4 clause", r"bsd 4 clause"),
    ("bsd", "bsd", r"bsd", r"0bsd|bsd"),
    ("gpl-2", "general public", r"(?:gnu )?general public license(?: version| v)? ?v?2(?: 0)?", None),
    ("gpl-2", "gpl", r"(?:gnu )?gpl(?: version| v)? ?v?2(?: 0)?", r"gpl 2 0(?: only| or later)?"),
    ("gpl-3", "general public", r"(?:gnu )?general public license(?: version| v)? ?v?3(?: 0)?", None),
    ("gpl-3", "gpl", r"(?:gnu )?gpl(?: version| v)? ?v?3(?: 0)?", r"gpl 3 0(?: only| or later)?"),
    ("gpl", "general public", r"(?:gnu )?general public", None),
    ("gpl", "gpl", r"(?:gnu )?gpl", r"gpl"),
    ("lgpl-2.1", "lesser general public", r"(?:gnu )?lesser general public license(?: version| v)? ?v?2 1", None),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl(?: version| v)? ?v?2 1", r"lgpl 2 1(?: only| or later)?"),
    ("lgpl-3", "lesser general public", r"(?:gnu )?lesser general public license(?: version| v)? ?v?3(?: 0)?", None),
    ("lgpl-3", "lgpl", r"(?:gnu )?lgpl(?: version| v)? ?v?3(?: 0)?", r"lgpl 3 0(?: only| or later)?"),
    ("lgpl", "lesser general public", r"(?:gnu )?lesser general public", None),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", r"lgpl"),
    ("agpl-3", "affero general public", r"(?:gnu )?affero general public license(?: version| v)? ?v?3(?: 0)?", None),
    ("agpl-3", "agpl", r"(?:gnu )?agpl(?: version| v)? ?v?3(?: 0)?", r"agpl 3 0(?: only| or later)?"),
    ("agpl", "affero general public", r"(?:gnu )?affero general public", None),
    ("agpl", "agpl", r"(?:gnu )?agpl", r"agpl"),
    ("mpl-1.1", "mozilla public", r"mozilla public license(?: version| v)? ?v?1 1", None),
    ("mpl-1.1", "mpl", r"mpl(?: version| v)? ?v?1 1", r"mpl 1 1"),
    ("mpl-2", "mozilla public", r"mozilla public license(?: version| v)? ?v?2(?: 0)?", None),
    ("mpl-2", "mpl", r"mpl(?: version| v)? ?v?2(?: 0)?", r"mpl 2 0"),
    ("mpl", "mozilla public", r"mozilla public", None),
    ("mpl", "mpl", r"mpl", r"mpl"),
    ("epl", "eclipse", r"eclipse public", r"epl [12] 0"),
    ("edl", "eclipse", r"eclipse distribution", r"edl 1 0"),
    ("cddl", "common development", r"common development and distribution", None),
    ("cddl", "cddl", r"cddl", r"cddl 1 [01]"),
    ("cpl", "common public", r"common public", r"cpl 1 0"),
    ("isc", "isc", r"isc", r"isc"),
    ("zlib", "zlib", r"zlib(?: libpng)?", r"zlib"),
    ("boost", "boost", r"boost software", r"bsl 1 0"),
    ("artistic", "artistic", r"(?:clarified )?artistic(?: license)?(?: 2 0)?", r"artistic [12] 0"),
    ("unlicense", "unlicense", r"unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl", r"wtfpl"),
    ("wtfpl", "do what", r"do what the fuck you want to public", None),
    ("python", "python", r"python software foundation", r"psf 2 0|python 2 0"),
    ("php", "php", r"php", r"php 3 01?"),
    ("ruby", "ruby", r"ruby", r"ruby"),
    ("openssl", "openssl", r"openssl", r"openssl"),
    ("postgresql", "postgresql", r"postgresql", r"postgresql"),
    ("ofl", "open font", r"(?:sil )?open font", r"ofl 1 1"),
    ("odbl", "open data", r"open (?:data commons open )?database", r"odbl 1 0"),
    ("eupl", "european union", r"european union public", r"eupl 1 [12]"),
    ("ms-pl", "microsoft", r"microsoft public", r"ms pl"),
    ("cc0", "cc0", r"cc0", r"cc0 1 0"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd", r"cc by nc nd [1-4] [05]"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv\w*", None),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa", r"cc by nc sa [1-4] [05]"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike", None),
    ("cc-by-nc", "cc by nc", r"cc by nc", r"cc by nc [1-4] [05]"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial", None),
    ("cc-by-sa", "cc by sa", r"cc by sa", r"cc by sa [1-4] [05]"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike", None),
    ("cc-by-nd", "cc by nd", r"cc by nd", r"cc by nd [1-4] [05]"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv\w*", None),
    ("cc-by", "cc by", r"cc by", r"cc by [1-4] [05]"),
    ("cc-by", "creative commons", r"creative commons attribution", None),
    ("public-domain", "public domain", r"public domain", r"public domain"),
)
# How a text invokes a license, from the surest to the vaguest: priority and pattern, where
# {name} and {tag} stand for a license's name and SPDX identifier.
FORMS = (
    (0, r"spdx license identifier (?:{tag})"),
    (1, r"licensed (?:\w+ ){{0,3}}?under (?:the |an? )?(?:terms of the )?(?:{name})(?: licen[cs]e)?(?: version \d+(?: \d+)?)?"),
    (1, r"(?:released|distributed|provided|published|available|covered) (?:\w+ ){{0,3}}?under (?:the )?(?:terms of the )?"
        r"(?=(?:\w+ ){{1,8}}?licen[cs]e)(?:{name})(?: licen[cs]e)?(?: version \d+(?: \d+)?)?"),
    (1, r"(?:subject to|governed by|in accordance with|permitted by) (?:the )?(?:terms of )?(?:the )?(?:{name}) licen[cs]e"),
    (2, r"licen[cs]e (?:is )?(?:the )?(?:{name})"),
    (2, r"(?:dual|also|jointly) licensed (?:\w+ ){{0,3}}?(?:{name})"),
    (3, r"(?:{name}) licen[cs]ed?"),
)
# Phrases that a scan always reports, wherever their words stand in a row.
PINNED_PHRASES = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))
# Every form contains this.
FORM_GATE = "licen"
# Sentences that tell a license by its own text: label, keyword that the sentence contains, pattern.
SENTENCES = (
    ("mit", "obtaining a copy of this software", r"permission is hereby granted free of charge to any person obtaining a copy of this software"
        r"(?: and associated documentation(?: files)?)?"),
    ("boost", "person or organization obtaining", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("ofl", "copy of the font software", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("isc", "with or without fee is hereby granted", r"permission to use copy modify and(?: or)? distribute this software for any purpose "
        r"with or without fee is hereby granted provided that"),
    ("bsd", "with or without fee is hereby granted", r"permission to use copy modify and(?: or)? distribute this software for any purpose "
        r"with or without fee is hereby granted(?! provided)"),
    ("postgresql", "without a written agreement", r"for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd", "source and binary forms", r"redistributions? and use in source and binary forms(?: with or without modification)?(?: are permitted)?"),
    ("bsd-3-clause", "endorse or promote products", r"neither the names? of (?:\S+ ){1,20}?may be used to endorse or promote products"),
    ("bsd-4-clause", "all advertising materials", r"all advertising materials mentioning features or use of this software must display"),
    ("apache-2", "conditions for use reproduction", r"terms and conditions for use reproduction and distribution"),
    ("zlib", "altered source versions", r"altered source versions must be plainly marked as such"),
    ("artistic", "a package may be copied", r"state the conditions under which a package may be copied"),
    ("wtfpl", "do what the fuck you want", r"you just do what the fuck you want to"),
    ("unlicense", "free and unencumbered", r"free and unencumbered software released into the public domain"),
    ("cc0", "associated a work with this deed", r"associated a work with this deed has dedicated the work to the public domain"),
    ("public-domain", "the public domain", r"(?:released|dedicated|placed|put|donated|contributed|committed) (?:\S+ ){0,4}?(?:in|into|to) the public domain"),
    ("public-domain", "the public domain", r"this (?:\S+ ){1,3}?is (?:\S+ )?in the public domain"),
)
# The notices that these licenses ask for, and their headings, name the version well after the license.
GNU_LICENSES = (
    ("gpl-1", "general public license", r"1", r"february 1989"),
    ("gpl-2", "general public license", r"2", r"june 1991"),
    ("gpl-3", "general public license", r"3", r"29 june 2007"),
    ("lgpl-2", "library general public license", r"2", r"june 1991"),
    ("lgpl-2.1", "lesser general public license", r"2 1", r"february 1999"),
    ("lgpl-3", "lesser general public license", r"3", r"29 june 2007"),
    ("agpl-3", "affero general public license", r"3", r"19 november 2007"),
)
GNU_NOTICE = (r"(?:redistribute it and or modify it )?under the terms of the (?:gnu )?{name} as published by the free software foundation "
              r"(?:either )?version {version}(?: 0)? of the license(?: or at your option any later version)?")
GNU_HEADING = r"gnu {name} version {version} {date}"
NOTICES = (
    ("mpl-2", "mozilla public license", r"subject to the terms of the mozilla public license v(?:ersion)? 2 0"),
    ("mpl-2", "mozilla public license", r"mozilla public license version 2 0 1 definitions"),
    ("mpl-1.1", "mozilla public license", r"subject to the mozilla public license version 1 1"),
    ("epl", "eclipse public license", r"under the terms of the eclipse public license v?(?:ersion )?[12] 0"),
    ("cddl", "common development and distribution", r"subject to the terms of the common development and distribution license"),
    ("apache-2", "apache license", r"apache license version 2 0 january 2004"),
    ("bsd", "a bsd style license", r"governed by a bsd style license(?: that can be found in the license file)?"),
    ("mit", "an mit style license", r"governed by an mit style license(?: that can be found in the license file)?"),
)
# Confidence of a detection by priority.
CONFIDENCE = (1.0, 0.9, 0.7, 0.5)

BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A signature: ``pattern`` runs only where ``keyword`` occurs; a lower ``priority`` wins.

    ``gate`` is a string that every match needs too, shared by many rules; the keyword by default.
    """

    label: str
    keyword: str
    pattern: str
    priority: int
    pinned: bool = False
    gate: str | None = None


def default_rules() -> list[Rule]:
    """Every license name in every form, the pinned phrases, and the sentences and notices of licenses."""
    pinned = [Rule(label, phrase, phrase, 0, True) for phrase, label in PINNED_PHRASES]
    sentences = [Rule(label, keyword, pattern, 1) for label, keyword, pattern in SENTENCES]
    sentences += [Rule(label, keyword, pattern, 1, gate=FORM_GATE) for label, keyword, pattern in NOTICES]
    sentences += [Rule(label, name, text.format(name=name, version=version, date=date), 1, gate=FORM_GATE)
                  for label, name, version, date in GNU_LICENSES for text in (GNU_NOTICE, GNU_HEADING)]
    return pinned + sentences + [
        Rule(label, " spdx" if "{tag}" in form else f" {keyword}", form.format(name=name, tag=tag), priority, gate=FORM_GATE)
        for priority, form in FORMS for label, keyword, name, tag in LICENSES if tag or "{tag}" not in form]


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _rules_sql(rules: list[Rule]) -> str:
    rows = (f"named_struct('label', {_text(r.label)}, 'rule', {i}, 'keyword', {_text(r.keyword)}, 'pattern', "
            f"{_text(f'(?<= )({r.pattern})(?= )')}, 'priority', {r.priority}, 'pinned', {str(r.pinned).lower()})"
            for i, r in enumerate(rules))
    return f"array({', '.join(rows)})"


def _gate_sql(rules: list[Rule]) -> str:
    """Whether any rule can match; a gate that contains another one is not needed."""
    gates = {r.gate or r.keyword for r in rules}
    needed = sorted(g for g in gates if not any(o != g and o in g for o in gates))
    return " OR ".join(f"contains(_words, {_text(g)})" for g in needed) or "false"


def _spaces(text: str) -> str:
    return f"(length({text}) - length(replace({text}, ' ', '')))"


_SPAN = "struct<label:string,rule:int,priority:int,pinned:boolean,start:int,end:int>"

# Each match is put between two marks; cutting at the first mark leaves pieces that begin with
# a match, and the spaces passed so far are the number of words before it.
_MATCHES = rf"""flatten(transform(filter({{rules}}, r -> contains(_words, r.keyword)), r -> element_at(transform(
    array(split(regexp_replace(_words, r.pattern, '\u0001$1\u0002'), '\u0001')), parts ->
    aggregate(slice(parts, 2, size(parts)),
      named_struct('at', {_spaces('parts[0]')} - 1, 'found', cast(array() as array<{_SPAN}>)),
      (a, part) -> named_struct('at', a.at + {_spaces('part')}, 'found', concat(a.found, array(named_struct(
        'label', r.label, 'rule', r.rule, 'priority', r.priority, 'pinned', r.pinned, 'start', a.at,
        'end', a.at + 1 + {_spaces("substring_index(part, '\u0002', 1)")})))),
      a -> a.found)), 1)))"""

# In order of start, longest first and then as the rules are listed, an interval is covered if
# one before it of the same or a higher priority reaches as far.
_UNCOVERED = f"""aggregate(array_sort(_found, (x, y) -> CASE
      WHEN x.start <> y.start THEN x.start - y.start WHEN x.end <> y.end THEN y.end - x.end
      WHEN x.priority <> y.priority THEN x.priority - y.priority
      ELSE x.rule - y.rule END),
    named_struct('ends', array(-1, -1, -1, -1), 'kept', cast(array() as array<{_SPAN}>)),
    (a, d) -> named_struct(
      'ends', transform(a.ends, (e, i) -> IF(i >= d.priority, greatest(e, d.end), e)),
      'kept', IF(d.pinned OR a.ends[d.priority] < d.end, concat(a.kept, array(d)), a.kept)),
    a -> a.kept)"""


def scan_licenses(docs: DataFrame, text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """``docs`` with ``n_words`` and ``detections``: an array of the intervals that hold, each
    with its label, priority, whether its rule is pinned, first word and word after the last.
    """
    rules = default_rules() if rules is None else rules
    cleaned = F.translate(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), BREAKS, " "), _UPPER, _LOWER)
    # the row travels as a struct, out of the way of the names used here
    words = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"),
                        F.concat(F.lit(" "), F.trim(cleaned), F.lit(" ")).alias("_words"))
    none = f"cast(array() as array<{_SPAN}>)"
    found = words.withColumn("_found", F.expr(f"CASE WHEN {_gate_sql(rules)} THEN {_MATCHES.format(rules=_rules_sql(rules))} ELSE {none} END"))
    return found.select(
        *[F.col(f"_doc.`{c}`") for c in docs.columns if c not in ("n_words", "detections")],
        F.expr(f"CAST(IF(_words = '  ', 0, {_spaces('_words')} - 1) AS BIGINT)").alias("n_words"),
        F.expr(f"IF(size(_found) = 0, {none}, {_UNCOVERED})").alias("detections"))


def license_report(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per document: the pinned phrases' count, places and labels, all labels, and the
    confidence of the surest detection (0 without one).
    """
    scanned = scan_licenses(docs.select("doc_id", text), text)
    pinned = scanned.withColumn("_pinned", F.expr("filter(detections, d -> d.pinned)"))
    confidence = "array(" + ", ".join(f"{c}D" for c in CONFIDENCE) + ")"
    return pinned.selectExpr(
        "doc_id", "n_words", "CAST(size(_pinned) AS BIGINT) AS n_base",
        "CAST(array_min(_pinned.start) AS BIGINT) AS first_word", "CAST(array_max(_pinned.start) AS BIGINT) AS last_word",
        "array_join(array_sort(array_distinct(_pinned.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(detections.label)), ',') AS labels",
        f"coalesce(get({confidence}, array_min(detections.priority)), 0D) AS score",
        "detections")
