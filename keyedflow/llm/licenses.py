"""License notices in texts, by signature rules over words.

Each license has a name pattern and a keyword. A rule is a phrase around such a name, or words of the license text; rules of higher priority are more
telling. Only texts with a word that some rule can't do without are looked at, and there only the rules whose keyword occurs. Of
overlapping finds, one that lies inside another is dropped; of finds over the same words the higher priority stays.

Words are runs of ASCII letters, digits and non-ASCII characters; only ASCII letters are lower-cased. Null and empty
texts have no words and no finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.tables import unused_name

# Phrases that always count, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# License label: keyword that must occur, and the pattern of its name in words.
NAMES = {
    "mit": ("mit", "mit"),
    "apache-1.1": ("apache", "apache(?: software)?(?: license)?(?: version| v)? 1 1"),
    "apache-2": ("apache", "apache(?: software)?(?: license)?(?: version| v)? 2(?: 0)?"),
    "gpl-2": ("gpl", "gpl ?v?2(?: 0)?(?: only| or later)?"),
    "gpl-3": ("gpl", "gpl ?v?3(?: 0)?(?: only| or later)?"),
    "gnu-gpl-2": ("gnu", "gnu general public license(?: version| v)? 2"),
    "gnu-gpl-3": ("gnu", "gnu general public license(?: version| v)? 3"),
    "lgpl-2.1": ("lgpl", "lgpl ?v?2 1"),
    "lgpl-3": ("lgpl", "lgpl ?v?3(?: 0)?"),
    "agpl-3": ("agpl", "agpl ?v?3(?: 0)?"),
    "bsd": ("bsd", "bsd"),
    "bsd-2-clause": ("bsd", "(?:bsd 2 clause|simplified bsd|2 clause bsd)"),
    "bsd-3-clause": ("bsd", "(?:bsd 3 clause|new bsd|modified bsd|3 clause bsd)"),
    "mpl-1.1": ("mozilla", "mozilla public license(?: version| v)? 1 1"),
    "mpl-2": ("mozilla", "mozilla public license(?: version| v)? 2(?: 0)?"),
    "epl-1": ("eclipse", "eclipse public license(?: version| v)? 1(?: 0)?"),
    "epl-2": ("eclipse", "eclipse public license(?: version| v)? 2(?: 0)?"),
    "cddl-1": ("cddl", "cddl(?: 1 0)?"),
    "isc": ("isc", "isc"),
    "zlib": ("zlib", "zlib(?: libpng)?"),
    "boost-1": ("boost", "boost software license(?: 1 0)?"),
    "artistic-2": ("artistic", "artistic license(?: 2 0)?"),
    "unlicense": ("unlicense", "unlicense"),
    "wtfpl": ("wtfpl", "wtfpl"),
    "cc0": ("cc0", "cc0(?: 1 0)?"),
    "cc-by": ("cc", "cc by(?: [1-4] [05])?"),
    "cc-by-sa": ("cc", "cc by sa(?: [1-4] [05])?"),
    "cc-by-nd": ("cc", "cc by nd(?: [1-4] [05])?"),
    "cc-by-nc": ("cc", "cc by nc(?: [1-4] [05])?"),
    "cc-by-nc-sa": ("cc", "cc by nc sa(?: [1-4] [05])?"),
    "cc-by-nc-nd": ("cc", "cc by nc nd(?: [1-4] [05])?"),
    "creative-commons": ("creative", "creative commons(?: attribution)?"),
    "gfdl": ("gnu", "gnu free documentation license"),
    "ofl-1.1": ("ofl", "(?:sil )?ofl(?: 1 1)?"),
    "odbl": ("odbl", "odbl(?: 1 0)?"),
    "ms-pl": ("microsoft", "microsoft public license"),
    "eupl-1.2": ("eupl", "eupl(?: 1 2)?"),
    "postgresql": ("postgresql", "postgresql"),
    "python-2": ("psf", "psf(?: 2 0)?"),
    "openssl": ("openssl", "openssl"),
    "sspl-1": ("sspl", "sspl(?: 1 0)?"),
    "x11": ("x11", "x11"),
    "proprietary": ("proprietary", "proprietary"),
}

# Words of license texts and file headers: label, keyword that must occur, pattern.
SIGNATURES = [
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("boost-1", "permission", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", "permission", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "neither", "neither the name of .{1,80} may be used to endorse or promote products derived from this software"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("apache-2", "apache", "licensed under the apache license version 2 0 the license"),
    ("gnu-gpl-2", "gnu", "gnu general public license as published by the free software foundation either version 2"),
    ("gnu-gpl-3", "gnu", "gnu general public license as published by the free software foundation either version 3"),
    ("lgpl-2.1", "gnu", "gnu lesser general public license as published by the free software foundation either version 2 1"),
    ("lgpl-3", "gnu", "gnu lesser general public license as published by the free software foundation either version 3"),
    ("agpl-3", "gnu", "gnu affero general public license as published by the free software foundation either version 3"),
    ("mpl-2", "mozilla", "subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("cc0", "waived", "has waived all copyright and related or neighboring rights"),
    ("ofl-1.1", "sil", "this font software is licensed under the sil open font license version 1 1"),
    ("proprietary", "rights", "all rights reserved unauthorized copying of this file"),
]

# Phrase around a name, priority, and how sure a find is. All but the last need one of FRAME_WORDS.
FRAMES = [
    ("spdx license identifier {}", 5, 0.99),
    ("(?:licensed|released|distributed|available|published) under (?:the |a )?(?:terms of the )?{}(?: license)?", 4, 0.95),
    ("under (?:the |a )?(?:terms of the )?{} licen[cs]e", 4, 0.9),
    ("licen[cs]ed? {}", 3, 0.8),
    ("(?:the )?{} licen[cs]e", 2, 0.7),
    ("{}", 1, 0.5),
]
FRAME_WORDS = ["licence", "license", "spdx", "released", "distributed", "available", "published"]
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_OTHER = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def rules() -> list[tuple[str, str, str, int, float, bool]]:
    """All rules: label, keyword, pattern over words, priority, how sure a find is, and whether it always stays."""
    rows = [(label, phrase.split()[0], phrase, 7, 1.0, True) for phrase, label in PHRASES.items()]
    rows += [(label, keyword, pattern, 6, 0.99, False) for label, keyword, pattern in SIGNATURES]
    for label, (keyword, name) in NAMES.items():
        frames = FRAMES if _telling(keyword, name) else FRAMES[:-1]
        rows += [(label, keyword, frame.format(name), priority, sure, False) for frame, priority, sure in frames]
    return rows


def _telling(keyword: str, name: str) -> bool:
    """Whether the bare name says enough: only where it can't be an everyday word."""
    return "license" in name or keyword in ("cc", "gpl", "lgpl", "agpl", "wtfpl", "cc0")


def gate() -> str:
    """A pattern found in every text that a rule finds something in: the start of a word which the rule can't do without."""
    words = {*FRAME_WORDS, *(keyword for _, keyword, _ in SIGNATURES), *(keyword for keyword, name in NAMES.values() if _telling(keyword, name))}
    return rf"(?i)(?<![a-z0-9\x80-\x{{10FFFF}}])(?:{'|'.join(sorted(words))})"


def _rules() -> Column:
    fields = ("label", "keyword", "pattern", "priority", "sure", "always")
    return F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip(fields, row, strict=True))) for row in rules()))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def _finds(words: Column, rule: Column) -> Column:
    """Every place of a rule in `` word word ... ``: first and last word counted from 0, and the rule's fields."""
    pattern = F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )"))
    gaps, matches = F.split(words, pattern, -1), F.regexp_extract_all(words, pattern, F.lit(0))
    steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda g, m: F.struct(_spaces(g).alias("gap"), _spaces(m).alias("more")))
    kind = "struct<at:int,finds:array<struct<first:int,last:int>>>"

    def step(done: Column, x: Column) -> Column:
        first = done["at"] + x["gap"]
        find = F.struct(first.alias("first"), (first + x["more"]).alias("last"))
        return F.struct((first + x["more"]).alias("at"), F.concat(done["finds"], F.array(find)).alias("finds")).cast(kind)

    places = F.aggregate(steps, F.struct(F.lit(-1), F.array()).cast(kind), step)["finds"]
    return F.transform(places, lambda p: F.struct(p["first"].alias("first"), (-p["last"]).alias("end"), (-rule["priority"]).alias("rank"), rule["label"].alias("label"), rule["sure"].alias("sure"), rule["always"].alias("always")))


def license_finds(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``n_words`` and ``finds``, the array of places (first, last, label, sure, always).

    ``always`` marks the fixed phrases of ``PHRASES``, which stay even inside a longer find.
    """
    words, found, total = (unused_name(docs, x) for x in ("words", "finds", "n_words"))
    plain = F.trim(F.regexp_replace(F.translate(F.col(text), _UPPER, _UPPER.lower()), _OTHER, " "))
    out = docs.withColumn(total, F.coalesce(F.regexp_count(F.col(text), F.lit(_WORD)), F.lit(0)).cast("long"))
    out = out.withColumn(words, F.when(F.col(text).rlike(gate()), F.concat(F.lit(" "), plain, F.lit(" "))))
    usable = F.filter(_rules(), lambda r: F.contains(F.col(words), F.concat(F.lit(" "), r["keyword"])))
    finds = F.array_sort(F.flatten(F.transform(usable, lambda r: _finds(F.col(words), r))))
    out = out.withColumn(found, F.when(F.col(words).isNotNull(), finds))
    # Sorted by first word, then longest, then priority: a find is inside another if an earlier one ends as late.
    kind = "struct<reach:int,kept:array<struct<first:int,last:int,label:string,sure:double,always:boolean>>>"

    def keep(done: Column, x: Column) -> Column:
        own = F.struct(x["first"].alias("first"), (-x["end"]).alias("last"), x["label"].alias("label"), x["sure"].alias("sure"), x["always"].alias("always"))
        inside = (-x["end"]) <= done["reach"]
        kept = F.when(inside & ~x["always"], done["kept"]).otherwise(F.concat(done["kept"], F.array(own)))
        return F.struct(F.greatest(done["reach"], -x["end"]).alias("reach"), kept.alias("kept")).cast(kind)

    kept = F.aggregate(F.coalesce(F.col(found), F.array().cast("array<struct<first:int,end:int,rank:int,label:string,sure:double,always:boolean>>")), F.struct(F.lit(-1), F.array()).cast(kind), keep)["kept"]
    return out.withColumn(found, kept).drop(words)
