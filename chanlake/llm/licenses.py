"""Licence notices in texts, found by ordered signature rules.

A rule is a regular expression over the words of a text, a keyword that the
text must hold before the expression is tried, and a priority.  A detection
that lies inside another one is dropped, so "Apache License 2.0" inside a
licence grant does not count twice; of rules that match the same words the
one with the best priority stays.  All of it runs as Spark expressions.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.llm.spans import matches

_BETWEEN_WORDS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Phrases whose every place is reported, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Licences: label, keyword, names as they are written (words only), identifier in file headers.
LICENSES = [
    ("0bsd", "bsd", "zero clause bsd( license)?|bsd zero clause license", "0bsd"),
    ("afl-3", "academic", "academic free license( version)?( v ?| )3( 0)?", "afl 3 0"),
    ("agpl-3", "affero", "gnu affero general public license( version)?( v ?| )3( 0)?", "agpl 3 0( only| or later)?"),
    ("apache-1", "apache", "apache( software)? license( version)?( v ?| )1( [01])?", "apache 1 [01]"),
    ("apache-2", "apache", "apache( software)? license( version)?( v ?| )2( 0)?", "apache 2 0"),
    ("apsl-2", "apple", "apple public source license( version)?( v ?| )2( 0)?", "apsl 2 0"),
    ("artistic-2", "artistic", "artistic license( version)?( v ?| )2( 0)?", "artistic 2 0"),
    ("bsd-2", "bsd", "(simplified|2 clause|two clause|freebsd) bsd license|bsd (2|two) clause( license)?", "bsd 2 clause"),
    ("bsd-3", "bsd", "(new|revised|modified|3 clause|three clause) bsd license|bsd (3|three) clause( license)?",
     "bsd 3 clause"),
    ("bsd-4", "bsd", "(original|4 clause|four clause) bsd license|bsd (4|four) clause( license)?", "bsd 4 clause"),
    ("bsl-1", "boost", "boost software license( version)?( v ?| )1( 0)?", "bsl 1 0"),
    ("busl-1.1", "business", "business source license( version)?( v ?| )1( 1)?", "busl 1 1"),
    ("cc-by", "by", "(cc|creative commons) by( [1-4] [05])?(?! (nc|nd|sa))",
     "cc by [1-4] [05]"),
    ("cc-by-nc", "nc", "(cc|creative commons) by nc( [1-4] [05])?(?! (nd|sa))", "cc by nc [1-4] [05]"),
    ("cc-by-nc-nd", "nd", "(cc|creative commons) by nc nd( [1-4] [05])?", "cc by nc nd [1-4] [05]"),
    ("cc-by-nc-sa", "sa", "(cc|creative commons) by nc sa( [1-4] [05])?", "cc by nc sa [1-4] [05]"),
    ("cc-by-nd", "nd", "(cc|creative commons) by nd( [1-4] [05])?", "cc by nd [1-4] [05]"),
    ("cc-by-sa", "sa", "(cc|creative commons) by sa( [1-4] [05])?", "cc by sa [1-4] [05]"),
    ("cc0", "cc0", "cc0( 1 0)?( universal)?", "cc0 1 0"),
    ("cddl-1", "common", "common development and distribution license( version)?(( v ?| )1( [01])?)?", "cddl 1 [01]"),
    ("cecill-2", "cecill", "cecill( free software)?( license)?( agreement)?( v)?( ?2( [01])?)?", "cecill 2 [01]"),
    ("cpl-1", "common", "common public license( version)?(( v ?| )1( 0)?)?", "cpl 1 0"),
    ("ecl-2", "educational", "educational community license( version)?( v ?| )2( 0)?", "ecl 2 0"),
    ("epl-1", "eclipse", "eclipse public license( version)?( v ?| )1( 0)?", "epl 1 0"),
    ("epl-2", "eclipse", "eclipse public license( version)?( v ?| )2( 0)?", "epl 2 0"),
    ("eupl-1.2", "european", "european union public licen[cs]e( version)?(( v ?| )1 2)?", "eupl 1 2"),
    ("gfdl-1", "documentation", "gnu free documentation license( version)?(( v ?| )1( [123])?)?", "gfdl 1 [123]( only| or later)?"),
    ("gpl-2", "gnu", "gnu general public license( version)?( v ?| )2( 0)?|gnu gpl ?v? ?2", "gpl 2 0( only| or later)?"),
    ("gpl-3", "gnu", "gnu general public license( version)?( v ?| )3( 0)?|gnu gpl ?v? ?3", "gpl 3 0( only| or later)?"),
    ("isc", "isc", "isc license", "isc"),
    ("lgpl-2.1", "gnu", "gnu (lesser|library) general public license( version)?( v ?| )2( [01])?", "lgpl 2 [01]( only| or later)?"),
    ("lgpl-3", "gnu", "gnu lesser general public license( version)?( v ?| )3( 0)?", "lgpl 3 0( only| or later)?"),
    ("lppl-1.3", "latex", "latex project public license( version)?(( v ?| )1 3[ac]?)?", "lppl 1 3[ac]"),
    ("mit", "mit", "mit license", "mit"),
    ("mit-0", "mit", "mit no attribution( license)?", "mit 0"),
    ("mpl-1.1", "mozilla", "mozilla public license( version)?( v ?| )1( [01])?", "mpl 1 [01]"),
    ("mpl-2", "mozilla", "mozilla public license( version)?( v ?| )2( 0)?", "mpl 2 0"),
    ("ms-pl", "microsoft", "microsoft public license", "ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal license", "ms rl"),
    ("ncsa", "illinois", "(university of )?illinois( ncsa)? open source license", "ncsa"),
    ("odbl-1", "database", "open (data commons open )?database license( v)?( ?1 0)?", "odbl 1 0"),
    ("ofl-1.1", "font", "(sil )?open font license( version)?(( v ?| )1 1)?", "ofl 1 1"),
    ("osl-3", "open", "open software license( version)?( v ?| )3( 0)?", "osl 3 0"),
    ("php-3", "php", "php license( version)?(( v ?| )3( 01?)?)?", "php 3 01?"),
    ("postgresql", "postgresql", "postgresql license", "postgresql"),
    ("psf-2", "python", "python software foundation license( version)?(( v ?| )2)?", "psf 2 0|python 2 0"),
    ("ruby", "ruby", "ruby license", "ruby"),
    ("sspl-1", "server", "server side public license( version)?(( v ?| )1)?", "sspl 1 0"),
    ("unlicense", "unlicense", "the unlicense", "unlicense"),
    ("upl-1", "universal", "universal permissive license( version)?(( v ?| )1 0)?", "upl 1 0"),
    ("wtfpl", "wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib( libpng)? license", "zlib"),
    ("zpl-2", "zope", "zope public license( version)?( v ?| )2( [01])?", "zpl 2 [01]"),
]

# Further names of these licences, with a keyword that each of them holds.
NAMES = [
    ("agpl-3", "agplv3", "(gnu )?agplv3"),
    ("agpl-3", "agpl", "(gnu )?agpl( version)?( v ?| )3( 0)?"),
    ("apache-2", "apache", "apache 2( 0)? licen[cs]e|apache licen[cs]e v2( 0)?"),
    ("bsd-2", "bsd", "bsd 2 clause licen[cs]e"),
    ("bsd-2", "freebsd", "freebsd licen[cs]e"),
    ("cc-by", "attribution", "creative commons attribution(?! (non ?commercial|no ?deriv|share ?alike))"
                             "( ([1-4] [05]|international|unported|generic|public|licen[cs]e))*"),
    ("cc-by-nc", "attribution", "creative commons attribution non ?commercial(?! (no ?deriv|share ?alike))( [1-4] [05])?"),
    ("cc-by-nc-nd", "attribution", "creative commons attribution non ?commercial no ?deriv(ative)?(s| works)?( [1-4] [05])?"),
    ("cc-by-nc-sa", "attribution", "creative commons attribution non ?commercial share ?alike( [1-4] [05])?"),
    ("cc-by-nd", "attribution", "creative commons attribution no ?deriv(ative)?(s| works)?( [1-4] [05])?"),
    ("cc-by-sa", "attribution", "creative commons attribution share ?alike( [1-4] [05])?"),
    ("cc0", "zero", "creative commons zero( v?1 0)?( universal)?"),
    ("gpl-2", "gplv2", "(gnu )?gplv2"),
    ("gpl-2", "gpl", "(gnu )?gpl( version)?( v ?| )2( 0)?"),
    ("gpl-3", "gplv3", "(gnu )?gplv3"),
    ("gpl-3", "gpl", "(gnu )?gpl( version)?( v ?| )3( 0)?"),
    ("lgpl-2.1", "lgplv2", "(gnu )?lgplv2( 1)?"),
    ("lgpl-2.1", "lgpl", "(gnu )?lgpl( version)?( v ?| )2( 1)?"),
    ("lgpl-3", "lgplv3", "(gnu )?lgplv3"),
    ("lgpl-3", "lgpl", "(gnu )?lgpl( version)?( v ?| )3( 0)?"),
    ("mit", "expat", "expat licen[cs]e"),
    ("mit", "x11", "x11 licen[cs]e"),
    ("mpl-2", "mpl", "mpl( version)?( v ?| )2( 0)?"),
    ("mpl-1.1", "mpl", "mpl( version)?( v ?| )1 1"),
]

_PUBLISHED = "(as )?published by the free software foundation (either )?version"
_BSD = "redistribution and use in source and binary forms"

# Sentences of standard file headers and of the licences themselves: label, words that the text must hold, expression
# (the same words if none is given).  Look-aheads tell apart licences that share a sentence.
TEXTS = [
    ("agpl-3", "gnu affero general public license", f"gnu affero general public license {_PUBLISHED} 3"),
    ("agpl-3", "remote network interaction use with the gnu general public license", None),
    ("afl-3", "licensed under the academic free license version 3 0", None),
    ("apache-1", "products derived from this software may not be called apache", None),
    ("apache-2", "you may not use this file except in compliance with the license", "licensed under the apache license version 2 0 the "
     "license you may not use this file except in compliance with the license"),
    ("apache-2", "www apache org licenses license 2 0", None),
    ("apache-2", "terms and conditions for use reproduction and distribution", "apache license version 2 0 january 2004 .{0,60}"
     "terms and conditions for use reproduction and distribution"),
    ("apache-2", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable", None),
    ("artistic-2", "everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not "
     "allowed preamble this license establishes the terms under which a given free software package", None),
    ("bsd-2", _BSD, f"{_BSD}(?!.{{0,1800}} (endorse or promote|all advertising materials) )"),
    ("bsd-3", _BSD, f"{_BSD}(?!.{{0,1500}} all advertising materials )(?=.{{0,1500}} (neither the name|the names? of) .{{1,300}}"
     "endorse or promote )"),
    ("bsd-4", _BSD, f"{_BSD}(?=.{{0,1500}} all advertising materials mentioning features )"),
    ("bsl-1", "to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
     None),
    ("busl-1.1", "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production "
     "use of the licensed work", None),
    ("cc-by", "creativecommons org licenses by", "creativecommons org licenses by(?! (nc|nd|sa) )( [1-4] [05])?"),
    ("cc-by-nc", "creativecommons org licenses by nc", "creativecommons org licenses by nc(?! (nd|sa) )( [1-4] [05])?"),
    ("cc-by-nc-nd", "creativecommons org licenses by nc nd", None),
    ("cc-by-nc-sa", "creativecommons org licenses by nc sa", None),
    ("cc-by-nd", "creativecommons org licenses by nd", None),
    ("cc-by-sa", "creativecommons org licenses by sa", None),
    ("cc0", "creativecommons org publicdomain zero", None),
    ("cc0", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives", None),
    ("cddl-1", "the contents of this file are subject to the terms of the common development and distribution license", None),
    ("epl-1", "www eclipse org legal epl v10 html", None),
    ("epl-2", "www eclipse org legal epl 2 0", None),
    ("epl-2", "the accompanying program is provided under the terms of this eclipse public license", None),
    ("gfdl-1", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation "
     "license", None),
    ("gpl-2", "gnu general public license", f"gnu general public license {_PUBLISHED} 2"),
    ("gpl-2", "gnu general public license version 2 june 1991", None),
    ("gpl-3", "gnu general public license", f"gnu general public license {_PUBLISHED} 3"),
    ("gpl-3", "gnu general public license version 3 29 june 2007", None),
    ("gpl-3", "the gnu general public license is a free copyleft license for software and other kinds of works", None),
    ("isc", "distribute this software for any purpose with or without fee is hereby granted",
     "permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted provided"),
    ("0bsd", "distribute this software for any purpose with or without fee is hereby granted",
     "permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted the software"),
    ("lgpl-2.1", "published by the free software foundation", f"gnu (lesser|library) general public license {_PUBLISHED} 2( 1)?"),
    ("lgpl-3", "gnu lesser general public license", f"gnu lesser general public license {_PUBLISHED} 3"),
    ("lgpl-3", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3", None),
    ("lppl-1.3", "distributed and or modified under the conditions of the latex project public license", None),
    ("mit", "to deal in the software without restriction", "to deal in the software without restriction"
     "(?!.{0,400} furnished to do so the software is provided )"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
     "software", None),
    ("mit-0", "furnished to do so the software is provided", None),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1", None),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", None),
    ("mpl-2", "mozilla org mpl 2 0", None),
    ("ms-pl", "if you use the software you accept this license", "microsoft public license ms pl .{0,200}if you use the software you "
     "accept this license"),
    ("ncsa", "to deal with the software without restriction", None),
    ("ofl-1.1", "this font software is licensed under the sil open font license", None),
    ("ofl-1.1", "to any person obtaining a copy of the font software", None),
    ("php-3", "this source file is subject to version 3 0", "this source file is subject to version 3 01? of the php license"),
    ("postgresql", "distribute this software and its documentation for any purpose without fee and without a written agreement is "
     "hereby granted", None),
    ("psf-2", "psf hereby grants licensee a nonexclusive royalty free world wide license", None),
    ("sspl-1", "if you make the functionality of the program or a modified version available to third parties as a service", None),
    ("unlicense", "this is free and unencumbered software released into the public domain", None),
    ("unlicense", "unlicense org", None),
    ("upl-1", "any and all copyright rights in the software and any and all patent rights owned or freely licensable", None),
    ("wtfpl", "do what the fuck you want to", "do what the fuck you want to( public license)?"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software", None),
    ("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software", None),
]

# Ways to refer to a licence, from the clearest on: expression around the name, and the trust it earns.
HEADER, GRANT, TERMS, MENTION = "header", "grant", "terms", "mention"
FORMS = {
    HEADER: (r"spdx license identifier ({id})", 1.0),
    GRANT: (r"(licensed|released|distributed|published|available|provided) under (the |a )?({name})", 0.9),
    TERMS: (r"(under|subject to|see|accept) (the )?terms( and conditions)? of (the )?({name})", 0.8),
    MENTION: (r"({name})", 0.5),
}


# Every signature holds one of these.
COMMON_PARTS = ("licen", " spdx ", " cc", "creative commons", " gpl", " lgpl", " agpl", " mpl ", " bsd ", " wtfpl ", " cecill ",
                " redistribution and use ", " hereby granted ", " without restriction ", " public domain ",
                " as a service ", " public license", " this software ", " copyright ", " do what the ", " font software ",
                " no attribution ", "creativecommons", " terms and conditions ", " hereby grants ", " hereby overtly ",
                " eclipse org ", " free software foundation ", " furnished to ", " this source file ", " source versions ")


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: str
    priority: int
    trust: float


def signature_rules() -> list[Rule]:
    """Sentences of headers and licences, and every form of reference for every licence, in order of priority."""
    sentences = [Rule(label, keyword, f"(?<= ){expression or keyword}(?= )", 0, 1.0) for label, keyword, expression in TEXTS]
    named = [*LICENSES, *((*name, None) for name in NAMES)]
    return sentences + [Rule(label, keyword if form != HEADER else "spdx",
                             f"(?<= ){expression.format(name=names, id=identifier)}(?= )", priority, trust)
                        for priority, (form, (expression, trust)) in enumerate(FORMS.items(), 1)
                        for label, keyword, names, identifier in named if form != HEADER or identifier]


def plain_text(text: Column) -> Column:
    """The lower-cased words of a text, each between single blanks."""
    spaced = F.translate(F.concat(F.lit(" "), text, F.lit(" ")), _BETWEEN_WORDS + _UPPER,
                         " " * len(_BETWEEN_WORDS) + _UPPER.lower())
    return F.regexp_replace(spaced, "  +", " ")


def word_number(words: Column, place: Column) -> Column:
    """Number of the word that starts at a character position of ``plain_text``."""
    before = F.substr(words, F.lit(1), place)
    return F.length(before) - F.length(F.replace(before, F.lit(" "))) - 1


def find_licenses(docs: DataFrame, text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """``docs`` with the licence notices of each whole text; input columns with the added names are replaced.

    Adds ``n_words``; ``phrases`` (every place of a fixed phrase) and
    ``notices`` (what the signature rules find, without detections inside
    others), both arrays of ``label`` and the number of the first word
    ``word``, notices also with ``trust`` (0 to 1).  A null or empty text has
    no words and no notices.
    """
    listed = [asdict(rule) | {"keyword": f" {rule.keyword} "} for rule in rules or signature_rules()]
    table = F.from_json(F.lit(json.dumps(listed)), "array<struct<label: string, keyword: string, pattern: string, "
                                                   "priority: int, trust: double>>")
    words = F.col("_words")

    no_places = F.expr("cast(array() as array<struct<label: string, word: int>>)")

    def phrase_places(phrase: str, label: str) -> Column:
        places = F.transform(matches(words, F.lit(f"(?<= ){phrase}(?= )")), lambda found: F.struct(
            F.lit(label).alias("label"), word_number(words, found["start"]).alias("word")))
        return F.when(F.contains(words, F.lit(f" {phrase} ")), places).otherwise(no_places)

    def detections(rule: Column) -> Column:
        return F.transform(matches(words, rule["pattern"]), lambda found: F.struct(
            found["start"].alias("start"), (-found["end"]).alias("until"), rule["priority"].alias("priority"),
            rule["label"].alias("label"), rule["trust"].alias("trust")))

    found = F.array_sort(F.flatten(F.transform(
        F.filter(table, lambda rule: F.contains(words, rule["keyword"])), detections)))
    none = F.expr("cast(array() as array<struct<label: string, word: int, trust: double>>)")
    # By start, the longest first: a detection lies inside another if an earlier one ends as late.
    outer = F.aggregate(found, F.struct(F.lit(0).alias("end"), none.alias("kept")), lambda state, item: F.when(
        -item["until"] <= state["end"], state).otherwise(F.struct((-item["until"]).alias("end"), F.concat(
            state["kept"], F.array(F.struct(item["label"].alias("label"),
                                            word_number(words, item["start"]).alias("word"),
                                            item["trust"].alias("trust")))).alias("kept"))))["kept"]
    speaks_of_rights = reduce(or_, (F.contains(words, F.lit(part)) for part in COMMON_PARTS))
    places = F.concat(*(phrase_places(phrase, label) for phrase, label in PHRASES.items()))
    return (docs.drop("n_words", "phrases", "notices", "_words")
            .withColumn("_words", plain_text(F.coalesce(F.col(text), F.lit(""))))
            .withColumn("n_words", (F.length("_words") - F.length(F.replace("_words", F.lit(" "))) - 1).cast("bigint"))
            .withColumn("phrases", places)
            .withColumn("notices", F.when(speaks_of_rights, outer).otherwise(none))
            .drop("_words"))
