"""License scan: find license texts, notices and mentions in documents.

Several hundred signature rules, each a regular expression over normalized words, run in the order
of their kind: full license wording, then notices, then mere mentions. A rule runs only on texts
that hold its keyword, and no rule runs on texts without any of a few anchor words. Where
detections overlap, one that lies within another of the same or a stronger kind is dropped, so "the
GNU general public license version 3" is not also reported as a general mention.

Everything is a Spark expression on the row itself; no row leaves its partition.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII but letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that always count, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Every text that a rule can match holds one of these.
ANCHORS = [" licen", " copyright", " reserved ", " public domain ", " permission ", " redistribution ",
           " warranties ", " advertising materials ", " endorse ", " altered ", " want to ", " proprietary ",
           " prohibited ", " gpl", " lgpl", " agpl", " cc ", " cc0", " creative commons ", " bsd ", " openrail ",
           " apache ", " unlicen", " warranty ", " good not evil ", " buy me a beer ", " openssl project "]

TEXT, NOTICE, MENTION = 0, 1, 2
CONFIDENCE = {TEXT: 1.0, NOTICE: 0.9, MENTION: 0.6}

# Wording that identifies a license by itself: label, keyword, expression.
LICENSE_TEXTS = [
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "noninfringement", "warranties of merchantability fitness for a particular purpose and noninfringement"),
    ("isc", "permission", "permission to use copy modify (and|and or) distribute this software for any purpose"),
    ("0bsd", "permission", "permission to use copy modify and or distribute this software for any purpose with or "
                           "without fee is hereby granted the software is provided"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", "endorse", "neither the names? of .{1,80}? may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display"),
    ("apache-2.0", "licensor", "licensor shall mean the copyright owner or entity authorized by the copyright owner"),
    ("apache-2.0", "compliance", "you may not use this file except in compliance with the license"),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu (lesser|library) "
                             "general public license"),
    ("agpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu affero general "
                             "public license"),
    ("mpl", "mozilla", "this source code form is subject to the terms of the mozilla public license"),
    ("epl", "eclipse", "this program and the accompanying materials are made available under the terms of the eclipse "
                       "public license"),
    ("zlib", "altered", "altered source versions must be plainly marked as such"),
    ("bsl-1.0", "boost", "boost software license version 1 0"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", "you just do what the fuck you want to"),
    ("ofl-1.1", "font", "this font software is licensed under the sil open font license"),
    ("cc0-1.0", "waived", "has waived all copyright and related or neighboring rights"),
    ("public-domain", "domain", "(dedicated to|released into|placed in|in) the public domain"),
    # The repeated group gives nothing back, so a long list of years needs no stack.
    ("copyright", "copyright", "copyright (c )?(19|20)[0-9]{2}(?: [12][0-9]{3})*+"),
    ("proprietary", "proprietary", "(proprietary and confidential|confidential and proprietary)"),
    ("proprietary", "prohibited", "(unauthorized|unauthorised) (copying|reproduction|distribution|use) .{0,80}?"
                                  "(is )?(strictly )?prohibited"),
    ("no-reuse", "permission", "(may|must) not be (reproduced|copied|republished|distributed) .{0,60}?without "
                               "(prior |written |express ){0,3}permission"),
    ("mit", "notice", "the above copyright notice and this permission notice shall be included in all copies"),
    ("bsd", "redistributions", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "contributors", "this software is provided by the copyright holders and contributors as is"),
    ("isc", "fitness", "the author disclaims all warranties with regard to this software including all implied warranties "
                       "of merchantability and fitness"),
    ("apache-2.0", "agreed", "unless required by applicable law or agreed to in writing software distributed under the "
                             "license is distributed on an as is basis"),
    ("apache-2.0", "perpetual", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge "
                                "royalty free irrevocable copyright license"),
    ("apache-1.1", "foundation", "this product includes software developed by the apache software foundation"),
    ("gpl", "verbatim", "everyone is permitted to copy and distribute verbatim copies of this license document"),
    ("gpl", "freedom", "the licenses for most software are designed to take away your freedom to share and change it"),
    ("gpl-3", "copyleft", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("gpl", "warranty", "this program is distributed in the hope that it will be useful but without any warranty"),
    ("lgpl", "library", "this library is distributed in the hope that it will be useful but without any warranty"),
    ("lgpl-3", "incorporates", "this version of the gnu lesser general public license incorporates the terms and conditions"),
    ("agpl-3", "cooperation", "the gnu affero general public license is a free copyleft license for software and other kinds "
                              "of works specifically designed to ensure cooperation with the community"),
    ("gfdl", "documentation", "permission is granted to copy distribute and or modify this document under the terms of the gnu free "
                          "documentation license"),
    ("mpl-2.0", "covered", "covered software is provided under this license on an as is basis"),
    ("mpl-1.1", "contents", "the contents of this file are subject to the mozilla public license"),
    ("epl", "recipient", "each contributor hereby grants recipient a non exclusive worldwide royalty free copyright license"),
    ("epl", "constitutes", "any use reproduction or distribution of the program constitutes recipient s acceptance of this "
                           "agreement under this license"),
    ("cddl", "distribution", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("eupl", "eupl", "licensed under the eupl"),
    ("zlib", "implied", "this software is provided as is without any express or implied warranty"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented .{0,80}?altered"),
    ("bsl-1.0", "machine", "unless such copies or derivative works are solely in the form of machine executable object code "
                           "generated by a source language processor .{0,10}?the software is provided as is without warranty"),
    ("unlicense", "dedication", "we make this dedication for the benefit of the public at large .{0,200}?copyright"),
    ("unlicense", "compile", "anyone is free to copy modify publish use compile sell or distribute this software .{0,400}?copyright"),
    ("wtfpl", "public", "do what the fuck you want to public license"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("openssl", "toolkit", "this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("artistic", "package", "the intent of this document is to state the conditions under which a package may be copied such "
                            "that the copyright holder maintains"),
    ("psf-2", "python", "this license agreement is between the python software foundation"),
    ("php", "acknowledgment", "redistributions of any form whatsoever must retain the following acknowledgment .{0,80}?licen[cs]e"),
    ("ms-pl", "patent", "if you bring a patent claim against any contributor over patents .{0,120}?your patent license"),
    ("ofl-1.1", "reserved", "no modified version of the font software may use the reserved font name"),
    ("cc0-1.0", "deed", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("cc0-1.0", "affirmer", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives .{0,80}?copyright"),
    ("creative-commons", "exercising", "by exercising the licensed rights defined below you accept and agree to be bound by"),
    ("creative-commons", "indicate", "you must give appropriate credit provide a link to the license and indicate if changes were "
                                     "made"),
    ("cc-by-nc", "commercial", "you may not use the material for commercial purposes .{0,80}?licen[cs]e"),
    ("cc-by-sa", "remix", "if you remix transform or build upon the material you must distribute your contributions under the "
                          "same license"),
    ("cc-by-nd", "remix", "if you remix transform or build upon the material you may not distribute the modified material "
                          ".{0,80}?licen[cs]e"),
    ("odbl", "database", "this .{1,60}? is made available under the open database license"),
    ("ogl", "sector", "contains public sector information licensed under the open government licence"),
    ("openrail", "restrictions", "use based restrictions .{0,80}?licen[cs]e"),
    ("llama", "llama", "llama [0-9]( [0-9])? community license agreement"),
    ("gemma", "gemma", "gemma is provided under and subject to the gemma terms of use .{0,80}?licen[cs]e"),
    ("elastic-2.0", "managed", "you may not provide the software to third parties as a hosted or managed service "
                               ".{0,200}?licen[cs]e"),
    ("busl-1.1", "business", "business source license 1 1"),
    ("sspl-1.0", "server", "server side public license"),
    ("commons-clause", "clause", "commons clause license condition"),
    ("no-reuse", "reproduced", "no part of this (publication|book|work|document) may be reproduced .{0,200}?permission"),
    ("no-training", "train", "(may|must) not be used (to train|for training|for the training of) .{0,80}?permission"),
]

# Identifiers in lines such as "SPDX-License-Identifier: Apache-2.0".
SPDX_IDS = ["0bsd", "afl-3.0", "agpl-3.0", "apache-1.1", "apache-2.0", "artistic-2.0", "bsd-2-clause", "bsd-3-clause",
            "bsd-4-clause", "bsl-1.0", "busl-1.1", "cc-by-3.0", "cc-by-4.0", "cc-by-nc-4.0", "cc-by-nc-nd-4.0",
            "cc-by-nc-sa-4.0", "cc-by-nd-4.0", "cc-by-sa-3.0", "cc-by-sa-4.0", "cc0-1.0", "cddl-1.0", "cddl-1.1", "ecl-2.0",
            "elastic-2.0", "epl-1.0", "epl-2.0", "eupl-1.1", "eupl-1.2", "gfdl-1.3", "gpl-1.0", "gpl-2.0", "gpl-3.0", "isc",
            "lgpl-2.0", "lgpl-2.1", "lgpl-3.0", "mit", "mit-0", "mpl-1.1", "mpl-2.0", "ms-pl", "ms-rl", "mulanpsl-2.0",
            "ncsa", "odbl-1.0", "ofl-1.1", "openssl", "osl-3.0", "php-3.01", "postgresql", "python-2.0", "ruby", "sspl-1.0",
            "unicode-3.0", "unlicense", "upl-1.0", "vim", "w3c", "wtfpl", "x11", "zlib", "zpl-2.1"]

# Names of licenses: label, keyword, name, versions that are told apart.
LICENSE_NAMES = [
    ("apache", "apache", "apache( software)? licen[cs]e", ["1 0", "1 1", "2 0"]),
    ("apache-2.0", "apache", "apache (v|version )?2 0", []),
    ("gpl", "gnu", "gnu (general public licen[cs]e|gpl)", ["1", "2", "3"]),
    ("gpl", "gpl", "gpl", ["1", "2", "3"]),
    ("lgpl", "lesser", "(gnu )?lesser general public licen[cs]e", ["2", "2 1", "3"]),
    ("lgpl", "lgpl", "(gnu )?lgpl", ["2", "2 1", "3"]),
    ("agpl", "affero", "(gnu )?affero general public licen[cs]e", ["1", "3"]),
    ("agpl", "agpl", "(gnu )?agpl", ["1", "3"]),
    ("gfdl", "documentation", "gnu free documentation licen[cs]e", ["1 1", "1 2", "1 3"]),
    ("mpl", "mozilla", "mozilla public licen[cs]e", ["1 0", "1 1", "2 0"]),
    ("epl", "eclipse", "eclipse public licen[cs]e", ["1 0", "2 0"]),
    ("cddl", "distribution", "common development and distribution licen[cs]e", ["1 0", "1 1"]),
    ("cpl", "common", "common public licen[cs]e", ["1 0"]),
    ("eupl", "european", "european union public licen[cs]e", ["1 1", "1 2"]),
    ("mit", "mit", "(the )?mit( x11)? licen[cs]e", []),
    ("bsd", "bsd", "bsd( style)? licen[cs]e", []),
    ("bsd-2-clause", "bsd", "(bsd 2 clause|(2|two) clause bsd|simplified bsd)( licen[cs]e)?", []),
    ("bsd-3-clause", "bsd", "(bsd 3 clause|(3|three) clause bsd|new bsd)( licen[cs]e)?", []),
    ("isc", "isc", "isc licen[cs]e", []),
    ("zlib", "zlib", "zlib( libpng)? licen[cs]e", []),
    ("artistic", "artistic", "artistic licen[cs]e", ["1 0", "2 0"]),
    ("psf", "python", "(python software foundation|python) licen[cs]e", ["2"]),
    ("php", "php", "php licen[cs]e", ["3 0", "3 01"]),
    ("ruby", "ruby", "ruby licen[cs]e", []),
    ("postgresql", "postgresql", "postgresql licen[cs]e", []),
    ("openssl", "openssl", "openssl licen[cs]e", []),
    ("ncsa", "ncsa", "(university of illinois )?ncsa open source licen[cs]e", []),
    ("ms-pl", "microsoft", "microsoft (public|reciprocal) licen[cs]e", []),
    ("odbl", "database", "open database licen[cs]e", ["1 0"]),
    ("odc-by", "data", "open data commons attribution licen[cs]e", ["1 0"]),
    ("ogl", "government", "open government licen[cs]e", ["1 0", "2 0", "3 0"]),
    ("openrail", "openrail", "(creativeml )?openrail( m)?( licen[cs]e)?", []),
    ("cc0", "cc0", "cc0", ["1 0"]),
    ("unlicense", "unlicense", "(the )?unlicense", []),
    ("cc-by", "cc", "cc by", ["1 0", "2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-sa", "sa", "cc by sa", ["1 0", "2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-nd", "nd", "cc by nd", ["1 0", "2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-nc", "nc", "cc by nc", ["1 0", "2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-nc-sa", "nc", "cc by nc sa", ["1 0", "2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-nc-nd", "nc", "cc by nc nd", ["1 0", "2 0", "2 5", "3 0", "4 0"]),
    ("cc-by", "creative", "creative commons attribution( licen[cs]e)?", ["2 0", "3 0", "4 0"]),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike( licen[cs]e)?", ["2 0", "3 0", "4 0"]),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial( licen[cs]e)?", ["2 0", "3 0", "4 0"]),
    ("cc-by-nd", "creative", "creative commons attribution no ?deriv(ative)?s( licen[cs]e)?", ["2 0", "3 0", "4 0"]),
    ("creative-commons", "creative", "creative commons licen[cs]e", []),
]
GRANT = ("(licensed|released|distributed|available|published|provided|covered|shared) (under|by) "
         "(the )?(terms of )?(the )?(a )?")
# What stands between a name and its version: "GPL version 3", "GPL license v3", "GPLv3".
VERSION = "(v| (licen[cs]e )?(v|version )?)"


def signature_rules() -> list[tuple[int, str, str, str]]:
    """All rules as (kind, label, keyword, expression), strongest kind first.

    Each name gives a notice ("licensed under ...") and a mention, and both again for each version.
    """
    rules = [(TEXT, label, keyword, text) for label, keyword, text in LICENSE_TEXTS]
    rules += [(NOTICE, name, "spdx", f"spdx license identifier {re.sub('[-.]', ' ', name)}") for name in SPDX_IDS]
    for kind, before in ((NOTICE, GRANT), (MENTION, "")):
        for label, keyword, name, versions in LICENSE_NAMES:
            rules += [(kind, f"{label}-{v.replace(' ', '.')}", keyword, f"{before}{name}{VERSION}{v}")
                      for v in versions]
            rules.append((kind, label, keyword, before + name))
    return rules


def rule_array(rules: list[tuple[int, str, str, str]]) -> str:
    """The rules as a constant SQL array; expressions match whole words only."""
    quote = lambda text: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "array(" + ", ".join(
        f"named_struct('kind', {kind}, 'label', {quote(label)}, 'keyword', {quote(keyword)}, "
        f"'pattern', {quote(f'(?<= )(?:{pattern})(?= )')})" for kind, label, keyword, pattern in rules) + ")"


def detections(words: str, rules: str) -> Column:
    """All matches of the rules in column `words` as an array of (first, past, kind, label).

    Matches are put between two marks that no word holds, so the numbers of the words that begin or end
    with a mark are their places. `past` is the number of the word behind the match, negative, so that
    sorting puts the longest match at a place first.
    """
    marked = f"split(regexp_replace({words}, r.pattern, concat(char(1), '$0', char(2))), ' ')"
    places = "filter(transform({0}, (w, i) -> if({1}, CAST(i AS bigint), -1L)), i -> i >= 0)"
    starts, ends = places.format(marked, "startswith(w, char(1))"), places.format(marked, "endswith(w, char(2))")
    # The text begins with a space, so the first word is number 1 here.
    return F.expr(f"""
        flatten(transform(
          filter({rules}, r -> contains({words}, r.keyword) AND {words} RLIKE r.pattern),
          r -> transform(arrays_zip({starts}, {ends}), x -> named_struct(
            'first', x.`0` - 1, 'past', -x.`1`, 'kind', r.kind, 'label', r.label))))""")


def outermost(found: str) -> Column:
    """Labels and strongest kind of the detections that lie in no other of the same or a stronger
    kind. In sorted order, one that ends no later than an earlier one lies within it."""
    covers = "greatest(a.text, if(d.kind >= 1, a.notice, 0), if(d.kind >= 2, a.mention, 0))"
    return F.expr(f"""
        aggregate(array_sort({found}),
          named_struct('text', 0L, 'notice', 0L, 'mention', 0L, 'kind', 9, 'labels', CAST(array() AS array<string>)),
          (a, d) -> if(-d.past <= {covers}, a, named_struct(
            'text', if(d.kind = 0, -d.past, a.text), 'notice', if(d.kind = 1, -d.past, a.notice),
            'mention', if(d.kind = 2, -d.past, a.mention), 'kind', least(a.kind, d.kind),
            'labels', array_union(a.labels, array(d.label)))))""")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add to `docs` the words of `text` and the licenses found in it.

    New columns: n_words; n_base, first_word and last_word of the base phrases (null without any);
    base_labels and labels, sorted and comma-joined, empty if nothing is found; score, the
    confidence in the strongest detection. A null text is empty. Existing columns of these names are
    replaced.
    """
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    # One space on either side of each word, so that rules can ask for whole words.
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(text, SEPARATORS, " ")), F.lit(" "))
    # The given columns travel in a struct, where no name of theirs can clash.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("given"), words.alias("words"))
    spaces = F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit("")))
    base = [(TEXT, label, phrase, phrase) for phrase, label in BASE_PHRASES.items()]
    anchored = F.lit(False)
    for anchor in ANCHORS:
        anchored = anchored | F.contains("words", F.lit(anchor))
    rows = rows.select("given", F.when(F.col("words") == "  ", 0).otherwise(spaces - 1).cast("long").alias("n_words"),
                       F.when(anchored, detections("words", rule_array(base))).alias("base"),
                       F.when(anchored, detections("words", rule_array(signature_rules()))).alias("found"))
    rows = rows.withColumn("kept", F.when(F.size("found") > 0, outermost("found")))
    labels = lambda found: F.array_sort(F.array_distinct(F.coalesce(found, F.array().cast("array<string>"))))
    base_labels = labels(F.col("base.label"))
    new = {
        "n_words": F.col("n_words"), "n_base": F.coalesce(F.size("base"), F.lit(0)).cast("long"),
        "first_word": F.array_min("base.first"), "last_word": F.array_max("base.first"),
        "base_labels": F.array_join(base_labels, ","),
        "labels": F.array_join(labels(F.concat(base_labels, F.coalesce("kept.labels", F.array().cast("array<string>")))),
                               ","),
        "score": F.when(F.size("base") > 0, CONFIDENCE[TEXT]).otherwise(F.coalesce(
            *(F.when(F.col("kept.kind") == kind, value) for kind, value in CONFIDENCE.items()), F.lit(0.0))),
    }
    given = [F.col(f"given.`{c}`").alias(c) for c in docs.columns if c not in new]
    return rows.select(*given, *[column.alias(name) for name, column in new.items()])


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses found in all documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs).drop("text")
