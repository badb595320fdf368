"""Licences in texts, recognised sentence by sentence.

Every sentence is normalised and looked up among known licence sentences. The
identifiers found, in their order in the text, are then matched against rules: a
licence is a sequence of identifiers. Rules with more sentences come first and use
up what they match. Everything is a SQL expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known sentences, in lower case and without punctuation.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-name": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-intro": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-name": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-2-header": "licensed under the apache license version 2 0 the license",
    "apache-2-name": "licensed under the apache license version 2 0",
    "apache-2-comply": "you may not use this file except in compliance with the license",
    "gpl-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl-2-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl-3-name": "this work is licensed under the gnu general public license version 3",
    "gpl-2-only": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license version 2 as published by the free software foundation",
    "gpl-2-version": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation version 2 of the license",
    "gpl-3-version": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation version 3 of the license",
    "lgpl-2-1-free": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version",
    "lgpl-3-free": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "lgpl-3-program": "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "agpl-3-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl-2-title": "gnu general public license version 2 june 1991",
    "gpl-3-title": "gnu general public license version 3 29 june 2007",
    "lgpl-2-1-title": "gnu lesser general public license version 2 1 february 1999",
    "lgpl-3-title": "gnu lesser general public license version 3 29 june 2007",
    "agpl-3-title": "gnu affero general public license version 3 19 november 2007",
    "apache-2-title": "apache license version 2 0 january 2004",
    "apache-2-title-http": "apache license version 2 0 january 2004 http www apache org licenses",
    "apache-2-title-https": "apache license version 2 0 january 2004 https www apache org licenses",
    "mpl-2-title": "mozilla public license version 2 0",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "bsl-1-title": "boost software license version 1 0 august 17th 2003",
    "epl-2-title": "eclipse public license v 2 0",
    "cc-by": "licensed under cc by 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc0": "to the extent possible under law the author has dedicated all copyright to the public domain",
}

# Licences by SPDX identifier and the sentences they consist of, in order; tried from the top.
# A full text may end with the notice that it proposes for programs, which then belongs to it.
RULES = (
    ("GPL-2.0-only", ("gpl-2-title", "gpl-2-free")),
    ("GPL-3.0-only", ("gpl-3-title", "gpl-free")),
    ("LGPL-2.1-only", ("lgpl-2-1-title", "lgpl-2-1-free")),
    ("AGPL-3.0-only", ("agpl-3-title", "agpl-3-free")),
    ("Apache-2.0", ("apache-2-title-http", "apache-2-header", "apache-2-comply")),
    ("Apache-2.0", ("apache-2-title-https", "apache-2-header", "apache-2-comply")),
    ("MPL-2.0", ("mpl-2-title", "mpl-2")),
    ("BSD-3-Clause", ("bsd-intro", "bsd-source", "bsd-binary", "bsd-name")),
    ("BSD-2-Clause", ("bsd-intro", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("apache-2-header", "apache-2-comply")),
    ("Apache-2.0", ("apache-2-name", "apache-2-comply")),
    ("MIT", ("mit-name",)),
    ("MIT", ("mit-licensed",)),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-2-name",)),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("GPL-2.0-or-later", ("gpl-2-free",)),
    ("GPL-3.0-only", ("gpl-3-name",)),
    ("GPL-2.0-only", ("gpl-2-only",)),
    ("GPL-2.0-only", ("gpl-2-version",)),
    ("GPL-3.0-only", ("gpl-3-version",)),
    ("LGPL-2.1-or-later", ("lgpl-2-1-free",)),
    ("LGPL-3.0-or-later", ("lgpl-3-free",)),
    ("LGPL-3.0-or-later", ("lgpl-3-program",)),
    ("AGPL-3.0-or-later", ("agpl-3-free",)),
    ("GPL-2.0-only", ("gpl-2-title",)),
    ("GPL-3.0-only", ("gpl-3-title",)),
    ("LGPL-2.1-only", ("lgpl-2-1-title",)),
    ("LGPL-3.0-only", ("lgpl-3-title",)),
    ("AGPL-3.0-only", ("agpl-3-title",)),
    ("Apache-2.0", ("apache-2-header",)),
    ("Apache-2.0", ("apache-2-title",)),
    ("Apache-2.0", ("apache-2-title-http",)),
    ("Apache-2.0", ("apache-2-title-https",)),
    ("MPL-2.0", ("mpl-2-title",)),
    ("MPL-2.0", ("mpl-2",)),
    ("Zlib", ("zlib-grant",)),
    ("Unlicense", ("unlicense",)),
    ("BSL-1.0", ("bsl-1-title",)),
    ("EPL-2.0", ("epl-2-title",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC0-1.0", ("cc0",)),
)

# A text without any of these words has no licence sentence.
HINT = r"(?i)licen[cs]e|permission (?:is|to)|redistribution|copyright|free software|public domain"
# Where a line names the holder of a copyright, the licence begins after it.
HOLDER = r"(?im)^(\W*copyright\s+(?:\(c\)|©|[0-9\[<]).*)$"
# Some licences name their organisation within a sentence. The known sentence has this in its place.
NAMED = r"(?is)\bneither\s+the\s+names?\s+of\s.{1,300}?\snor\s+the\s+names\s+of\b"
UNNAMED = "Neither the name of the copyright holder nor the names of"


def _plain(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def find_licenses(docs: DataFrame, text: str = "text", sentences: Mapping[str, str] = SENTENCES,
                  rules: Sequence[tuple[str, Sequence[str]]] = RULES, hint: str = HINT) -> DataFrame:
    """Add ``license_sentences``, ``licenses`` and ``unknown_license``.

    ``license_sentences`` are the identifiers of known sentences in the order in which
    they begin; a repeated sentence counts once. A sentence ends at its punctuation, with its
    line or at a blank line, and one that is wrapped over several lines or goes on after a
    colon or semicolon is found as well. ``licenses`` are
    the distinct matches of ``rules``. ``unknown_license`` tells that the text speaks of
    being licensed but no rule matches. Null and empty texts have no licences. Existing
    columns of these names are replaced. Identifiers may hold letters, digits and hyphens.
    """
    known = F.create_map(*[F.lit(x) for name, sentence in sentences.items() for x in (sentence, name)])
    texts = F.create_map(*[F.lit(x) for name, sentence in sentences.items() for x in (name, sentence)])
    ends = r"(?<=[.!?;:])\s+"
    said = F.regexp_replace(text, NAMED, UNNAMED)
    by_line = F.flatten(F.transform(F.split(said, r"\R"), lambda line: F.split(line, ends)))
    bare = F.regexp_replace(F.regexp_replace(said, HOLDER, "$1\n\n"), r"(?m)^[ \t]*[#*/]+", "")
    blocks = F.transform(F.split(bare, r"\R[ \t]*\R\s*"), lambda block: F.regexp_replace(block, r"\s*\R\s*", " "))
    wrapped = F.flatten(F.transform(blocks, lambda block: F.concat(F.split(block, ends), F.split(block, r"(?<=[.!?])\s+"))))

    def names(parts: Column) -> Column:
        return F.filter(F.transform(parts, lambda s: F.try_element_at(known, _plain(s))), lambda name: name.isNotNull())

    whole = F.concat(F.lit(" "), F.col("_plain"), F.lit(" "))

    def place(name: Column) -> Column:
        return F.struct(F.call_function("locate", F.concat(F.lit(" "), F.try_element_at(texts, name), F.lit(" ")), whole).alias("at"), name.alias("name"))

    none = F.array().cast("array<string>")
    out = docs.withColumn("_names", F.when(F.col(text).rlike(hint), F.array_distinct(F.concat(names(by_line), names(wrapped)))))
    out = out.withColumn("_plain", F.when(F.size("_names") > 1, _plain(F.regexp_replace(said, r"\R\s*[#*/]+", " "))).otherwise(F.lit("")))
    ordered = F.transform(F.array_sort(F.transform("_names", place)), lambda p: p["name"])
    out = out.withColumn("license_sentences", F.coalesce(ordered, none))

    # Each identifier stands between two commas of its own; a match is taken out.
    patterns = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(".*?".join(f",{i}," for i in ids)).alias("pattern")) for name, ids in rules])
    start = F.struct(F.concat(F.lit(","), F.array_join("license_sentences", ",,"), F.lit(",")).alias("left"), none.alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.regexp_like(state["left"], rule["pattern"])
        return F.struct(F.when(hit, F.regexp_replace(state["left"], rule["pattern"], F.lit(""))).otherwise(state["left"]).alias("left"),
                        F.when(hit, F.array_union(state["found"], F.array(rule["license"]))).otherwise(state["found"]).alias("found"))

    found = F.when(F.size("license_sentences") > 0, F.aggregate(patterns, start, apply)["found"]).otherwise(none)
    speaks = F.coalesce(F.col(text).rlike(r"(?i)\blicen[cs]ed\s+under\b|\breleased\s+under\b"), F.lit(False))
    return out.withColumn("licenses", found).withColumn("unknown_license", speaks & (F.size("licenses") == 0)).drop("_names", "_plain")

