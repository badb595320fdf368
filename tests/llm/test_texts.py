"""Operators on texts, on small rows made up for these tests."""

import base64
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainhunt.llm import licenses, mixing, pieces, pseudonyms, secret_scan
from chainhunt.llm.queries import piece_model

ODD = [None, "", " ", "  two  spaces ", "\n", "a\n\n b\tc\r", "▁mark▁▁s", "x\x00y", "É ﬁ ☃☃ 漢字", "same words same words", "same words same words"]


def texts(spark, rows):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(rows)], "doc_id long, text string, n string")


def test_pieces_equal_the_library_and_decode_back(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    rows = [*ODD, "long words " * 20_000]
    out = pieces.encode_texts(texts(spark, rows), piece_model(), decoded="decoded").withColumn("ids", pieces.ids_array("piece_ids"))
    out = pieces.decode_ids(out, piece_model(), decoded="again").where("n = 'kept'").collect()
    assert len(out) == len(rows)
    for r in out:
        want = library.encode(rows[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.piece_ids, "<u4").tolist() == want and r.decoded == r.again == library.decode(want)
        assert r.ids == want or r.doc_id == len(rows) - 1
    assert pieces.encode_texts(texts(spark, ODD).limit(0), piece_model()).count() == 0


def filled(sizes, weights, budget, cap):
    """Water-filling step by step: clamp what is above its cap and share the rest anew."""
    target, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        left = budget - sum(target[i] for i in range(len(sizes)) if i not in open_)
        share = {i: left * weights[i] / sum(weights[j] for j in open_) for i in open_}
        over = {i for i in open_ if share[i] > cap * sizes[i]}
        for i in over or open_:
            target[i] = cap * sizes[i] if over else share[i]
        open_ -= over or set(open_)
    return target


def test_mix_meets_its_targets(spark):
    counts = {"a": 900, "b": 120, "c": 30, "d": 200, None: 60}
    rows = [(i, s, " ".join(["w"] * (1 + i % 7))) for s, n in counts.items() for i in range(n)]
    docs = spark.createDataFrame([(k, s, t) for k, (_, s, t) in enumerate(rows)], "doc_id long, source string, text string")
    got = mixing.mix_sources(docs).toPandas()
    assert len(got) == len(rows) and got.repeats.between(0, 2).all()
    by = got.assign(taken=got["size"] * got.repeats).groupby("source", dropna=False, sort=True).agg(
        size=("size", "sum"), said=("source_size", "max"), target=("target", "max"), taken=("taken", "sum"))
    assert (by["size"] == by.said).all() and (abs(by.taken - by.target) <= 7).all()
    assert np.allclose(by.target, filled(list(by["size"]), [5, 2, 1, 5, 2], 1.5 * by["size"].sum(), 2))
    assert got.sort_values("doc_id").repeats.tolist() == mixing.mix_sources(docs.repartition(7)).toPandas().sort_values("doc_id").repeats.tolist()
    assert mixing.mixed_documents(docs).count() == got.repeats.sum()
    nothing = spark.createDataFrame([(1, None, None), (2, "a", "")], docs.schema)
    assert [r["size"] for r in mixing.mix_sources(nothing).collect()] == [0, 0]
    capped = spark.createDataFrame([(1, "a", ""), (2, "a", "w"), (3, "b", "w " * 1000)], docs.schema)  # all of a is taken twice
    assert {r.doc_id: r.repeats for r in mixing.mix_sources(capped).collect() if r.source == "a"} == {1: 2, 2: 2}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_secret_spans(spark):
    # Credentials below are made up for this test.
    rows = [*ODD, 'é☃ Password = "abcd1234" token=short secret: x', "AKIAABCDEFGHIJKL AKIASHORT " + "0f" * 16,
            "key q7Zt9Lm2Xc4Vb8Nn1Rw6 123e4567-e89b-12d3-a456-426614174000", "token=secret: abcdefghij"]
    got = {r.doc_id: [(s["kind"], s["text"]) for s in r.secrets] for r in secret_scan.scan_secrets(texts(spark, rows)).collect()}
    n = len(ODD)
    assert not any(got[i] for i in range(n))
    assert got[n] == [("assign", 'Password = "abcd1234')]
    assert got[n + 1] == [("access", "AKIAABCDEFGHIJKL"), ("hex", "0f" * 16)]
    assert got[n + 2] == [("entropy", "q7Zt9Lm2Xc4Vb8Nn1Rw6")]
    assert got[n + 3] == []  # the short value is used up with the word that it starts with
    spans = secret_scan.scan_secrets(texts(spark, rows)).where(f"doc_id = {n}").first().secrets
    assert rows[n][spans[0]["start"]:spans[0]["end"]] == spans[0]["text"]


def test_random_keys_with_slashes_are_no_paths(spark):
    # Keys below are random strings made up for this test.
    rng = np.random.default_rng(3)
    keys = [base64.b64encode(rng.bytes(n)).decode() for n in (64, 256) for _ in range(200)]
    keys = [k for k in keys if k.count("/") >= 3 and not re.search("[0-9a-f]{32}|AKIA", k)]
    paths = ["usr/share/Documents2/MyProject/Sources/Main", "/home/Shared/Reports2024/Quarter1/Summary", "/srv/Keys1/team/q7Zt9Lm2Xc4Vb8Nn1Rw6"]
    got = {r.doc_id: r.secrets for r in secret_scan.scan_secrets(texts(spark, [f"key {k} end" for k in keys] + paths)).collect()}
    assert len(keys) > 100 and all([s["text"] for s in got[i]] == [k] for i, k in enumerate(keys))
    assert [len(got[len(keys) + i]) for i in range(3)] == [0, 0, 1]


def test_peak_entropy_equals_counting(spark):
    words = ["aaaaaaaaaaaaaaaaaaaaaaaa", "abcabcabcabcabcabcabcabcabc", "q7Zt9Lm2Xc4Vb8Nn1Rw6zz", "ab"]

    def peak(word):
        windows = [word[i:i + 20] for i in range(max(1, len(word) - 19))]
        return max(-sum(w.count(c) / len(w) * np.log2(w.count(c) / len(w)) for c in set(w)) for w in windows)

    got = spark.createDataFrame([(w,) for w in words], "w string").select(secret_scan.peak_entropy(F.col("w")).alias("h")).collect()
    assert np.allclose([r.h for r in got], [peak(w) for w in words])


def test_pseudonyms_keep_format_and_links(spark):
    # Personal data below is made up for this test.
    rows = [*ODD, "card 4041 8949 7460 8795 or 4041894974608795, not 4041894974608796", "on 1985-03-02, 03/02/1985; never 2024-02-30",
            "IBAN DE89370400440532013000", "ip 192.0.2.17, not 300.1.1.1", "a.b@mail.test and A.B@mail.test", "+1 (988) 555-2485"]
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(texts(spark, rows), "test key").collect()}
    n = len(ODD)
    assert all(got[i].text == rows[i] and not got[i].personal for i in range(n))
    one, two = re.findall(r"\d[\d ]{14,}\d", got[n].text)[:2]
    digits = [int(d) for d in two[::-1]]
    assert one.replace(" ", "") == two != "4041894974608795" and got[n].text.endswith("not 4041894974608796")
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    iso, us = re.findall(r"[\d/-]{10}", got[n + 1].text)[:2]
    assert iso.split("-") == [us[6:], us[:2], us[3:5]] and iso != "1985-03-02" and "2024-02-30" in got[n + 1].text
    iban = got[n + 2].text.split()[1]
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1 and len(iban) == 22
    assert "192.0.2.17" not in got[n + 3].text and "300.1.1.1" in got[n + 3].text
    assert len(set(re.findall(r"\S+@\S+", got[n + 4].text))) == 1
    assert re.fullmatch(r"\+1 \(988\) \d{3}-\d{4}", got[n + 5].text) and got[n + 5].text != rows[n + 5]


def test_pseudonyms_beside_other_digits_and_capitals(spark):
    # Personal data below is made up for this test.
    card, iban = "4111 1111 1111 1111", "AT61 1904 3002 3457 3201"
    rows = [f"{card} 12/25", f"{card} 123", f"no. 1235 {card}", f"{card} 555-123-4567", f"{iban} BIC ABCDATWW", "born 1990-03-04T10:00", f"{card} 12/25/1990",
            "3782 822463 10005 1234", f"{card} 5500-0000-0000-0004"]
    secret = [[card], [card], [card], [card, "555-123-4567"], [iban], ["1990-03-04"], [card, "12/25/1990"], ["3782 822463 10005"], [card, "5500-0000-0000-0004"]]
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(texts(spark, rows), "test key").collect()}
    for i, parts in enumerate(secret):
        assert len(got[i].personal) == len(parts) and not any(p in got[i].text for p in parts), got[i]
        assert re.sub("[0-9]", "0", got[i].text) == re.sub("[0-9]", "0", rows[i])
    assert got[0].text.endswith(" 12/25") and got[4].text.endswith(" BIC ABCDATWW") and got[5].text.endswith("T10:00")


@pytest.mark.parametrize("left, right", [(9, 13), (10, 100)])
def test_feistel_is_a_permutation(spark, left, right):
    value = pseudonyms.feistel(F.col("id"), F.lit(left).cast("long"), F.lit(right).cast("long"), F.lit("test"), "key")
    assert sorted(r.v for r in spark.range(left * right).select(value.alias("v")).collect()) == list(range(left * right))


def test_licenses_follow_sentence_order(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n"
           "1. Redistributions of source code must retain the above copyright notice,\n this list of conditions and the following disclaimer.\n"
           "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
           "documentation and/or other materials provided with the distribution.\n")
    rows = [*ODD, bsd, "Prose.\nReleased under the MIT License.\nMore.", "Licensed under the Foo License."]
    got = {r.doc_id: r for r in licenses.find_licenses(texts(spark, rows)).collect()}
    n = len(ODD)
    assert not any(got[i].licenses or got[i].unknown_license for i in range(n))
    assert got[n].licenses == ["BSD-2-Clause"] and got[n + 1].licenses == ["MIT"]
    assert got[n + 2].licenses == [] and got[n + 2].unknown_license


def test_standard_wrapped_licenses(spark):
    mit = ("MIT License\n\nCopyright (c) 2020 Some One\n{}Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\n"
           "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is\n"
           "furnished to do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all\n"
           "copies or substantial portions of the Software.\n")
    isc = ("ISC License\n\nCopyright (c) 2020, Some One\n\nPermission to use, copy, modify, and/or distribute this software for any\n"
           "purpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.\n")
    gpl = ("This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as published by\n"
           "the Free Software Foundation{} either version {} of the License, or\n(at your option) any later version.\n")
    apache = ('Copyright 2020 Some One\n\nLicensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.\n'
              "You may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n")
    title = "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc.\n\n"
    full = "                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n\n"
    commented = "/*\n" + "".join(f" * {line}".rstrip() + "\n" for line in apache.splitlines()) + " */\n"
    cases = [(mit.format("\n"), "MIT"), (mit.format(""), "MIT"), (isc, "ISC"), (gpl.format(":", "", ",", 3), "GPL-3.0-or-later"),
             ("A tool.\n\n" + gpl.format(";", "", ";", 2), "GPL-2.0-or-later"), (gpl.format(":", "Affero ", ",", 3), "AGPL-3.0-or-later"),
             (gpl.format(":", "Lesser ", ",", 3), "LGPL-3.0-or-later"), (apache, "Apache-2.0"), (commented, "Apache-2.0"),
             (title + gpl.format(":", "", ",", 3), "GPL-3.0-only"), (full + apache, "Apache-2.0")]
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(texts(spark, [t for t, _ in cases])).collect()}
    assert [got[i] for i in range(len(cases))] == [[name] for _, name in cases]


def test_licenses_that_name_their_organisation(spark):
    bsd = ("Copyright 2008, {0}\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are\nmet:\n\n"
           "    * Redistributions of source code must retain the above copyright\nnotice, this list of conditions and the following disclaimer.\n"
           "    * Redistributions in binary form must reproduce the above\ncopyright notice, this list of conditions and the following disclaimer\nin the "
           "documentation and/or other materials provided with the\ndistribution.\n    * Neither the name of {0} nor the names of its\ncontributors may be used to endorse or "
           "promote products derived from\nthis software without specific prior written permission.\n")
    zlib = ("This software is provided 'as-is', without any express or implied\nwarranty.\n\nPermission is granted to anyone to use this software for any purpose,\n"
            "including commercial applications, and to alter it and redistribute it\nfreely, subject to the following restrictions:\n")
    cases = [(bsd.format("Example Inc."), "BSD-3-Clause"), (bsd.format("the University of Somewhere, Dept. of Things,"), "BSD-3-Clause"), (zlib, "Zlib"),
             ("This is free and unencumbered software released into the public domain.\n", "Unlicense"),
             ("Boost Software License - Version 1.0 - August 17th, 2003\n\nMore.", "BSL-1.0"), ("Eclipse Public License - v 2.0\n\nMore.", "EPL-2.0")]
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(texts(spark, [t for t, _ in cases])).collect()}
    assert [got[i] for i in range(len(cases))] == [[name] for _, name in cases]


def test_very_long_strings(spark):
    # Strings below are made up for this test.
    rng = np.random.default_rng(8)
    image = base64.b64encode(rng.bytes(750_000)).decode()
    rows = ["x@" + "a." * 5000, "x@" + "a." * 20_000 + "test", "a/" * 4000, "a/" * 200_000, image, f"{'w ' * 200_000}a.b@mail.test"]
    found = {r.doc_id: [s["kind"] for s in r.secrets] for r in secret_scan.scan_secrets(texts(spark, rows)).collect()}
    assert found[4] == ["entropy"] and not any(found[i] for i in (0, 1, 2, 3, 5))
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(texts(spark, rows), "test key").collect()}
    assert "a.b@mail.test" not in got[5].text and got[2].text == rows[2] and got[0].text == rows[0]
