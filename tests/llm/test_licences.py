from eventgate.llm import licences
from eventgate.llm.licence_notices import BSD


def test_notices(spark):
    long_notice = "\n".join(licences.SENTENCES[k] for k in (2, 3))
    texts = {
        1: "Some text. Released under the MIT License.\nMore text.",
        2: long_notice.replace("copyright notice", "copyright\n  notice"),
        3: "\n".join(licences.SENTENCES[k] for k in (3, 2)),  # the wrong order is no licence
        4: "LICENSED UNDER CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.  Licensed under CC BY-NC 4.0.",
        5: None, 6: "", 7: "We talk of the MIT License here.", 8: "x " * 50000 + ". This work is licensed under the GNU General Public License, version 3.",
    }
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()] + [(None, texts[1], 1)], "doc_id long, text string, sentences int")
    got = {r.doc_id: (r.sentences, r.licences) for r in licences.find_licences(docs).collect()}
    assert got == {
        None: ([1], ["MIT"]), 1: ([1], ["MIT"]), 2: ([2, 3], ["MIT"]), 3: ([3, 2], []), 4: ([9, 4, 9], ["Apache-2.0", "CC-BY-NC-4.0"]),
        5: ([], []), 6: ([], []), 7: ([], []), 8: ([7], ["GPL-3.0"]),
    }
    assert licences.find_licences(docs.limit(0)).count() == 0


def test_own_rules(spark):
    docs = spark.createDataFrame([(1, "One. Unknown. Two.")], "doc_id long, text string")
    assert licences.find_licences(docs, {1: "one", 2: "two"}, [("x", [1, 2]), ("y", [2, 1])]).first().licences == ["x"]


def test_notices_on_lines_and_in_comments(spark):
    bsd = "\n".join(f"{k}. {s}" if k else s for k, s in enumerate(BSD))
    as_is = "\n\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT\nLIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."
    third = "\n3. Neither the name of Some Holder nor the names of its contributors may be used to endorse or promote products derived\n   from this software without specific prior written permission."
    cases = [
        ("no full stop $$$\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("a heading\nReleased under the\nMIT License\nmore text", ["MIT"]),
        ("// Copyright 2020 X\n//\n// Licensed under the Apache License, Version 2.0 (the \"License\");\n// you may not use this file except in compliance with the License.\n"
         "// You may obtain a copy of the License at\n//\n//     http://www.apache.org/licenses/LICENSE-2.0", ["Apache-2.0"]),
        (bsd + as_is, ["BSD-2-Clause"]), (bsd + third + as_is, ["BSD-3-Clause"]),
        ("# SPDX-License-Identifier: LGPL-2.1-or-later\nimport x", ["LGPL-2.1"]),
        (" * This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy", ["MPL-2.0"]),
        ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
         "the Free Software Foundation; either version 2 of the License, or\n(at your option) any later version.", ["GPL-2.0"]),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
         "copyright notice and this permission notice appear in all copies.", ["ISC"]),
        ("He said it was licensed under CC BY 4.0 once", []), ("Licensed under\n\nCC BY 4.0", []),
    ]
    docs = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.licences for r in licences.find_licences(docs).collect()}
    assert got == {k: want for k, (_, want) in enumerate(cases)}


def test_free_wording_of_any_length(spark):
    bsd = "\n".join(BSD)
    third = lambda holders: f"{bsd}\nNeither\nthe name of {holders} may\nbe used to endorse or promote products derived from this software without specific prior written permission."
    texts = [
        third("A"), third("Some Holder, " * 2000), third("any holder\n" * 2000), third("A. B"),
        "The name of\n" * 100_000 + "x",  # opening words that are never followed by the rest
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licences for r in licences.find_licences(docs).collect()}
    assert got == {0: ["BSD-3-Clause"], 1: ["BSD-3-Clause"], 2: ["BSD-3-Clause"], 3: [], 4: []}
