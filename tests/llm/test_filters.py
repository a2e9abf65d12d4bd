"""Quality rules, toxicity, URL and license filters on made-up rows."""

import numpy as np
import pytest

from hourcast.llm import licenses, quality, toxicity, url_filter


def _sentence(i, n=40):
    rng = np.random.default_rng(i)
    return " ".join("".join(rng.choice(list("abcdefgh"), rng.integers(3, 8))) for _ in range(n))


def test_counts_and_verdicts(frame):
    odd = [None, "", "  \t\n", "a\u00a0b c", "x x", "one two\none two\n\none two", _sentence(0) + " " + _sentence(0), "#" * 50_000]
    texts = odd + [_sentence(i) for i in range(1, 300)] + [" ".join(w + "$$%" for w in _sentence(900).split())]
    rows = {r.doc_id: r for r in quality.judge(frame(texts)).collect()}
    assert len(rows) == len(texts)
    assert [rows[i].n_words for i in range(8)] == [0, 0, 0, 2, 2, 6, 80, 1]
    assert (rows[3].word_chars, rows[5].n_dup_lines, rows[6].n_repeat_words, rows[7].n_symbols) == (4, 2, 80, 50_000)
    assert all(rows[i].base_failed and not rows[i].kept for i in range(8))
    assert all(rows[i].kept for i in range(8, 307))
    assert not rows[307].base_failed and not rows[307].kept


def test_quality_without_rows_and_with_unknown_groups(spark, frame):
    docs = frame([_sentence(1)]).selectExpr("doc_id", "text", "cast(null as string) lang", "cast(null as string) source", "1 n_words")
    assert [r.kept for r in quality.judge(docs).collect()] == [True]
    assert quality.judge(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [20, 190, 210])
def test_small_sources_are_judged_by_their_own_kind(spark, size):
    plain = [(i, _sentence(i), "en", "web") for i in range(1, 1000)]
    marked = [(2000 + i, " ".join(w + "$$%" for w in _sentence(2000 + i).split()), "en", "forum") for i in range(size)]
    stray = [(9000, marked[0][1], "en", "web")]
    rows = quality.judge(spark.createDataFrame(plain + marked + stray, "doc_id long, text string, lang string, source string")).collect()
    assert [r.doc_id for r in rows if not r.kept] == [9000]


def test_mcd_ignores_a_far_minority():
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(0.3, 0.02, (800, 4)), rng.normal(0.9, 0.01, (200, 4))])
    centre, cov = quality.fit_mcd(points, np.ones(1000))
    assert np.allclose(centre, 0.3, atol=0.01)
    apart = points[800:] - centre
    assert (np.einsum("ij,jk,ik->i", apart, np.linalg.inv(cov), apart) > quality.CUTOFF**2).all()


def test_toxicity_on_held_out_rows(spark, frame):
    texts = [_sentence(i) + (" vilewordx" if i % 5 == 0 else "") for i in range(600)] + ["", None]
    docs = frame(texts)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(3, None), (5000, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs.filter("doc_id < 400"), labels)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(400, 600))
    assert scores[600] == scores[601] < 0.5
    unlabelled = toxicity.train(docs, labels.limit(0))
    assert {r.score for r in toxicity.score(docs.limit(5), unlabelled).collect()} == {0.0}


@pytest.mark.parametrize("text,strict,soft", [
    ("cheap-pills.example", set(), {"cheap", "pills"}),
    ("essex.example/porn", {"porn"}, set()),
    ("unsexy.example/adsense", set(), set()),
    ("free-bets.example/casinos", set(), {"free", "bet", "casino"}),
    ("bet-bets.example/betting", set(), {"bet"}),
    ("torrents.example/coupons?lotteries", set(), {"torrent", "coupon", "lottery"}),
    ("pornstars.example", {"pornstar"}, set()),
    ("", set(), set()),
])
def test_terms_need_boundaries(text, strict, soft):
    assert url_filter.term_hits(text) == (strict, soft)


def test_url_verdicts(spark):
    urls = {
        "HTTP://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://net": ("net", "", None, "allow"),
        "x://example.com/de/free": ("example.com", "/de/free", "example.com/de/", "block"),
        "x://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://a.org/casino-bonus?x": ("a.org", "/casino-bonus", None, "block"),
        "http://a.org/?casino-bonus": ("a.org", "/", None, "block"),
        "http://a.org/#casino-bonus": ("a.org", "/", None, "block"),
        "http://a.org/?to=x%2Fcasino%2Fbonus": ("a.org", "/", None, "block"),
        "http://a.org\n/b://c": ("a.org\n", "/b://c", None, "allow"),
        "no scheme porn": ("", "", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = url_filter.judge_urls(pages).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(urls.values())


def test_terms_and_rules_of_ones_own(spark):
    urls = ["http://a.org/xxx", "http://a.org/tulips", "http://a.org/rose/oak", "http://b.org/rose", "http://c.org/rose/oak/elm"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_urls(pages, strict=["tulip tulips"], soft=["rose", "oak", "elm"], soft_limit=3, rules={("b.org", "/"): "block"})
    assert [r.verdict for r in found.orderBy("page_id").collect()] == ["allow", "block", "allow", "block", "block"]


def test_licenses(frame):
    mit = licenses.SENTENCES["mit_grant"] + ":\n\n" + licenses.SENTENCES["mit_notice"].replace("copies or", "copies\n * or") + "."
    texts = ["text\nLicensed under CC BY-NC 4.0.\nmore", mit, "Released under the MIT Licence, not really", "# SPDX-License-Identifier: apache-2.0", None, "",
             "This work is licensed under the GNU General Public License, version 3.\nReleased under the MIT License."]
    found = [r.licenses for r in licenses.scan_licenses(frame(texts)).orderBy("doc_id").collect()]
    assert found == [["CC-BY-NC-4.0"], ["MIT"], [], ["Apache-2.0"], [], [], ["GPL-3.0", "MIT"]]


_BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
_GPL = """This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{1} either version {2} of the License, or
(at your option) any later version.
"""
_ONLY = _GPL.replace("either version", "version").replace("License, or\n(at your option) any later version.", "License.")
_LESSER, _LIBRARY = ("General Public", "Lesser General Public"), ("This program", "This library")
HEADERS = {
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": _BSD + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
""",
    "GPL-3.0-or-later": _GPL.format(":", ",", 3),
    "GPL-2.0-or-later": _GPL.format(";", ";", 2),
    "GPL-3.0-only": _ONLY.format(":", ",", 3),
    "GPL-2.0-only": _ONLY.format(";", ";", 2),
    "LGPL-2.1-or-later": _GPL.format(";", ";", 2.1).replace(*_LESSER).replace(*_LIBRARY),
    "LGPL-2.1-only": _ONLY.format(";", ";", 2.1).replace(*_LESSER).replace(*_LIBRARY),
    "LGPL-3.0-or-later": _GPL.format(":", ",", 3).replace(*_LESSER),
    "LGPL-3.0-only": _ONLY.format(":", ",", 3).replace(*_LESSER),
    "AGPL-3.0-or-later": _GPL.format(":", ",", 3).replace("General Public", "Affero General Public"),
    "AGPL-3.0-only": _ONLY.format(":", ",", 3).replace("General Public", "Affero General Public"),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
    "Unlicense": "This is free and unencumbered software released into the public domain.\n",
}


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// "])
@pytest.mark.parametrize("name", HEADERS)
def test_license_headers_as_published(name, mark):
    text = "Copyright (C) 2020 A. Writer\n\n" + HEADERS[name] + "\nint main;"
    assert licenses.licenses_of("\n".join((mark + line).rstrip() for line in text.split("\n"))) == [name]


def test_company_names_do_not_end_the_endorsement_sentence():
    text = HEADERS["BSD-3-Clause"].replace("the copyright holder", "Example Inc.")
    assert licenses.licenses_of(text) == ["BSD-3-Clause"]


def test_every_rule_has_a_header():
    assert {name for name, wanted in licenses.RULES if not wanted[0].startswith("named ")} == set(HEADERS)


@pytest.mark.parametrize("text, names", [
    ("SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"]),
    ("// SPDX-License-Identifier: GPL-2.0+ WITH Classpath-exception-2.0", ["GPL-2.0-or-later"]),
    ("# SPDX-License-Identifier: (MIT OR Apache-2.0) AND isc", ["MIT", "Apache-2.0", "ISC"]),
    ("SPDX-License-Identifier: MIT and more words", ["MIT"]),
    ("SPDX-License-Identifier: Unknown-1.0", []),
    ("This project is licensed under the MIT License - see the LICENSE file", ["MIT"]),
    ("This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.", ["MIT"]),
    ("Creative Commons Attribution 4.0 International", ["CC-BY-4.0"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
     "version 2 as published by the Free Software Foundation.", ["GPL-2.0-only"]),
    (HEADERS["ISC"].replace("and/or", "and"), ["ISC"]),
    ("We talked about Creative Commons Attribution 4.0 International for hours.", []),
])
def test_ways_to_name_a_license(text, names):
    assert licenses.licenses_of(text) == names


@pytest.mark.parametrize("name", licenses.NAMES)
def test_every_license_name_is_found_alone(name):
    assert licenses.licenses_of(f"Some text.\nReleased under {name.upper()}.\nMore") == [licenses.NAMES[name]]


def test_creative_commons_names_as_written():
    assert licenses.licenses_of("Released under CC BY 4.0.") == ["CC-BY-4.0"]
    assert licenses.licenses_of("Available under CC0 1.0") == ["CC0-1.0"]
    assert licenses.licenses_of("This is free and unencumbered software released into the public\n * domain.") == ["Unlicense"]
