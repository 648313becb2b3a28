"""Licence notices planted in made-up text."""

from opslake.llm.license_scan import NOTICES, license_notices


def test_finds_notices_whole_or_slightly_changed(spark):
    filler = " ".join(f"filler{i}" for i in range(300))
    rows = [(i, f"{filler}\n{notice}. {filler}", name) for i, (name, notice) in enumerate(NOTICES)]
    changed = NOTICES[1][1].replace("Redistribution", "Copying")
    rows += [(50, changed, "BSD-3-Clause"), (51, filler, None), (52, None, None), (53, "", None),
             (54, "the MIT License was released", None), (55, NOTICES[7][1], "MIT"), (55, NOTICES[7][1], "MIT")]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id bigint, text string, grams string")
    templates = spark.createDataFrame(NOTICES, "license string, notice string")
    got = {(r.doc_id, r.license) for r in license_notices(docs, templates).collect()}
    assert got == {(i, name) for i, _, name in rows if name}
    assert license_notices(docs.limit(0), templates).count() == 0
    assert license_notices(docs, templates.limit(0)).count() == 0


def test_short_notices_and_versions_of_one_licence(spark):
    """The texts are made up for the test."""
    gpl = "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the " \
          "Free Software Foundation; either version 2 of the License, or any later version"
    rows = [(1, "All rights reserved.", {"LicenseRef-All-Rights-Reserved": 1}), (2, "all the rights are reserved", {}),
            (3, "Some text. All rights reserved.\nReleased under the MIT License. More text. All rights reserved",
             {"LicenseRef-All-Rights-Reserved": 2, "MIT": 1}),
            (4, f"a b c This program is free software; {gpl}", {"GPL-2.0": 1}),
            (5, "This work is licensed under the GNU General Public License, version 3.", {"GPL-3.0": 1})]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    got = {i: {} for i, *_ in rows}
    for r in license_notices(docs, spark.createDataFrame(NOTICES, "license string, notice string")).collect():
        got[r.doc_id][r.license] = r.n_notices
    assert got == {i: wanted for i, _, wanted in rows}
