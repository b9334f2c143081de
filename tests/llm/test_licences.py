import re
from importlib.resources import files

from folioflow.llm.licences import KNOWN_LICENCES, find_licences


def test_finds_changed_copies(spark, documents):
    mit = KNOWN_LICENCES[0][1]
    changed = mit.replace("<year> <copyright holders>", "2020 A. Name").replace("sublicense", "sub-license").replace("License", "LICENCE")
    rows = [(1, changed.replace("\n\n", "\r\n")), (2, mit + "\nand more"), (3, "Text.\n\n* released under the MIT licence\nmore"),
            (4, None), (5, ""), (6, "Released under the MIT License"), (7, "It was released under the MIT License."),
            (8, "Copyright 2020 A. Name\nLicensed under CC BY-NC 4.0."), (9, "word " * 200000), (10, "...")]
    got = {tuple(r) for r in find_licences(documents(rows)).collect()}
    assert got == {(1, "MIT", None), (3, "MIT", 2), (6, "MIT", None), (8, "CC-BY-NC-4.0", None)}


def test_finds_full_texts_however_they_are_wrapped(spark, documents):
    texts = {f.name.removesuffix(".txt"): f.read_text() for f in files("folioflow.llm").joinpath("licence_texts").iterdir()}
    assert {"BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "MPL-2.0", "GPL-2.0", "GPL-3.0"} <= set(texts)
    names = sorted(texts)
    rows = [(i, texts[name]) for i, name in enumerate(names)]
    # Paragraphs of one line each, but for copyright lines.
    rows += [(100 + i, re.sub(r"(?<=[a-z,;]) *\n *(?=[a-z])", " ", texts[name])) for i, name in enumerate(names)]
    bsd = texts["BSD-3-Clause"].partition("\n\n")[2].replace("name of the copyright holder", "name of Made-up Inc.")
    rows += [(200, re.sub(r"(?m)^\d\.", "*", bsd)), (201, "Text.\nLicensed under the BSD 3-Clause License.")]
    got = {(r.doc_id, r.licence_id) for r in find_licences(documents(rows)).filter("line is null or doc_id = 201").collect()}
    want = {(k + i, name) for k in (0, 100) for i, name in enumerate(names)} | {(200, "BSD-3-Clause"), (201, "BSD-3-Clause")}
    assert got == want


def test_empty_tables(spark, documents):
    known = spark.createDataFrame([("none", "..."), ("null", None)], "licence_id string, text string")
    assert find_licences(documents([(1, "..."), (2, None)]), known).count() == 0
    assert find_licences(documents([])).count() == 0
