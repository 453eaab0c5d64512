"""Licence texts and notices are found in spite of case, punctuation and spelling."""

import re
import textwrap
from pathlib import Path

import pytest

import tarmac.llm.license_scan as scan


def test_texts_and_notices(spark):
    mit = (Path(scan.__file__).parent / "licenses" / "MIT.txt").read_text()
    changed = mit.replace("<year> <copyright holders>", "2021 A. Person").replace("sublicense", "sub-licence").upper()
    rows = [(1, mit), (2, changed), (3, mit + "More."), (4, None), (5, ""), (6, " \n\n . \n"), (7, "© 2020 X\n\n"),
            (8, "Some text.\nreleased under the mit licence\nEnd"), (9, "Released under the MIT License. And more."),
            (10, "Licensed under CC BY-NC 4.0."), (10, "Licensed under CC BY-NC 4.0.")]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, license_id string, line int")
    got = sorted(tuple(r) for r in scan.find_licenses(docs, scan.known_digests(spark)).collect())
    assert got == [(1, 0, "MIT"), (2, 0, "MIT"), (8, 2, "MIT"), *2 * [(10, 0, "CC-BY-NC-4.0")], *2 * [(10, 1, "CC-BY-NC-4.0")]]


def test_every_text_is_known_under_its_own_id(spark):
    folder = Path(scan.__file__).parent / "licenses"
    docs = spark.createDataFrame([(i, f.read_text()) for i, f in enumerate(sorted(folder.glob("*.txt")))], "doc_id long, text string")
    got = scan.find_licenses(docs, scan.known_digests(spark)).where("line = 0").orderBy("doc_id").collect()
    assert [r.license_id for r in got] == [f.stem for f in sorted(folder.glob("*.txt"))]


@pytest.mark.parametrize("width", [40, 66, 72, 79, 100_000])
def test_line_breaks_do_not_matter(spark, width):
    """Every licence is found at any width; copyright statements keep their own lines."""
    def wrapped(text):
        return "\n\n".join(
            part if re.search(r"(?i)copyright (\(c\)|[<\[]|\d)", part)
            else textwrap.fill(part, width, break_long_words=False, break_on_hyphens=False) for part in re.split(r"\n\s*\n", text))
    files = sorted((Path(scan.__file__).parent / "licenses").glob("*.txt"))
    assert {"BSD-2-Clause", "BSD-3-Clause", "ISC"} <= {f.stem for f in files}
    docs = spark.createDataFrame([(i, wrapped(f.read_text())) for i, f in enumerate(files)], "doc_id long, text string")
    got = scan.find_licenses(docs, scan.known_digests(spark)).where("line = 0").orderBy("doc_id").collect()
    assert [r.license_id for r in got] == [f.stem for f in files]
