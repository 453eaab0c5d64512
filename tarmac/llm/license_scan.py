"""Find licence texts and notices by the digest of their canonical form."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence matching treats as equal, with the one that is kept.
EQUIVALENT_SPELLINGS = {
    "licence": "license", "sub license": "sublicense", "acknowledgement": "acknowledgment",
    "authorisation": "authorization", "copyright holder": "copyright owner", "organisation": "organization",
    "non infringement": "noninfringement", "per cent": "percent",
    "favour": "favor", "honour": "honor", "programme": "program", "utilisation": "utilization", "wilful": "willful",
}
#: Names that notices use for a licence.
NOTICE_NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "Apache-2.0"),
    "MIT": ("the MIT License", "MIT"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License", "BSD-3-Clause"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License", "BSD-2-Clause"),
    "GPL-3.0-only": ("the GNU General Public License, version 3", "the GNU GPL v3", "GPL-3.0"),
    "GPL-2.0-only": ("the GNU General Public License, version 2", "the GNU GPL v2", "GPL-2.0"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "MPL-2.0"),
    "CC0-1.0": ("CC0 1.0", "CC0"),
    **{f"CC-BY{kind}-4.0": (f"CC BY{kind} 4.0",) for kind in ("", "-SA", "-NC", "-ND", "-NC-SA", "-NC-ND")},
}
#: What stands before the name in a notice.
NOTICE_OPENINGS = ("Licensed under", "Released under", "Distributed under", "Available under",
                   "This work is licensed under", "This project is licensed under", "SPDX-License-Identifier:")


#: A line with a copyright statement, in lower case; sentences may also begin a line with "copyright" or "(c)".
_STATEMENT = (r"(?m)^[^\p{L}\p{N}\n©(]*(?:©|copyright[ \t:,]*(?:\(c\)|©|[<\[{]|\d{4})"
              r"|\(c\)[ \t]*(?:copyright[ \t]*)?(?:[<\[{]|\d{4}))[^\n]*$")


def _with_kept_spellings(text: Column) -> Column:
    for spelling, kept in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(kept))
    return text


def canonical(text: Column) -> Column:
    """Lower case without copyright statements and punctuation; equal spellings merged, line breaks kept."""
    text = F.regexp_replace(F.lower(text), _STATEMENT, "")
    return _with_kept_spellings(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "))


def _digest(canonical_text: Column) -> Column:
    """Digest of a whole text, wherever its lines break, also inside a spelling of two words."""
    return F.sha2(F.trim(_with_kept_spellings(F.regexp_replace(canonical_text, r"[ \n]+", " "))), 256)


def known_digests(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Digests of the licence texts in a local `folder` (named by their id) and of all notices."""
    files = sorted(Path(folder or Path(__file__).parent / "licenses").glob("*.txt"))
    texts = [(f.stem, f.read_text(encoding="utf-8")) for f in files]
    texts += [(license_id, f"{opening} {name}") for license_id, names in NOTICE_NAMES.items()
              for name in names for opening in NOTICE_OPENINGS]
    rows = spark.createDataFrame(texts, "license_id string, text string")
    return rows.groupBy(_digest(canonical(F.col("text"))).alias("digest")).agg(F.min("license_id").alias("license_id"))


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Documents that are a known licence, and lines that are a known notice.

    `docs` needs doc_id and text; other columns are ignored. `known` holds one
    row per digest and is a small reference table that does not grow with
    `docs`. Returns doc_id, line (0: the whole text, else the line's number)
    and license_id, one row per match. Null, empty and blank texts match nothing.
    """
    prepared = docs.select("doc_id", canonical(F.col("text")).alias("text"))
    lines = F.transform(F.split("text", "\n"), lambda line: F.when(F.trim(line) != "", F.sha2(F.trim(line), 256)))
    units = prepared.select("doc_id", F.posexplode(F.concat(F.array(_digest(F.col("text"))), lines)).alias("line", "digest"))
    return units.join(F.broadcast(known), "digest").select("doc_id", "line", "license_id")
