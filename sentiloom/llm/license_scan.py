"""Licence scan: look whole texts up among the digests of known licences.

A text is reduced to its words: lower case, no punctuation, no copyright lines,
one spelling for words that licences spell in several ways.  Its SHA-256 then
equals that of a known licence or notice only if the words are the same.  The
whole document, each of its lines and each paragraph are looked up, so a licence
file, a one-line notice within prose and a wrapped file header are found alike.
"""

from __future__ import annotations

import json
import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.session import read_table

# Spellings taken as equal; each stands for all words that begin so.
SPELLINGS = {
    "licence": "license", "sub license": "sublicense", "non infringement": "noninfringement", "authoris": "authoriz",
    "favour": "favor", "copyright owner": "copyright holder",
    "https ": "http ",
}
_CREDITS = ("copyright", "©", "(c)", "all rights reserved")
_CREDIT_LINE = r"(?m)^[^a-z0-9\n(©]*(copyright\b(?=[^\n]*(\d{4}|©|\(c\)))|©|\(c\)|all rights reserved)[^\n]*$"
# Anything but ASCII letters and digits, and characters beyond Latin-1 signs and general punctuation.
_PUNCTUATION = r"[^a-z0-9\xC0-\u200F\u2030-\x{10FFFF}]+"


# Lines without letters and digits part paragraphs, so that comment marks may stand in them.
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*\n"

# What may stand above the text of a licence; any of them may also be left out.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License",
                     "BSD License", "The BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License",
                     "BSD License", "The BSD License"],
    "Apache-2.0": ["Apache License Version 2.0, January 2004 http://www.apache.org/licenses/", "Apache License Version 2.0, January 2004"],
    "GPL-1.0-only": ["GNU GENERAL PUBLIC LICENSE Version 1, February 1989"],
    "GPL-2.0-only": ["GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-3.0-only": ["GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "LGPL-2.0-only": ["GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "LGPL-2.1-only": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-3.0-only": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "MPL-1.1": ["MOZILLA PUBLIC LICENSE Version 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "Mozilla Public License, version 2.0"],
    "CC0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal", "CC0 1.0 Universal"],
}
_TERMS_END = "END OF TERMS AND CONDITIONS"
_ADDRESS = r"51 Franklin St(reet)?, Fifth Floor, Boston,? MA\s+02110-1301,?\s+USA"
_ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
              "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA"]


def license_variants(license_id: str, text: str) -> set[str]:
    """The forms in which the whole text of a licence is handed on.

    With each title or none; with or without the advice after its terms, whose
    sample copyright line may be filled in; with each address its publisher had;
    and with clauses that are numbered or not, if it has no other numbers.
    """
    titles = TITLES[license_id]
    for title in sorted(titles, key=len, reverse=True):
        text, found = re.subn(r"^\s*" + r"\s+".join(map(re.escape, title.split())), "", text, flags=re.IGNORECASE)
        if found:
            break
    forms = {text, re.sub(r"(?m)^\s*Copyright \[yyyy\].*$", "", text)}
    if _TERMS_END in text:
        terms = text[: text.index(_TERMS_END)]
        forms |= {terms, terms + _TERMS_END}
    forms |= {re.sub(_ADDRESS, address, form) for form in forms for address in _ADDRESSES}
    if license_id.startswith("BSD"):
        forms |= {re.sub(r"(?m)^\s*\d\.", "", form) for form in forms}
    return forms | {f"{title}\n{form}" for title in titles for form in forms}


def license_digest(text: Column) -> Column:
    """SHA-256 of the text's words; that of one space for a null text or one without words."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    credited = F.lit(False)
    for mark in _CREDITS:
        credited |= F.contains(lower, F.lit(mark))
    kept = F.when(credited, F.regexp_replace(lower, _CREDIT_LINE, "")).otherwise(lower)
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(kept, _PUNCTUATION, " ")))
    for spelling, usual in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {spelling}"), F.lit(f" {usual}"))
    return F.coalesce(F.sha2(words.cast("binary"), 256), F.lit(""))


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license_id, digest) of the licences and notices that come with the library."""
    folder = files("sentiloom.llm")
    listed = json.loads(folder.joinpath("known_licenses.json").read_text("utf-8"))
    rows = {(license_id, text) for license_id, texts in listed.items() for text in texts}
    whole = [(license_id, texts[0]) for license_id, texts in listed.items() if "\n" in texts[0]]
    whole += [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in folder.joinpath("license_texts").iterdir()]
    rows |= {(license_id, form) for license_id, text in whole for form in license_variants(license_id, text)}
    digests = spark.createDataFrame(sorted(rows), "license_id string, text string").select(
        "license_id", license_digest(F.col("text")).alias("digest")).distinct().collect()
    return spark.createDataFrame(digests, "license_id string, digest string").dropDuplicates(["digest"])


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id``, ``license_id``, ``notices`` and ``text_digest``.

    ``license_id`` names the licence that the whole text is, or is null;
    ``notices`` lists, in order and once each, those that single lines or paragraphs are.
    ``known`` must be small (it is sent to every executor) and hold each digest
    once.  Null and empty texts match nothing.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_row"))
    paragraphs = F.filter(F.split("text", _PARAGRAPH_END), lambda part: F.contains(part, F.lit("\n")))
    lines = rows.select("_row", F.explode(F.concat(F.split("text", "\n"), paragraphs)).alias("line"))
    notices = lines.select("_row", license_digest(F.col("line")).alias("digest")).join(F.broadcast(known), "digest").groupBy(
        "_row").agg(F.sort_array(F.collect_set("license_id")).alias("notices"))
    whole = rows.select("doc_id", "_row", license_digest(F.col("text")).alias("digest")).join(F.broadcast(known), "digest", "left")
    return whole.join(notices, "_row", "left").select(
        "doc_id", "license_id", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
        F.col("digest").alias("text_digest"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences and notices found in every document."""
    return find_licenses(read_table(spark, data_dir, "documents"), known_licenses(spark))
