"""Licence notices against ordinary prose with the same words.  All sentences are made up for the tests."""

from __future__ import annotations

from ormeau.llm.licenses import license_summary, scan_licenses

SENTENCES = {
    "They took artistic license with the facts.": "",
    "Please cc by email.": "",
    "You need a license. Python is fun.": "",
    "We saw apache 2 helicopters.": "",
    "Distributed under the Artistic License 2.0.": "artistic-2",
    "This tool is GPLv3.": "gpl-3",
    "Free software, GPLv2 or later": "gpl-2",
    "MIT/X11 License": "mit",
    "The code is MIT licensed.": "mit",
    "Shared under CC BY": "cc-by",
    "Photo: CC BY 4.0": "cc-by",
    "Apache v2": "apache-2",
}


def test_notices_are_told_from_prose(spark):
    rows = spark.createDataFrame(list(enumerate(SENTENCES)), "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in license_summary(scan_licenses(rows)).collect()}
    assert {text: found[i] for i, text in enumerate(SENTENCES)} == SENTENCES
    assert license_summary(scan_licenses(rows.limit(0))).count() == 0
