"""Tests for license detection and the resolution of overlapping detections."""

import re

from blotter.llm import queries
from blotter.llm.license_rules import SIGNATURES, Signature
from blotter.llm.licenses import scan_licenses
from tests.llm import corpus

LICENSE_STATEMENTS = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "the GNU Lesser General Public\n * License": "lgpl",
    "GNU Affero General Public License v3.0": "agpl-3.0",
    "GNU General Public License as published by the Free Software Foundation; either version 2 of "
    "the License, or (at your option) any later version.": "gpl-2.0-or-later",
    "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd",
    "https://creativecommons.org/licenses/by-sa/3.0/": "cc-by-sa",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "Copyright (c) 2020 Someone. All Rights Reserved.": "all-rights-reserved copyright",
    "Dual: 3-clause BSD license or GPLv3": "bsd-3-clause gpl-3.0",
    "Tous droits réservés": "all-rights-reserved",
    "Submit license plates to the general public. Komm mit!": "",
}


def test_statements_get_their_most_specific_label(spark):
    result = scan_licenses(
        corpus.make_documents(spark, enumerate(LICENSE_STATEMENTS))
    ).collect()
    assert {row.text: " ".join(row.licenses) for row in result} == LICENSE_STATEMENTS
    assert all((0 < row.confidence <= 1) == bool(row.licenses) for row in result)


def test_every_signature_pattern_contains_its_keyword():
    assert len({signature.pattern for signature in SIGNATURES}) == len(SIGNATURES) > 250
    for signature in SIGNATURES:
        assert re.compile(signature.pattern).groups == 0
        assert signature.keyword in re.split(r"[ ()|:?]", signature.pattern)


def test_resolves_overlaps_by_priority_then_containment_then_order(spark):
    signatures = [
        Signature("long", "b", "a b c", 50),
        Signature("inner", "b", "b", 50),
        Signature("twin", "b", "a b c", 50),
        Signature("overlapping", "d", "c d", 50),
        Signature("strong", "x", "c x", 90),
        Signature("ungated", "absent", "a", 99),
    ]
    docs = corpus.make_documents(spark, [(1, "a b c d. b"), (2, "a b c x")])
    first, second = scan_licenses(docs, signatures).orderBy("doc_id").collect()
    unsuppressed = [
        (d.label, d.start, d.end) for d in first.detections if not d.suppressed
    ]
    assert unsuppressed == [("long", 0, 3), ("overlapping", 2, 4), ("inner", 4, 5)]
    assert second.licenses == ["strong"]


def test_handles_edge_case_rows_and_many_detections(spark):
    rows = [*corpus.edge_case_rows(), (1, "MIT license " * 20_000)]
    result = scan_licenses(
        corpus.with_clashing_columns(corpus.make_documents(spark, rows))
    ).collect()
    assert sorted(len(row.detections) for row in result) == [0] * (len(rows) - 1) + [
        20_000
    ]
    assert {row.n_words for row in result if not (row.text or "").strip()} == {0}
    assert corpus.preserves_clashing_columns(result)
    assert scan_licenses(corpus.make_documents(spark, [])).collect() == []


def test_report_counts_every_license_family_mention(spark, data_dir):
    family_names = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    texts = dict(corpus.read_sample_table(data_dir, "documents", "doc_id", "text"))
    for row in queries.license_scan(spark, data_dir).collect():
        lowered = corpus.ascii_lower(texts.pop(row.doc_id))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        label_by_pos = {
            pos: label
            for label, name in family_names.items()
            for pos in range(len(words))
            if words[pos : pos + name.count(" ") + 1] == name.split()
        }
        assert (row.n_words, row.n_base) == (len(words), len(label_by_pos))
        assert row.first_word == min(label_by_pos, default=None)
        assert row.last_word == max(label_by_pos, default=None)
        assert row.base_labels == ",".join(sorted(set(label_by_pos.values())))
        assert set(label_by_pos.values()) <= set(row.labels.split(","))
    assert not texts
