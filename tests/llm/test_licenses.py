import textwrap

import pytest

from batchmine.llm import queries
from batchmine.llm.license_model import train_license_model
from batchmine.llm.licenses import sample_prose, scan_licenses
from batchmine.plans.small import local_table
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text, read_rows
from tests.support import assert_same_rows

# Synthetic license notices and hard negatives, worded differently from the training examples.
HELD_OUT_LICENSE_TEXTS = {
    "Our tool comes with an MIT licence.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "Code: GNU General Public License, either version 3 or (at your option) any later version": "GPL",
    "You may link to it under the GNU Lesser General Public License v2.1.": "LGPL",
    "The server is covered by the GNU AFFERO GENERAL PUBLIC LICENSE.": "AGPL",
    "Photo by A. Nonymous, licensed under CC BY-SA 4.0": "CC-BY-SA",
    "Shared under a Creative Commons Attribution-NonCommercial 4.0 International License": "CC-BY-NC",
    "Open access article distributed under CC BY 4.0": "CC-BY",
    "(c) 2031 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "Made available under a BSD-3-Clause license": "BSD",
    "This program is licensed under the Frobnicator Community License.": "unknown",
    "Distributed under the terms of the Zope Public License": "unknown",
    "The film was released in March.": "none",
    "He studied at MIT and lost his fishing license.": "none",
    "Human rights groups said that the table was reserved.": "none",
    "Wir fahren mit dem Rad.": "none",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(
        sample_prose(local_table(spark, [], "doc_id bigint, text string"))
    )


def test_prose_sample_is_prefix_of_larger_sample(documents):
    docs = documents(
        [
            (n, f"{generate_text(n, 5)}\n{generate_text(-n - 0.5, 5)}.")
            for n in range(600)
        ]
    )
    assert sample_prose(docs, 20).collect() == sample_prose(docs, 2000).collect()[:20]


def test_classifies_held_out_texts_by_license_family(documents, model):
    result = (
        scan_licenses(documents(enumerate(HELD_OUT_LICENSE_TEXTS)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        dict(zip(HELD_OUT_LICENSE_TEXTS, (row.license for row in result)))
        == HELD_OUT_LICENSE_TEXTS
    )


def test_license_is_unknown_below_template_similarity_threshold(documents, model):
    docs = documents(
        [(1, "Permission is hereby granted, free of charge, to any person")]
    )
    assert [
        scan_licenses(docs, model, threshold).first().license
        for threshold in (0.5, 0.9)
    ] == ["MIT", "unknown"]


def test_line_wrapped_header_notice_is_single_paragraph(documents, model):
    # Synthetic file headers built from the standard wording of three licenses.
    notices = {
        "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
        "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "LGPL": "You may link your own programs to it under the terms of the GNU Lesser General Public License.",
    }
    headers = [
        (family, newline.join(prefix + line for line in textwrap.wrap(notice, width)))
        for family, notice in notices.items()
        for width in (55, 65, 72, 80)
        for prefix, newline in (("", "\n"), (" * ", "\n"), ("# ", "\r\n"))
    ]
    result = scan_licenses(documents(enumerate(text for _, text in headers)), model)
    expected = [(doc_id, [family], [0]) for doc_id, (family, _) in enumerate(headers)]
    assert_same_rows(
        result.selectExpr("doc_id", "families", "notices.paragraph_no"), expected
    )


def test_handles_edge_case_rows_and_multiple_notices(documents, model, as_if_huge):
    mit_notice = "Released under the MIT License."
    zope_notice = "Licensed under the Zope Public License"
    multi_notice_text = f"{generate_text(1, 30_000)}\n\n{mit_notice}\n{generate_text(2, 50)} {zope_notice}"
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (7, multi_notice_text),
        (7, multi_notice_text),
        (None, "All rights reserved"),
    ]
    result = scan_licenses(documents(rows), model).selectExpr(
        "doc_id", "license", "families", "notices.paragraph_no"
    )
    expected_matches = [
        *[(7, "MIT", ["MIT", "unknown"], [2, 3])] * 2,
        (None, "proprietary", ["proprietary"], [0]),
    ]
    assert_same_rows(
        result,
        [*((row[0], "none", [], []) for row in EDGE_CASE_DOCUMENTS), *expected_matches],
    )
    assert scan_licenses(documents([]), model).collect() == []


def test_query_finds_all_corpus_notices_without_false_positives(spark, corpus_dir):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "MIT License",
    }
    keywords["proprietary"] = "rights reserved"
    expected = [
        (
            row["doc_id"],
            [family for family, keyword in keywords.items() if keyword in row["text"]],
        )
        for row in read_rows(corpus_dir, "documents")
    ]
    assert any(families for _, families in expected)
    assert_same_rows(
        queries.license_findings(spark, corpus_dir).select("doc_id", "families"),
        expected,
    )
