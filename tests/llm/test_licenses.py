import random
import re
from itertools import product

import numpy as np
import pytest

from gridshade.llm import licenses
from gridshade.llm.license_model import (
    default_license_model,
    extract_ngrams,
    terms_of,
    train_license_model,
)
from gridshade.scratch import materialize
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    create_documents_with_ignored_rows,
)

# Synthetic paragraphs, worded differently from the notices in the training set.
HELD_OUT = [
    ("This work is licensed under the GNU General Public License, version 3.", "GPL"),
    (
        "# you can modify it under the terms of the GNU General\n# public license, v2",
        "GPL",
    ),
    ("The library comes under the GNU Lesser General Public Licence 2.1.", "LGPL"),
    ("Our server is covered by the GNU Affero General Public License.", "AGPL"),
    ("Widgets is distributed under the MIT licence.", "MIT"),
    ("RELEASED UNDER THE MIT LICENSE!!", "MIT"),
    ('Licensed under the Apache License, Version 2.0 (the "License");', "Apache"),
    ("// SPDX-License-Identifier: BSD-3-Clause", "BSD"),
    ("Available under the Mozilla Public License 2.0.", "MPL"),
    ("Photos licensed under CC BY 4.0 unless noted.", "CC-BY"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC"),
    ("Text is available under CC BY-SA 3.0.", "CC-BY-SA"),
    ("This chart is licensed under CC BY-ND 2.0.", "CC-BY-ND"),
    ("© 2021 Example Ltd. All Rights Reserved.", "proprietary"),
    ("These data are dedicated to the public domain.", "public-domain"),
    ("Er fährt mit dem Zug, mit dem Bus und mit dem Rad.", "unknown"),
    ("Her driving license expired while she taught at MIT.", "unknown"),
    ("The general told the public that all rights of way were closed.", "unknown"),
    ("Licensed under the Frobnitz Research License.", "unknown"),
    ("An Apache helicopter was released from service.", "unknown"),
]

_CC_BY_PREFIX = "This work is licensed under a Creative Commons Attribution"
# Synthetic notices mapped to their expected confirmed families; an empty list means manual review.
RESTRICTIVE_LICENSE_CASES = {
    f"{_CC_BY_PREFIX}-NoDerivs 3.0 Unported License.": ["CC-BY-ND"],
    f"{_CC_BY_PREFIX}-Non-Commercial 4.0 International License.": ["CC-BY-NC"],
    f"{_CC_BY_PREFIX} Share Alike 4.0 International License.": ["CC-BY-SA"],
    f"{_CC_BY_PREFIX}-NoTraining 4.0 International License.": [],
    f"{_CC_BY_PREFIX} 4.0 License, for non-commercial use only.": [],
    "Copy it under the terms of the GNU Free Documentation License.": ["GFDL"],
    "Shipped under the Affero GPL license.": ["AGPL"],
    "Released under the MIT License with the Commons Clause.": [],
    "This part is not licensed under the Apache License 2.0.": [],
    "All rights reserved. Use is governed by a BSD-style license.": [
        "BSD",
        "proprietary",
    ],
    "SPDX-License-Identifier: MIT OR GPL-2.0": ["GPL", "MIT"],
    "License: MIT": ["MIT"],
    "Licensed under GPLv3.": ["GPL"],
}


def scan_licenses(docs, model=None):
    findings = licenses.classify_license_paragraphs(
        docs, model or default_license_model()
    )
    return licenses.aggregate_document_licenses(docs, findings)


def test_classifies_held_out_notices_without_python_udfs(spark, capsys):
    rng = random.Random(10)
    texts = [
        f"{generate_text(rng, 50)}.\n{text}\nAnd {generate_text(rng, 50)}"
        for text, _ in HELD_OUT
    ]
    result = scan_licenses(documents(spark, enumerate(texts)))
    rows_by_id = index_by_id(result)
    assert [
        (text, rows_by_id[n]["license"]) for n, (text, _) in enumerate(HELD_OUT)
    ] == HELD_OUT
    result.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_restrictive_notices_are_not_confirmed_as_more_permissive_licenses(spark):
    rows_by_id = index_by_id(
        scan_licenses(documents(spark, enumerate(RESTRICTIVE_LICENSE_CASES)))
    )
    assert {
        text: rows_by_id[n]["licenses"]
        for n, text in enumerate(RESTRICTIVE_LICENSE_CASES)
    } == RESTRICTIVE_LICENSE_CASES
    assert all(
        rows_by_id[n]["n_unconfirmed"]
        for n, text in enumerate(RESTRICTIVE_LICENSE_CASES)
        if not RESTRICTIVE_LICENSE_CASES[text]
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_term in source:
        prev_row, row = row, [row[0] + 1]
        for j, target_term in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_term != target_term),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_probabilities_similarities_and_selected_license_match_brute_force(spark):
    model, expected = default_license_model(), {}
    texts = [[text for text, _ in HELD_OUT[start::7]] * 2 for start in range(7)]
    for doc_id, paragraphs in enumerate(texts):
        for paragraph_index, terms in enumerate(map(terms_of, paragraphs)):
            ngrams = extract_ngrams(terms) & model.weights.keys()
            log_odds = np.sum(
                [model.intercepts, *(model.weights[ngram] for ngram in ngrams)], axis=0
            )
            *family_probs, unknown_prob = 1 / (1 + np.exp(-log_odds))
            probabilities = np.multiply(family_probs, 1 - unknown_prob)
            for family, probability in zip(model.templates, probabilities, strict=True):
                spans = product(model.templates[family], range(len(terms)))
                similarities = (
                    1
                    - edit_distance(terms[n : n + len(template)], template)
                    / len(template)
                    for template, n in spans
                )
                if probability >= 0.25:
                    expected[doc_id, paragraph_index, family] = (
                        probability,
                        unknown_prob,
                        max(similarities),
                    )

    docs = documents(spark, enumerate(map("\n. ".join, texts)))
    findings = materialize(
        licenses.classify_license_paragraphs(docs, model), "findings"
    )
    assert {row[:3]: pytest.approx(row[3:6]) for row in findings.collect()} == expected
    for doc_id, row in index_by_id(
        licenses.aggregate_document_licenses(docs, findings)
    ).items():
        candidates = [
            (*value, key[2]) for key, value in expected.items() if key[0] == doc_id
        ]
        confirmed = [
            (p, family)
            for p, _, similarity, family in candidates
            if p >= 0.5 and similarity >= 0.85
        ]
        assert row["license"] == max(confirmed)[1]


def test_probability_tie_selects_family_from_first_paragraph(spark):
    rows = [(1, 2, "MPL"), (1, 1, "BSD"), (1, 1, "MIT")]
    findings = spark.createDataFrame(rows, "doc_id long, paragraph int, family string")
    findings = findings.selectExpr(
        "*", ".9 AS probability", "1 AS similarity", "true AS confirmed"
    )
    assert (
        licenses.aggregate_document_licenses(findings, findings).first().license
        == "MIT"
    )


def test_prediction_without_template_match_is_unconfirmed(spark):
    row = scan_licenses(
        documents(spark, [(1, "Under the GNU Frobnitz General Public License.")])
    ).first()
    assert (row.license, row.licenses, row.n_unconfirmed) == ("unknown", [], 1)


def test_supports_training_custom_license_family(spark):
    model = train_license_model(
        {"house": ["shared under the Frobnitz Research License"]}
    )
    docs = documents(
        spark, [(1, "It is shared under the Frobnitz Research License."), (2, "Hi.")]
    )
    assert {
        row.doc_id: row.license for row in scan_licenses(docs, model).collect()
    } == {
        1: "house",
        2: "unknown",
    }


def test_handles_edge_cases_multiple_licenses_and_notice_at_end_of_long_text(spark):
    multi_license_text = (
        "All rights reserved.\nReleased under the MIT License.\nAll rights reserved."
    )
    long_text = (
        generate_text(random.Random(11), 200_000) + " released under the BSD license"
    )
    docs = create_documents_with_ignored_rows(
        spark, dict(enumerate([multi_license_text, long_text, *EDGE_CASE_TEXTS]))
    )
    rows_by_id = index_by_id(scan_licenses(docs))
    assert [rows_by_id[n]["licenses"] for n in range(len(rows_by_id))] == [
        ["MIT", "proprietary"],
        ["BSD"],
        *[[]] * len(EDGE_CASE_TEXTS),
    ]
    assert scan_licenses(docs.limit(0)).isEmpty()
