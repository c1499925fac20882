import re

import pytest

from stationcast.llm import queries
from stationcast.llm.licenses import (
    fit_license_model,
    detect_license_notices,
    scan_licenses,
)
from stationcast.sources.tables import create_small_dataframe
from tests.llm.support import (
    documents,
    sort_by_repr,
    generate_text,
    collect_sorted_tuples,
)

# Synthetic license notices and hard negatives, worded differently from the training paragraphs.
HELD_OUT_EXAMPLES = {
    "This project is open source and available under the MIT licence": "MIT",
    "// SPDX-License-Identifier: MIT": "MIT",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and "
    'associated\ndocumentation files (the "Software"), to deal in the Software without\nrestriction': "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file': "Apache",
    "Copyright 2011 Someone. All rights reserved. Governed by a BSD-style license.": "BSD",
    "The package comes with an ISC license attached": "ISC",
    "You may share it under version 2 of the GNU General Public License or any later one.": "GPL",
    "The bindings fall under the GNU Lesser General Public License.": "LGPL",
    "Our server is covered by the GNU Affero General Public License v3.": "AGPL",
    "Files here use the Mozilla Public License 2.0": "MPL",
    "Photo by a reader, CC BY 2.0": "CC-BY",
    "Content is offered under CC BY-SA 3.0.": "CC-BY-SA",
    "Shared as Creative Commons Attribution-NoDerivatives 4.0": "CC-BY-ND",
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/ for more.": "CC-BY-NC",
    "The dataset is published as CC0.": "Public-Domain",
    "© 1999 Somebody Ltd. ALL RIGHTS RESERVED": "Proprietary",
    "She left MIT to fly an Apache.": "unknown",
    "You need a license to sell to the general public.": "unknown",
    "Wir gehen mit dem Hund mit.": "unknown",
    "Licensed under the Imaginary Terms, Version 2.0.": "unknown",
    "All seats are reserved, and civil rights were discussed.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(spark)


def test_classifies_held_out_examples(spark, model):
    rows = [
        (n, f"{generate_text(n, 30)}.\n{text}\n\n{generate_text(-n, 30)}")
        for n, text in enumerate(HELD_OUT_EXAMPLES)
    ]
    results = sorted(scan_licenses(documents(spark, rows), model).collect())
    assert (
        dict(zip(HELD_OUT_EXAMPLES, (row.license for row in results)))
        == HELD_OUT_EXAMPLES
    )
    assert {row.paragraph_no for row in results} == {1, None}


def test_out_of_vocabulary_paragraph_is_classified_as_unknown(model):
    assert model.classes[model.intercepts.argmax()] == "unknown"


def test_prediction_requires_template_match(spark):
    examples = [
        ("MIT", f"the zebra terms, edition {number}") for number in range(60)
    ] + [(None, "x"), ("?", "y")]
    custom_model = fit_license_model(
        spark,
        create_small_dataframe(spark, examples, "family string, paragraph string"),
    )
    docs = documents(spark, [(1, "Under the zebra terms.")])
    assert collect_sorted_tuples(
        detect_license_notices(docs, custom_model), "family", "confirmed"
    ) == [("MIT", False)]
    assert collect_sorted_tuples(scan_licenses(docs, custom_model), "license") == [
        ("unknown",)
    ]


def test_edge_case_rows(spark, model):
    notice = "Released under the MIT License."
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, notice), (4, notice), (None, notice)]
    rows += [
        (5, "word " * 400_000 + notice),
        (6, f"{notice}\nLicensed under CC BY-NC 3.0."),
    ]
    licenses_df = scan_licenses(documents(spark, rows), model)
    assert collect_sorted_tuples(
        licenses_df, "doc_id", "license", "terms", "families"
    ) == sort_by_repr(
        [(doc_id, "unknown", "unknown", []) for doc_id in (1, 2, 3)]
        + [(doc_id, "MIT", "permissive", ["MIT"]) for doc_id in (4, 5, None)]
        + [(6, "CC-BY-NC", "non-commercial", ["CC-BY-NC", "MIT"])]
    )
    assert scan_licenses(documents(spark, []), model).collect() == []


def test_query_matches_substring_search_and_uses_no_python_udfs(
    spark, sample_dir, capsys
):
    phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "Proprietary": "All rights reserved",
    }
    expected = {
        doc.doc_id: [
            family
            for family, phrase in phrases.items()
            if phrase.lower() in doc.text.lower()
        ]
        for doc in queries.read(spark, sample_dir, "documents").collect()
    }
    licenses_df = queries.document_licenses(spark, sample_dir)
    assert {
        row.doc_id: row.families for row in licenses_df.collect()
    } == expected and any(expected.values())
    licenses_df.explain()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", capsys.readouterr().out)
