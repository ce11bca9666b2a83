from earshot.llm import licenses, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    uses_python_udf,
    with_extra_columns,
)

# Synthetic notices that use the wording of well-known licenses.
BSD = """/*
 * Copyright (c) 2020 Example Inc. All rights
 * reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
ENDORSEMENT = """ * 3. The name of the author may not be used to endorse or promote products
 *    derived from this software without specific prior written permission.
"""
ADVERTISING = """ * 3. All advertising materials mentioning features or use of this software must
 *    display the following acknowledgment: This product includes software by Example.
"""
GPL = """# This program is free software: you can redistribute it and/or modify it under the terms
# of the GNU General Public License as published by the Free Software Foundation; either
# version 2 of the License, or (at your option) any later version."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies."""

CASES = [
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + ENDORSEMENT, ["BSD-3-Clause"], "permissive"),
    (ENDORSEMENT + BSD, ["BSD-2-Clause"], "permissive"),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    (GPL.replace("GNU", "GNU Lesser"), ["LGPL-2.1-or-later"], "weak_copyleft"),
    (MIT, ["MIT"], "permissive"),
    (
        "no full stop\nLICENCED UNDER THE APACHE LICENCE, v. 2.0",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "// SPDX-License-Identifier: MIT OR GPL-3.0-only",
        ["MIT", "GPL-3.0-only"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA"], "non_commercial"),
    ("Photo under CC BY 4.0. Map under CC BY 4.0.", ["CC-BY"], "permissive"),
    (
        "Copyright 2021 Somebody. All rights reserved.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("This file is not released under the MIT License.", [], "unknown"),
    ("She lost her driving licence.", [], "unknown"),
    ("Er kam mit dem Zug under Protest.", [], "none"),
    (
        "Filler here. " * 50_000 + "Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    *[(text, [], "none") for text in EDGE_CASE_TEXTS],
]


def test_detects_licenses_from_ordered_sentences(spark):
    result_df = licenses.scan_licenses(documents(spark, [text for text, *_ in CASES]))
    assert not uses_python_udf(result_df)
    rows = by_id(result_df)
    assert [(row.licenses, row.license_category) for row in rows] == [
        case[1:] for case in CASES
    ]
    assert (
        rows[0].sentence_ids
        == "copyright reserved bsd_grant bsd_source bsd_binary".split()
    )


def test_matches_known_sentences_without_license_keywords(spark):
    cases = {
        GPL.replace("2 of the License", "3"): ["GPL-3.0-or-later"],
        BSD + ADVERTISING + ENDORSEMENT: ["BSD-4-Clause"],
        "Copyright 2021 Somebody. Released under MIT.": ["MIT"],
    }
    rows = by_id(licenses.scan_licenses(documents(spark, list(cases))))
    assert [row.licenses for row in rows] == list(cases.values())


def test_ignores_unrelated_prose_next_to_notice(spark):
    text = "All rights reserved. It was not under the bed. They studied under a chemist at MIT."
    assert licenses.scan_licenses(documents(spark, [text])).first().sentence_ids == [
        "reserved"
    ]


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    docs_df = with_extra_columns(
        documents(spark, [MIT] * 3, [1, 1, None]), "licenses", "rest"
    )
    rows = by_id(licenses.scan_licenses(docs_df))
    expected = [(doc_id, ["MIT"], "extra") for doc_id in (1, 1, None)]
    assert [(row.doc_id, row.licenses, row.rest) for row in rows] == expected
    assert licenses.scan_licenses(docs_df.limit(0)).isEmpty()


def test_detects_all_notices_in_sample_data(spark, medium_dir):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    for row in (
        queries.license_scan(spark, medium_dir).join(docs_df, "doc_id").collect()
    ):
        assert bool(row.licenses) == (
            "icense" in row.text or "rights reserved" in row.text
        )
