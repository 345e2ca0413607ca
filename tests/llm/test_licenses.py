import re

import pytest
from pyspark.sql.functions import lit

from dewline.llm.license_rules import RULES, SENTENCE_PATTERNS, CATEGORY_PATTERNS
from dewline.llm.licenses import scan_licenses
from tests.helpers import explain_plan
from tests.llm.corpora import (
    documents,
    keeps_clashing_columns,
    edge_case_rows,
    with_clashing_columns,
)

# The clauses come from real public licenses. The copyright holders are fictitious.
MIT = """Copyright (c) 2021 Sample Holder. All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice."
)
BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice."
)
ADVERTISING_CLAUSE = "3. All advertising materials mentioning features or use of this software must display this."
ENDORSEMENT_CLAUSE = "4. Neither name may be used to endorse or promote products derived from this software."
DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".'
)
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is granted"
ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
GNU_NOTICE_TEMPLATE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""


def comment_out(text: str, marker: str) -> str:
    return "\r\n".join(f"{marker} {line}" for line in text.splitlines())


NOTICES = [
    (MIT, ["MIT"], "permissive"),
    (comment_out(MIT, " *") + "\nint main() {}", ["MIT"], "permissive"),
    (
        f"{BSD_GRANT}\n{SOURCE_CLAUSE}\n{BINARY_CLAUSE}\n\n{DISCLAIMER}",
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        comment_out(
            f"{BSD_GRANT}\n{SOURCE_CLAUSE}\n{BINARY_CLAUSE}\n{ENDORSEMENT_CLAUSE}\n\n{DISCLAIMER}",
            "#",
        ),
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        f"{BSD_GRANT} {SOURCE_CLAUSE} {BINARY_CLAUSE} {ADVERTISING_CLAUSE} {ENDORSEMENT_CLAUSE} {DISCLAIMER}",
        ["BSD-4-Clause"],
        "permissive",
    ),
    (f"{BSD_GRANT} {BINARY_CLAUSE} {SOURCE_CLAUSE} {DISCLAIMER}", [], "unknown"),
    (
        f"{BSD_GRANT} {SOURCE_CLAUSE} {BINARY_CLAUSE} Redistribution for money is forbidden. {DISCLAIMER}",
        [],
        "unknown",
    ),
    (f"{ISC}, {ISC_CONDITION}", ["ISC"], "permissive"),
    (f'{ISC}. THE SOFTWARE IS PROVIDED "AS IS".', ["0BSD"], "permissive"),
    (
        comment_out(GNU_NOTICE_TEMPLATE.format("", 3), "//"),
        ["GPL-3.0-or-later"],
        "copyleft",
    ),
    (GNU_NOTICE_TEMPLATE.format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "copyleft"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("Distributed under the GPLv2", ["GPL-2.0-only"], "copyleft"),
    (
        "Some prose\nLicensed under the Apache License, Version 2.0.\nMore prose",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 licence",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "RELEASED UNDER THE MIT LICENCE\nPhotos licensed under CC BY-ND 2.0",
        ["CC-BY-ND-2.0", "MIT"],
        "restricted",
    ),
    (
        "This is free and unencumbered software released into the public domain.",
        ["Unlicense"],
        "public_domain",
    ),
    (
        "© 2020 Sample Holder. All rights reserved.",
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    (
        "/* SPDX-License-Identifier: (GPL-2.0+ WITH Some-exception) OR MIT */",
        ["GPL-2.0+", "MIT"],
        "copyleft",
    ),
    ("This file is not licensed under the MIT License.", [], "unknown"),
    ("Licensed under the Apache License, Version 2.5.", [], "unknown"),
    ("They studied software at MIT and slept under the apache helicopter.", [], None),
    (
        "Plain words. " * 100_000 + "Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
]


@pytest.fixture(scope="module")
def scanned(spark):
    docs = documents(
        spark, [(doc_id, text) for doc_id, (text, _, _) in enumerate(NOTICES)]
    )
    return scan_licenses(docs).orderBy("doc_id").collect()


@pytest.mark.parametrize("number", range(len(NOTICES)))
def test_detects_license_notices(scanned, number):
    assert (scanned[number].licenses, scanned[number].license_terms) == NOTICES[number][
        1:
    ]


def test_matched_sentences_are_in_document_order(scanned):
    assert scanned[1].license_sentences == [
        "copyright",
        "rights_reserved",
        "mit_grant",
        "mit_notice",
        "as_is",
    ]


def test_rules_use_known_sentences_and_map_to_exactly_one_category():
    for license_id, rule in RULES:
        assert {token.rstrip("?") for token in rule.split()} <= set(SENTENCE_PATTERNS)
        assert (
            sum(
                bool(re.search(pattern, license_id))
                for pattern in CATEGORY_PATTERNS.values()
            )
            == 1
        )


def test_preserves_edge_case_rows_without_shuffle(spark):
    rows = [*edge_case_rows(), (1, "license\n" + "-\n" * 200_000 + "=" * 200_000)]
    docs = with_clashing_columns(documents(spark, rows)).withColumn("licenses", lit(1))
    scanned_df = scan_licenses(docs)
    assert [(row.licenses, row.license_terms) for row in scanned_df.collect()] == [
        ([], None)
    ] * 13 + [([], "unknown")]
    assert keeps_clashing_columns(scanned_df) and "Exchange" not in explain_plan(
        scanned_df
    )
    assert scan_licenses(documents(spark, [])).collect() == []
