"""Tests for license detection and inheritance in a directory tree. All files and copyright holders are fictitious."""

import textwrap
from random import Random

from tests.llm.samples import (
    assert_columns_preserved,
    fields,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df
from tradewind.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tradewind.llm.licenses import UNRECOGNISED, scan_licenses

FILES_SCHEMA = "path string, text string"
FULL_TEXT = dict(reversed(TEMPLATES))


def format_license_header(text):
    return textwrap.indent(
        f"Copyright 2020 Jo Example. All rights reserved.\n\n{textwrap.fill(text, 70)}",
        "# ",
    )


def test_detects_notices_regardless_of_wrapping_and_position(spark):
    body = generate_text(Random(5), 5000)
    cases = [
        (f"{format_license_header(text)}\nimport os\n", license_id)
        for license_id, text in TEMPLATES
        if len(text) > 200
    ]
    cases += [
        (f"{body}\nDistributed under the MIT licence.\n{body}", "MIT"),
        (f"{body}\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("// SPDX-License-Identifier: LGPL-2.1", "LGPL-2.1"),
        ("Copyright Example. All rights reserved.", ALL_RIGHTS_RESERVED),
        ("You need a license to drive, and the general public is not permitted.", None),
        *((text, None) for _, text in make_edge_case_docs()),
    ]
    files_df = make_df(
        spark, FILES_SCHEMA, [(str(i), text) for i, (text, _) in enumerate(cases)]
    )
    license_by_path = dict(scan_licenses(files_df).select("path", "license").collect())
    assert license_by_path == {
        str(i): license_id for i, (_, license_id) in enumerate(cases)
    }


def test_files_inherit_nearest_ancestor_license(spark):
    expected = [
        ("a/LICENSE", FULL_TEXT["MIT"], "MIT", "a/LICENSE"),
        ("a/x/y/deep.py", "", "MIT", "a/LICENSE"),
        ("a/x/y/deep.py", "", "MIT", "a/LICENSE"),
        ("/a//./x/license_check.py", None, "MIT", "a/LICENSE"),
        ("a/own.c", format_license_header(FULL_TEXT["GPL-3.0"]), "GPL-3.0", "a/own.c"),
        (
            "a/dual/LICENSE-APACHE",
            FULL_TEXT["Apache-2.0"],
            "Apache-2.0",
            "a/dual/LICENSE-APACHE",
        ),
        ("a/dual/licence.md", FULL_TEXT["ISC"], "ISC", "a/dual/licence.md"),
        ("a/dual/src/lib.rs", "", "Apache-2.0 AND ISC", "a/dual/LICENSE-APACHE"),
        ("a/odd/COPYING", "Ask Jo first.", UNRECOGNISED, "a/odd/COPYING"),
        ("a/odd/hidden.py", "", UNRECOGNISED, "a/odd/COPYING"),
        ("ab/beside.py", "", None, None),
        ("", "", None, None),
        (None, "MIT License", "MIT", None),
    ]
    files_df = with_conflicting_columns(
        make_df(spark, FILES_SCHEMA, [row[:2] for row in expected])
    )
    result = scan_licenses(files_df).toArrow().to_pylist()
    assert_rows_equal(
        fields(result, "path", "text", "license", "license_path"), expected
    )
    assert_columns_preserved(result, "license")


def test_custom_templates_with_root_license_file(spark):
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [("LICENSE", "For members, only!"), ("a/b", "members"), (None, "")],
    )
    licenses_df = scan_licenses(
        files_df, [("Club", "for members only"), ("Open", "for anyone")]
    )
    assert_rows_equal(
        licenses_df.select("license", "cosine"),
        [("Club", 1.0), ("Club", 1.0), (None, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_df(spark, FILES_SCHEMA, [])).collect() == []
